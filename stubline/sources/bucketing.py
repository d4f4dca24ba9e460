"""Bucketing of tickets and orders on their join key to avoid repeated shuffles."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stubline.session import map_concurrently
from stubline.sources.scratch import output_folder
from stubline.sources.tables import Tables

_BUCKETED_TABLES = ("ticket", "ticket_order")


def bucketed_by_order(
    tables: Tables, buckets: int, out_dir: str | None = None
) -> Tables:
    """Return ``tables`` with tickets and orders as catalog tables bucketed and sorted by order id.

    These are the two largest tables, and most rules and metrics join them. Bucketing avoids
    shuffling the tickets in those joins, which pays off when several jobs run on one extract.
    Each bucket is read by one task, so if a single order exceeds the average bucket size,
    ``tables`` is returned unchanged and adaptive query execution handles the skew in each join.
    """
    ticket_counts = tables["ticket"].groupBy("order_id").count()
    if ticket_counts.select(F.max("count") * buckets > F.sum("count")).first()[0]:
        return tables
    folder = output_folder(tables.spark, out_dir)

    def write_bucketed(table: str) -> DataFrame:
        name = f"{table}_by_order_{uuid4().hex}"
        writer = tables[table].repartition(buckets, "order_id").write
        writer.bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(
            name, format="parquet", path=(folder / name).path
        )
        return tables.spark.table(name)

    return tables.replacing(
        **dict(
            zip(
                _BUCKETED_TABLES,
                map_concurrently(tables.spark, write_bucketed, _BUCKETED_TABLES),
            )
        )
    )
