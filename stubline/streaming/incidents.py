"""Sliding windows over the incident stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from stubline.functions.aggregates import sum_if
from stubline.operators.joins import union_old_and_new
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.warehouse import Warehouse
from stubline.streaming.feed import Backfill, Feed

_ENTITY_KEY = ["incident_type_id", "is_ticket", "id"]


def _daily_occurrences(tables: Tables) -> DataFrame:
    """Return the distinct days on which each incident and ticket was logged under a known type."""
    entities = array(
        struct(lit(False).alias("is_ticket"), col("incident_id").alias("id")),
        struct(lit(True).alias("is_ticket"), col("ticket_id").alias("id")),
    )
    return (
        tables["incident_log"]
        .join(tables.codes("incident_type"), "incident_type_id", "left_semi")
        .select(
            "incident_type_id", inline(entities), to_date("reported_at").alias("day")
        )
        .dropna()
        .distinct()
    )


def _window_increments(
    new_df: DataFrame, counted_df: DataFrame, days: int
) -> DataFrame:
    """Count the distinct incidents and tickets that ``new_df`` adds to each window and type.

    An occurrence counts only in windows that contain neither the entity's previous occurrence nor
    its next one in ``counted_df``. Each entity has at most one row per day and batch.
    """
    ascending_window = Window.partitionBy(_ENTITY_KEY).orderBy("day", "is_new")
    descending_window = Window.partitionBy(_ENTITY_KEY).orderBy(desc("day"))
    next_counted_day = F.min(when(~col("is_new"), col("day"))).over(descending_window)
    first_start = greatest(
        date_sub("day", days - 1), date_add(lag("day").over(ascending_window), 1)
    )
    last_start = least("day", date_sub(next_counted_day, days))
    return (
        union_old_and_new(counted_df, new_df)
        .withColumns({"first": first_start, "last": last_start})
        .filter(col("is_new") & (col("first") <= col("last")))
        .groupBy("incident_type_id", "is_ticket", "first", "last")
        .count()
        .withColumn("window_start", explode(sequence("first", "last")))
        .groupBy("window_start", "incident_type_id")
        .agg(
            sum_if(~col("is_ticket"), "count").alias("num_incidents"),
            sum_if(col("is_ticket"), "count").alias("num_tickets"),
        )
    )


def stream_incident_windows(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    feed: Feed = Backfill(),
    days: int = 7,
) -> DataFrame:
    """Count distinct incidents and tickets per type over sliding windows starting every midnight.

    The counts are stored in the ``incident_window`` table. The ``incident_sighting`` table tracks
    what has been counted, so duplicate rows have no effect and late rows correct their windows.
    """
    warehouse = Warehouse(spark, out_dir)
    windows_table = warehouse.table(
        "incident_window",
        "window_start date, incident_type_id long, num_incidents long, num_tickets long",
        ["window_start", "incident_type_id"],
    )
    occurrences_table = warehouse.table(
        "incident_sighting",
        "incident_type_id long, is_ticket boolean, id long, day date",
    )

    def process_batch(tables: Tables, batch_label: str) -> None:
        new_df = _daily_occurrences(tables)
        increments = _window_increments(
            new_df, occurrences_table.read(only=new_df.select(_ENTITY_KEY)), days
        )
        # Write the counts first, so a replay after a failure can't treat this batch as counted.
        windows_table.accumulate(
            increments, batch_label, {"num_incidents": F.sum, "num_tickets": F.sum}
        )
        occurrences_table.append(new_df, batch_label)

    feed.run(
        open_tables(spark, source),
        ["incident_log"],
        warehouse,
        "incident_window",
        process_batch,
    )
    return windows_table.read()
