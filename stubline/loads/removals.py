"""Archive or quarantine rows from the active tables, along with their dependent rows.

Rows are first appended to the archive or quarantine tables, parents before children, and only then
deleted from the working copy. Each step skips rows already in the target table, so an interrupted
or repeated run neither loses nor duplicates rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, year

from stubline import policy
from stubline.loads.journal import open_journal
from stubline.operators.joins import union_all, with_counts, with_flag
from stubline.plans.rules import rule_vip_under_21
from stubline.plans.sales import (
    orders_with_vip_flag,
    orders_for_patrons,
    patrons_under_age,
)
from stubline.session import map_concurrently
from stubline.sources.schemas import SCHEMAS, id_column
from stubline.sources.tables import Source
from stubline.sources.warehouse import WorkingCopy


def _exclude_rows(table: str, df: DataFrame, excluded: DataFrame) -> DataFrame:
    join_keys = (
        ["incident_id", "ticket_id"] if table == "incident_log" else [id_column(table)]
    )
    return df.join(excluded, join_keys, "left_anti").select(df.columns)


def _append_missing_rows(
    working_copy: WorkingCopy,
    prefix: str,
    table: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the rows of ``df`` not yet in ``<prefix>/<table>`` and return the full table."""
    df = df.select(*dict.fromkeys([*SCHEMAS[table].names, *df.columns]))
    target = working_copy.warehouse.table(
        f"{prefix}/{table}", df.schema, partition_by=partition_by
    )
    target.append(_exclude_rows(table, df, target.read()))
    return target.read()


def _delete_moved_rows(
    working_copy: WorkingCopy, moved: Mapping[str, DataFrame]
) -> None:
    def delete_rows(table: str) -> None:
        working_copy.stored(table).replace(
            _exclude_rows(table, working_copy[table], moved[table])
        )

    map_concurrently(working_copy.spark, delete_rows, moved)


def archive_past_events(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = policy.ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive events that ended before ``cutoff`` and return archived and active row counts.

    Performances, gigs, listings, tickets and incident rows are archived with their event, under its
    start year. An order is archived once all its tickets are, under their latest archive year, so
    no active row references an archived one. The ``archive/<table>`` tables are partitioned by
    ``archive_year``, which is null in the result for active rows.
    """
    working_copy = open_journal(spark, source, out_dir).copy
    archived = {}

    def archive_rows(table: str, df: DataFrame) -> None:
        archived[table] = _append_missing_rows(
            working_copy, "archive", table, df, ["archive_year"]
        )

    def archive_child_rows(table: str, parent: str = "live_event") -> None:
        parent_years = archived[parent].select(id_column(parent), "archive_year")
        archive_rows(table, working_copy[table].join(parent_years, id_column(parent)))

    past_events = working_copy["live_event"].filter(
        (col("begin_date") < cutoff) & (col("end_date") < cutoff)
    )
    archive_rows(
        "live_event", past_events.withColumn("archive_year", year("begin_date"))
    )
    map_concurrently(spark, archive_child_rows, ["performance", "gig", "event_seller"])
    archive_child_rows("ticket", "event_seller")
    archive_child_rows("incident_log", "ticket")
    _delete_moved_rows(working_copy, archived)

    order_years = (
        archived["ticket"]
        .groupBy("order_id")
        .agg(F.max("archive_year").alias("archive_year"))
    )
    orders_to_archive = order_years.join(
        working_copy["ticket"].select("order_id").distinct(), "order_id", "left_anti"
    )
    archive_rows(
        "ticket_order", working_copy["ticket_order"].join(orders_to_archive, "order_id")
    )
    _delete_moved_rows(working_copy, {"ticket_order": archived["ticket_order"]})

    all_rows = union_all(
        union_all([archived_df, working_copy[table]], fill_missing=True).select(
            lit(table).alias("table_name"),
            "archive_year",
            col(id_column(table)).alias("id"),
        )
        for table, archived_df in archived.items()
    )
    return all_rows.groupBy("table_name", "archive_year").agg(
        count("*").alias("num_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def _find_underage_orders(
    working_copy: WorkingCopy, minors: DataFrame, as_of: date
) -> DataFrame:
    """Return orders by ``minors`` and VIP orders by other patrons under 21, with a ``reason``."""
    under_21_orders = orders_for_patrons(
        working_copy, patrons_under_age(working_copy, policy.VIP_AGE, as_of)
    )
    orders = orders_with_vip_flag(working_copy.replacing(ticket_order=under_21_orders))
    reason = when(col("minor"), "under_18").when(col("is_vip"), "vip_under_21")
    flagged_orders = with_flag(orders, minors, "cust_id", "minor").withColumn(
        "reason", reason
    )
    return flagged_orders.drop("is_vip", "minor").dropna(subset=["reason"])


def quarantine_age_violations(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Quarantine rows that violate the age rules so that the table-wide checks pass again.

    Moves minors and all their orders, the VIP orders of other patrons under 21, and the tickets of
    those orders to ``quarantine/<table>``. The incident log keeps every row, but references to
    those tickets are set to null; the originals are saved in ``quarantine/incident_log``. Returns
    each quarantined row with its patron, its reason and the number of incident rows that
    referenced it or its tickets.
    """
    working_copy = open_journal(spark, source, out_dir).copy
    audit_date = policy.audit_date(as_of)
    quarantined = {}

    def quarantine(table: str, df: DataFrame) -> DataFrame:
        quarantined[table] = _append_missing_rows(working_copy, "quarantine", table, df)
        return quarantined[table]

    minors = patrons_under_age(working_copy, policy.ADULT_AGE, audit_date).withColumn(
        "reason", lit("under_18")
    )
    orders = quarantine(
        "ticket_order",
        _find_underage_orders(working_copy, quarantine("patron", minors), audit_date),
    )
    order_reasons = orders.select("order_id", "cust_id", "reason")
    tickets = quarantine(
        "ticket", working_copy["ticket"].join(order_reasons, "order_id")
    )
    incidents = working_copy["incident_log"]
    linked_incidents = incidents.join(
        tickets.select("ticket_id", *order_reasons.columns), "ticket_id"
    )
    quarantined_incidents = _append_missing_rows(
        working_copy, "quarantine", "incident_log", linked_incidents
    )

    _delete_moved_rows(working_copy, quarantined)
    updated_incidents = with_flag(incidents, tickets, "ticket_id", "gone").withColumn(
        "ticket_id", when(~col("gone"), col("ticket_id"))
    )
    working_copy.stored("incident_log").replace(
        updated_incidents.select(incidents.columns)
    )
    violations = patrons_under_age(
        working_copy, policy.ADULT_AGE, audit_date
    ), rule_vip_under_21(spark, working_copy, as_of=audit_date)
    if not all(df.isEmpty() for df in violations):
        raise RuntimeError(
            "an age rule is still broken; the tables changed during the quarantine"
        )

    def build_report(table: str) -> DataFrame:
        id_col = id_column(table)
        counts = quarantined_incidents.groupBy(id_col).agg(
            count("*").alias("incident_rows")
        )
        key_cols = lit(table).alias("table_name"), col(id_col).alias("row_id")
        df = with_counts(quarantined[table], id_col, counts)
        return df.select(*key_cols, "cust_id", "reason", "incident_rows")

    return union_all(map(build_report, quarantined))
