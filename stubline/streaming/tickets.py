"""Streaming aggregations that join the ticket stream to static tables.

Each micro-batch is reduced to partial aggregates that can be merged in any order, so late tickets
need no special handling and earlier ones are never reread. Only changed totals are written. Joins
start from the batch, so a small one is broadcast and the large tables are scanned but not shuffled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, struct, to_date, when

from stubline import policy
from stubline.functions.dates import is_under_age
from stubline.functions.text import match_key
from stubline.loads.refresh import add_performer_tickets, get_performer_ticket_table
from stubline.operators.joins import with_counts
from stubline.plans.performers import rank_top_performers
from stubline.plans.sales import attendance_patrons, vip_per_event
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.warehouse import Warehouse
from stubline.streaming.feed import Backfill, Feed


def stream_event_vip_tickets(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    feed: Feed = Backfill(),
) -> DataFrame:
    """Maintain each event's ticket and VIP ticket counts in the ``event_tickets`` table."""
    warehouse = Warehouse(spark, out_dir)
    totals_table = warehouse.table(
        "event_tickets",
        "event_id long, num_tickets long, num_of_vvip_and_vip long, last_issued_at timestamp_ntz",
        ["event_id"],
    )
    aggregations = {
        "num_tickets": F.sum,
        "num_of_vvip_and_vip": F.sum,
        "last_issued_at": F.max,
    }

    def process_batch(tables: Tables, batch_label: str) -> None:
        sales = (
            tables["ticket"]
            .groupBy("event_seller_id")
            .agg(count("*").alias("tickets"), F.max("issued_at").alias("latest"))
            .join(tables["event_seller"], "event_seller_id")
            .groupBy("event_id")
            .agg(
                F.sum("tickets").alias("num_tickets"),
                F.max("latest").alias("last_issued_at"),
            )
            .join(tables["live_event"].select("event_id"), "event_id")
        )
        totals_table.accumulate(
            with_counts(sales, "event_id", vip_per_event(tables)),
            batch_label,
            aggregations,
        )

    feed.run(
        open_tables(spark, source),
        ["ticket"],
        warehouse,
        "event_tickets",
        process_batch,
    )
    return totals_table.read()


def stream_performer_leaderboard(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    feed: Feed = Backfill(),
    top: int = 100,
) -> DataFrame:
    """Maintain the top performers by ticket count in the ``leaderboard`` table.

    It holds every performer with a rank of at most ``top``, so ties can add extra rows.
    """
    warehouse = Warehouse(spark, out_dir)
    totals_table = get_performer_ticket_table(warehouse, "leaderboard_totals")
    leaderboard_table = warehouse.table(
        "leaderboard",
        "performer_id long, performer_name string, num_of_ticket long, performer_ticket_rank long",
    )

    def process_batch(tables: Tables, batch_label: str) -> None:
        add_performer_tickets(totals_table, tables, batch_label)
        totals = totals_table.read()
        ranks = (
            rank_top_performers(totals, top)
            .select("num_of_ticket", "performer_ticket_rank")
            .distinct()
        )
        top_performers = totals.join(ranks, "num_of_ticket").join(
            tables["performer"], "performer_id"
        )
        leaderboard_table.replace(
            top_performers.select(leaderboard_table.schema.names), batch_label
        )

    feed.run(
        open_tables(spark, source), ["ticket"], warehouse, "leaderboard", process_batch
    )
    return leaderboard_table.read()


def _alerts(daily_counts: DataFrame, threshold: int) -> DataFrame:
    """Return event names whose total exceeds the threshold, given at most one row per name and day."""
    running_total = F.sum("tickets").over(
        Window.partitionBy("name_key").orderBy(asc_nulls_last("day"))
    )
    return (
        daily_counts.withColumn("over_on", when(running_total > threshold, col("day")))
        .groupBy("name_key")
        .agg(
            F.sum("tickets").alias("num_tickets"), F.min("over_on").alias("crossed_on")
        )
        .filter(col("num_tickets") > threshold)
    )


def stream_attendance_alerts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    feed: Feed = Backfill(),
    threshold: int = policy.ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Maintain one alert per event name above the attendance threshold in ``attendance_alert``.

    ``crossed_on`` is the day on which sales exceeded the threshold; a late ticket can move it
    earlier, and it is null while too few tickets have a timestamp. Only aggregates are stored.
    """
    warehouse = Warehouse(spark, out_dir)
    daily_table = warehouse.table(
        "attendance_daily",
        "name_key string, day date, tickets long",
        ["name_key", "day"],
    )
    alerts_table = warehouse.table(
        "attendance_alert",
        "name_key string, num_tickets long, crossed_on date",
        ["name_key"],
    )

    def process_batch(tables: Tables, batch_label: str) -> None:
        sales = (
            tables["ticket"]
            .join(tables["ticket_order"], "order_id")
            .join(attendance_patrons(tables), "cust_id")
            .groupBy("event_seller_id", to_date("issued_at").alias("day"))
            .count()
            .join(tables["event_seller"], "event_seller_id")
            .join(tables["live_event"], "event_id")
            .groupBy(match_key("event_name").alias("name_key"), "day")
            .agg(F.sum("count").alias("tickets"))
        )
        daily_table.accumulate(sales, batch_label, {"tickets": F.sum})
        updated_keys = (
            daily_table.read_commit(batch_label).select("name_key").distinct()
        )
        alerts_table.upsert(
            _alerts(daily_table.read(only=updated_keys), threshold), batch_label
        )

    feed.run(
        open_tables(spark, source),
        ["ticket"],
        warehouse,
        "attendance_alert",
        process_batch,
    )
    return alerts_table.read()


def stream_barred_sellers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    feed: Feed = Backfill(),
) -> DataFrame:
    """Maintain the ``barred_seller`` table of sellers who issued a ticket to someone under 18.

    Age is calculated as of the issue date, so a seller is never removed. A late ticket can only
    move ``barred_since`` earlier.
    """
    warehouse = Warehouse(spark, out_dir)
    barred_table = warehouse.table(
        "barred_seller",
        "ticket_seller_id long, num_offences long, "
        "first_offence struct<barred_since: timestamp_ntz, first_ticket_id: long>",
        ["ticket_seller_id"],
    )

    def process_batch(tables: Tables, batch_label: str) -> None:
        offence = struct(
            col("issued_at").alias("barred_since"),
            col("ticket_id").alias("first_ticket_id"),
        )
        offenders = (
            tables["ticket"]
            .join(tables["ticket_order"], "order_id")
            .join(tables["patron"], "cust_id")
            .filter(is_under_age("cust_dob", policy.ADULT_AGE, to_date("issued_at")))
            .join(tables["event_seller"], "event_seller_id")
            .groupBy("ticket_seller_id")
            .agg(
                count("*").alias("num_offences"), F.min(offence).alias("first_offence")
            )
            .join(tables["ticket_seller"], "ticket_seller_id", "left_semi")
        )
        barred_table.accumulate(
            offenders, batch_label, {"num_offences": F.sum, "first_offence": F.min}
        )

    feed.run(
        open_tables(spark, source),
        ["ticket"],
        warehouse,
        "barred_seller",
        process_batch,
    )
    return barred_table.read().select(
        "ticket_seller_id", "num_offences", "first_offence.*"
    )
