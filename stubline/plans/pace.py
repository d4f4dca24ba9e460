"""Event sales pace. Tickets are pre-aggregated by day to bound the size of window partitions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lag, to_date, zeroifnull

from stubline.functions.text import match_key
from stubline.operators.joins import attach, union_all
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, open_tables


def _with_previous_edition(events: DataFrame) -> DataFrame:
    keyed_events = events.withColumn("name_key", match_key("event_name"))
    window = Window.partitionBy("name_key").orderBy("begin_date")
    editions = (
        keyed_events.groupBy("name_key", "begin_date")
        .agg(F.min("event_id").alias("lowest"))
        .select(
            "name_key",
            "begin_date",
            lag("lowest").over(window).alias("previous_event_id"),
        )
    )
    return attach(keyed_events, editions, ["name_key", "begin_date"], "left")


def _cumulative_tickets(event_id_col: str) -> Column:
    window = Window.partitionBy(event_id_col).orderBy(desc("days_before"))
    return F.sum(zeroifnull("num_tickets")).over(window)


def event_sales_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each event's cumulative daily sales with its previous edition at the same lead time.

    Returns one row per event and day with a sale; ``days_before`` is negative after the start date.
    The previous edition is the latest earlier event with the same name; ties go to the lowest id.
    """
    tables = open_tables(spark, source)
    events = _with_previous_edition(tables["live_event"].dropna(subset=["begin_date"]))
    days_before = datediff("begin_date", "day").cast("long").alias("days_before")
    daily = materialize(
        tables["ticket"]
        .dropna(subset=["issued_at"])
        .groupBy("event_seller_id", to_date("issued_at").alias("day"))
        .count()
        .join(tables["event_seller"], "event_seller_id")
        .join(events, "event_id")
        .groupBy("event_id", "previous_event_id", days_before)
        .agg(F.sum("count").alias("num_tickets"))
    )
    join_keys = ["previous_event_id", "days_before"]
    sales = daily.select(
        col("event_id").alias("previous_event_id"), "days_before", "num_tickets"
    )
    previous_totals = (
        union_all(
            [sales, daily.select(join_keys).dropna().distinct()], fill_missing=True
        )
        .withColumn("previous_to_date", _cumulative_tickets("previous_event_id"))
        .filter(col("num_tickets").isNull())
        .drop("num_tickets")
    )
    current_event_cols = ["event_id", "days_before", "num_tickets", "tickets_to_date"]
    return (
        daily.withColumn("tickets_to_date", _cumulative_tickets("event_id"))
        .transform(attach, previous_totals, join_keys, "left")
        .select(*current_event_cols, "previous_event_id", "previous_to_date")
    )
