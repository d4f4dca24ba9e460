"""Basic aggregations and rankings over one or two tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from stubline import policy
from stubline.functions.text import match_key
from stubline.operators.joins import union_all, with_counts
from stubline.operators.ranking import with_rank
from stubline.plans.lists import event_calendar
from stubline.plans.sales import tickets_per_event, tickets_per_order
from stubline.sources.schemas import SCHEMAS
from stubline.sources.tables import Source, Tables, open_tables


def _events_with_sales(tables: Tables) -> DataFrame:
    events = tables["live_event"].select("event_id", "event_name")
    return events.join(tickets_per_event(tables), "event_id")


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each table."""
    tables = open_tables(spark, source)
    return union_all(
        tables[name].select(lit(name).alias("table_name"), count("*").alias("num_rows"))
        for name in SCHEMAS
    )


def listing_ticket_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count tickets per listing id, both in total and with a non-null order id."""
    return (
        open_tables(spark, source)["ticket"]
        .groupBy("event_seller_id")
        .agg(count("*").alias("num_tickets"), count("order_id").alias("num_with_order"))
    )


def seller_listing_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seller with its listing count."""
    tables = open_tables(spark, source)
    listing_counts = (
        tables["event_seller"]
        .groupBy("ticket_seller_id")
        .agg(count("*").alias("num_listings"))
    )
    return with_counts(tables["ticket_seller"], "ticket_seller_id", listing_counts)


def sellers_per_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count sellers and distinct raw spellings per normalized country name."""
    return (
        open_tables(spark, source)["ticket_seller"]
        .groupBy(match_key("ticket_seller_country").alias("country"))
        .agg(
            count("*").alias("num_sellers"),
            count_distinct("ticket_seller_country").alias("num_spellings"),
        )
    )


def order_ticket_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ticket count for each order, or 0 if no tickets were issued."""
    tables = open_tables(spark, source)
    orders = tables["ticket_order"].select("order_id")
    return with_counts(orders, "order_id", tickets_per_order(tables))


def bulk_orders(
    spark: SparkSession, source: Source, *, more_than: int = 10
) -> DataFrame:
    """Return the order ids whose ticket count exceeds ``more_than``."""
    counts = tickets_per_order(open_tables(spark, source))
    return counts.filter(col("order_id").isNotNull() & (col("num_tickets") > more_than))


def event_security_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of gigs with the Security role for each staffed event id."""
    tables = open_tables(spark, source)
    gigs = tables["gig"].filter(col("event_id").isNotNull())
    return (
        tables.flag_label(gigs, "is_security", "staff_role", policy.SECURITY)
        .groupBy("event_id")
        .agg((count_if("is_security") / count("*")).alias("security_share"))
    )


def event_daily_crowds(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets per day for each event; null unless the event has a positive duration."""
    tables = open_tables(spark, source)
    events = with_counts(
        event_calendar(spark, tables), "event_id", tickets_per_event(tables)
    )
    per_day = when(col("num_days") > 0, try_divide("num_tickets", "num_days"))
    return events.select(
        "event_id", "num_days", "num_tickets", per_day.alias("tickets_per_day")
    )


def above_average_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return events whose ticket count exceeds the average across events with sales."""
    events = _events_with_sales(open_tables(spark, source))
    return events.filter(
        col("num_tickets") > events.select(avg("num_tickets")).scalar()
    )


def event_ticket_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank events by tickets sold. Ties share a rank and leave gaps."""
    return with_rank(
        _events_with_sales(open_tables(spark, source)), "num_tickets", "ticket_rank"
    )


def patron_loyalty_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Assign buyers to tiers by dense rank of order count. Tier 1 has the fewest orders."""
    orders = open_tables(spark, source)["ticket_order"].filter(
        col("cust_id").isNotNull()
    )
    order_counts = orders.groupBy("cust_id").agg(count("*").alias("num_orders"))
    return with_rank(order_counts, "num_orders", "tier", descending=False, dense=True)
