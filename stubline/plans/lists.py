"""Row-level queries for the box office and for drilling down from report metrics to source rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from stubline import policy
from stubline.functions.clock import minutes_between
from stubline.functions.dates import birthday_at_age, is_under_age
from stubline.functions.text import matches_any
from stubline.sources.tables import Source, open_tables


def table_rows(
    spark: SparkSession, source: Source, *, table: str = "ticket"
) -> DataFrame:
    """Read one table with its declared schema."""
    return open_tables(spark, source)[table]


def event_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """List the events with their first and last day and their duration in days."""
    return open_tables(spark, source)["live_event"].select(
        "event_id",
        "event_name",
        col("begin_date").alias("first_day"),
        col("end_date").alias("last_day"),
        (datediff("end_date", "begin_date").cast("long") + 1).alias("num_days"),
    )


def events_before(
    spark: SparkSession, source: Source, *, day: date = policy.INJURY_RATIO_CUTOFF
) -> DataFrame:
    """List the events that begin before ``day``, which defaults to the injury ratio cutoff."""
    return open_tables(spark, source)["live_event"].filter(col("begin_date") < day)


def gigs_in_role(
    spark: SparkSession, source: Source, *, role: str = policy.SECURITY
) -> DataFrame:
    """List the staff assignments for the given ``role``."""
    tables = open_tables(spark, source)
    gigs = tables["gig"].join(
        tables.labelled("staff_role", role), "role_id", "left_semi"
    )
    return gigs.select("gig_id", "event_id", "role_id")


def orders_with_fee(
    spark: SparkSession, source: Source, *, fees: Sequence[str] = policy.VIP_FEES
) -> DataFrame:
    """List the orders whose fee is one of ``fees``, with that fee's name as stored."""
    tables = open_tables(spark, source)
    orders = tables["ticket_order"].join(tables.labelled("fee", *fees), "fee_id")
    return orders.select("order_id", "cust_id", "fee_name", "ordered_at")


def performers_except(
    spark: SparkSession, source: Source, *, types: Sequence[str] = policy.MUSIC_TYPES
) -> DataFrame:
    """List the performers whose type name is non-null and not in ``types``."""
    tables = open_tables(spark, source)
    other_types = tables.codes("performer_type").filter(
        ~matches_any("performer_type_name", *types)
    )
    performers = tables["performer"].join(other_types, "performer_type_id")
    return performers.select("performer_id", "performer_name", "performer_type_name")


def unlinked_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """List the tickets with a null ``order_id`` or ``event_seller_id``."""
    tickets = open_tables(spark, source)["ticket"]
    return tickets.filter(col("order_id").isNull() | col("event_seller_id").isNull())


def orders_with_patrons(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders of registered patrons with the patron's name."""
    tables = open_tables(spark, source)
    orders = tables["ticket_order"].join(tables["patron"], "cust_id")
    return orders.select(
        "order_id", "ordered_at", "cust_id", "cust_fname", "cust_lname"
    )


def ticket_details(spark: SparkSession, source: Source) -> DataFrame:
    """List the tickets whose foreign keys all resolve, with their event, seller and fee."""
    tables = open_tables(spark, source)
    listings = (
        tables["event_seller"]
        .join(tables["live_event"], "event_id")
        .join(tables["ticket_seller"], "ticket_seller_id")
    )
    return (
        tables["ticket"]
        .join(tables["ticket_order"].join(tables.codes("fee"), "fee_id"), "order_id")
        .join(listings, "event_seller_id")
        .select("ticket_id", "order_id", "event_name", "ticket_seller_name", "fee_name")
    )


def set_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each performance's duration in minutes, calculated as for the orchestra total."""
    minutes = minutes_between("start_us", "end_us").alias("minutes")
    return open_tables(spark, source)["performance"].select(
        "performance_id", "event_id", minutes
    )


def patron_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dates on which each patron becomes old enough to buy tickets and VIP tickets."""
    return open_tables(spark, source)["patron"].select(
        "cust_id",
        birthday_at_age("cust_dob", policy.ADULT_AGE).alias("adult_on"),
        birthday_at_age("cust_dob", policy.VIP_AGE).alias("vip_from"),
    )


def patron_restrictions(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Flag whether each patron is under each age limit on ``as_of``; null without a birth date."""
    as_of_date = policy.audit_date(as_of)
    return open_tables(spark, source)["patron"].select(
        "cust_id",
        is_under_age("cust_dob", policy.ADULT_AGE, as_of_date).alias("under_18"),
        is_under_age("cust_dob", policy.VIP_AGE, as_of_date).alias("under_21"),
    )
