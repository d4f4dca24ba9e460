"""Derived columns: aggregates from other tables, joined to performers, events or sellers.

All rows of the base table are preserved. Nothing is persisted; each column is computed on read,
for all rows at once.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    try_divide,
)

from stubline import policy
from stubline.functions.clock import minutes_between
from stubline.functions.text import matches_any
from stubline.operators.joins import with_counts
from stubline.operators.keys import require
from stubline.plans.lineups import appearances, performances_of_type, performers_of_type
from stubline.plans.sales import vip_per_event
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.views import publish_view


def _orchestra_totals_per_event(tables: Tables) -> DataFrame:
    return (
        performances_of_type(tables, policy.ORCHESTRA)
        .groupBy("event_id")
        .agg(
            count("*").alias("num_sets"),
            F.sum(minutes_between("start_us", "end_us")).alias("total_orchestra_time"),
        )
    )


def extended_performers(tables: Tables) -> DataFrame:
    """Return the performer table with ``num_of_singers_musicians``."""
    music_performance_counts = (
        appearances(tables)
        .join(
            performers_of_type(tables, *policy.MUSIC_TYPES), "performer_id", "left_semi"
        )
        .withColumnRenamed("num_of_event", "num_of_singers_musicians")
    )
    return with_counts(tables["performer"], "performer_id", music_performance_counts)


def performer_music_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count each performer's performances as a musician or singer.

    Other performer types get 0. Published as the view ``performer_extended``.
    """
    return publish_view(
        open_tables(spark, source), "performer_extended", extended_performers
    )


def event_orchestra_minutes(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return the number of orchestra performances and their total minutes for each event.

    The total is null, not 0, if no performance has both a start and an end time. With ``strict``,
    the job fails if an event has multiple orchestra performances instead of summing them.
    """
    tables = open_tables(spark, source)
    events = (
        tables["live_event"]
        .select("event_id")
        .join(_orchestra_totals_per_event(tables), "event_id", "left")
        .fillna(0, ["num_sets"])
    )
    if strict:
        error_message = format_string("event %d has several orchestra sets", "event_id")
        return require(events, col("num_sets") <= 1, error_message)
    return events


def event_vip_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Count VIP and VVIP tickets per event. An order's fee applies to all of its tickets."""
    tables = open_tables(spark, source)
    events = tables["live_event"].select("event_id", "event_name")
    return with_counts(events, "event_id", vip_per_event(tables))


def event_music_performers(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct singers and musicians per event."""
    tables = open_tables(spark, source)
    performer_counts = (
        performances_of_type(tables, *policy.MUSIC_TYPES)
        .groupBy("event_id")
        .agg(count_distinct("performer_id").alias("num_music_performers"))
    )
    events = tables["live_event"].select("event_id", "event_name")
    return with_counts(events, "event_id", performer_counts)


def extended_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the event table with its VIP ticket count and its orchestra minutes."""
    tables = open_tables(spark, source)
    events = with_counts(tables["live_event"], "event_id", vip_per_event(tables))
    return events.join(
        _orchestra_totals_per_event(tables).drop("num_sets"), "event_id", "left"
    )


def extended_sellers(
    tables: Tables, before: date = policy.INJURY_RATIO_CUTOFF, strict: bool = False
) -> DataFrame:
    """Return the seller table with ``num_links``, ``num_injury_links`` and their ratio."""
    events_before_cutoff = tables["live_event"].filter(col("begin_date") < before)
    listings = tables["event_seller"].join(
        events_before_cutoff, "event_id", "left_semi"
    )
    is_injury = matches_any("incident_type_name", policy.INJURY)
    types = tables.codes("incident_type").select(
        "incident_type_id", is_injury.alias("is_injury")
    )
    link_counts = (
        tables["incident_log"]
        .join(types, "incident_type_id")
        .join(tables["ticket"], "ticket_id")
        .groupBy("event_seller_id")
        .agg(count("*").alias("links"), count_if("is_injury").alias("injuries"))
        .join(listings, "event_seller_id")
        .groupBy("ticket_seller_id")
        .agg(
            F.sum("links").alias("num_links"),
            F.sum("injuries").alias("num_injury_links"),
        )
    )
    sellers = with_counts(tables["ticket_seller"], "ticket_seller_id", link_counts)
    if strict:
        error_message = format_string(
            "seller %d has no incident links", "ticket_seller_id"
        )
        sellers = require(sellers, col("num_links") > 0, error_message)
    injury_ratio = try_divide("num_injury_links", "num_links").cast("float")
    return sellers.withColumn(f"pct_of_injury_before_{before.year}", injury_ratio)


def seller_injury_ratio(
    spark: SparkSession,
    source: Source,
    *,
    before: date = policy.INJURY_RATIO_CUTOFF,
    strict: bool = False,
) -> DataFrame:
    """Compute each seller's ratio of injury links to all incident links before a cutoff date.

    A link is an incident log row of a known type whose ticket the seller sold for an event starting
    before ``before``. The ratio ranges from 0 to 1. For a seller without links it is null, or the
    job fails if ``strict`` is set. Published as the view ``ticket_seller_extended``.
    """
    build_view = partial(extended_sellers, before=before, strict=strict)
    return publish_view(
        open_tables(spark, source), "ticket_seller_extended", build_view
    )
