"""Idempotent merges and upserts. Each compares its input with the current state of the table."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, desc_nulls_last, struct, when

from stubline.functions.text import match_key
from stubline.loads.decisions import decide_listings
from stubline.loads.journal import open_journal
from stubline.loads.requests import (
    select_rejects,
    is_accepted,
    mark_rejected,
    parse_requests,
)
from stubline.operators.joins import attach, with_counts
from stubline.operators.keys import resolve_keys, with_surrogate_ids
from stubline.operators.ranking import top_n_per_group
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, Tables

_LISTING_KEY = ["ticket_seller_id", "event_id"]


def merge_event_sellers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge the requested seller and event pairs into the listings, inserting only new pairs.

    An existing pair is reported as ``kept`` with its lowest id. Requests that cannot be resolved
    are written to ``rejected_listing_merge``.
    """
    working_copy = open_journal(spark, source, out_dir).copy
    listings = working_copy["event_seller"]
    requests = materialize(
        decide_listings(
            parse_requests(working_copy["load_request"], "event_seller"), working_copy
        )
    )
    existing_pairs = listings.groupBy(_LISTING_KEY).agg(
        F.min("event_seller_id").alias("listed_id")
    )
    requested_pairs = (
        requests.filter(is_accepted())
        .groupBy(_LISTING_KEY)
        .agg(
            F.count("*").alias("num_requests"),
            F.min("request_id").alias("first_request"),
        )
        .join(existing_pairs, _LISTING_KEY, "left")
    )
    is_new = col("listed_id").isNull()
    merged = with_surrogate_ids(
        requested_pairs, listings, "event_seller_id", "first_request", is_new
    )

    working_copy.warehouse.table("rejected_listing_merge").replace(
        select_rejects(requests)
    )
    working_copy.stored("event_seller").append(
        merged.filter(is_new).select(listings.columns)
    )
    return merged.select(
        *_LISTING_KEY,
        coalesce("listed_id", "event_seller_id").alias("event_seller_id"),
        "num_requests",
        when(is_new, "inserted").otherwise("kept").alias("outcome"),
    )


def upsert_events(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert the requested events by name and begin date; the latest request sets the end date.

    An existing event keeps its id and the spelling of its name. Requests that lack a name or a
    valid date, or whose key matches multiple events, are written to ``rejected_event_upsert``.
    """
    working_copy = open_journal(spark, source, out_dir).copy
    events = working_copy["live_event"]
    requests = mark_rejected(
        parse_requests(working_copy["load_request"], "event"),
        missing_name=col("event_name").isNull(),
        missing_date=col("begin_date").isNull() | col("end_date").isNull(),
    )
    latest_requests = top_n_per_group(
        requests.filter(is_accepted()).withColumn("name_key", match_key("event_name")),
        ["name_key", "begin_date"],
        [desc_nulls_last("requested_at"), desc("request_id")],
        1,
        "place",
    )
    stored_events = events.withColumn(
        "stored", struct("event_id", "event_name", "end_date")
    )
    outcome = (
        when(col("matches") == 0, "inserted")
        .when(col("matches") > 1, "ambiguous")
        .when(col("stored.end_date") == col("end_date"), "unchanged")
        .otherwise("updated")
    )
    matched = resolve_keys(
        latest_requests,
        stored_events,
        ["event_name", "begin_date"],
        "stored",
        "matches",
    )
    merged = with_surrogate_ids(
        matched, events, "event_id", "request_id", col("matches") == 0
    )
    merged = merged.withColumns(
        {
            "outcome": outcome,
            "event_id": coalesce("stored.event_id", "event_id"),
            "event_name": coalesce("stored.event_name", "event_name"),
            "old_end_date": col("stored.end_date"),
        }
    )

    ambiguous = select_rejects(
        mark_rejected(merged, ambiguous_event=col("matches") > 1)
    )
    rejects = select_rejects(requests).unionByName(ambiguous)
    working_copy.warehouse.table("rejected_event_upsert").replace(rejects)
    changes = merged.filter(col("outcome").isin("inserted", "updated"))
    working_copy.stored("live_event").upsert(changes.select(events.columns))
    return merged.select(
        "request_id", "event_id", "end_date", "old_end_date", "outcome"
    )


def _find_duplicate_listings(tables: Tables) -> DataFrame:
    ticket_counts = (
        tables["ticket"]
        .groupBy("event_seller_id")
        .agg(F.count("*").alias("tickets_moved"))
    )
    listings = with_counts(
        tables["event_seller"].dropna(subset=_LISTING_KEY),
        "event_seller_id",
        ticket_counts,
    )
    survivors = (
        listings.groupBy(_LISTING_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("event_seller_id").alias("survivor_id"),
            F.sum("tickets_moved").alias("survivor_tickets"),
        )
        .filter(col("copies") > 1)
    )
    return (
        attach(listings, survivors, _LISTING_KEY)
        .filter(col("event_seller_id") != col("survivor_id"))
        .select("event_seller_id", "survivor_id", "tickets_moved", "survivor_tickets")
    )


def merge_duplicate_listings(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate listings by seller and event, keeping the oldest and reassigning tickets to it.

    Returns one row per removed listing. These rows are written to ``merged_listing`` first, so an
    interrupted merge can resume from them. Tickets are reassigned before listings are deleted, so
    no ticket is orphaned between the two writes.
    """
    working_copy = open_journal(spark, source, out_dir).copy
    merge_log = working_copy.warehouse.table("merged_listing")
    listings = working_copy.stored("event_seller")
    labels = (f"listing_merge_{number}" for number in count(1))
    label = next(label for label in labels if not listings.has(label))
    duplicates = merge_log.replace(_find_duplicate_listings(working_copy), label)

    if not duplicates.isEmpty():
        tickets = working_copy["ticket"]
        remapped_tickets = tickets.join(
            duplicates, "event_seller_id", "left"
        ).withColumn("event_seller_id", coalesce("survivor_id", "event_seller_id"))
        working_copy.stored("ticket").replace(remapped_tickets.select(tickets.columns))
    listings.replace(
        listings.read().join(duplicates, "event_seller_id", "left_anti"), label
    )
    return duplicates
