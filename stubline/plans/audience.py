"""Ticket buyer reports: audience sizes, ages, heavy buyers and audience overlap between events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from stubline.operators.joins import attach
from stubline.operators.similarity import similar_sets
from stubline.plans.lineups import bookings
from stubline.plans.sales import event_buyers, tickets_per_order
from stubline.sources.tables import Source, open_tables

# 2 ** 13 HyperLogLog registers give a standard error of about 1.2%.
_SKETCH_BITS = 13

# Bounds the relative rank error of each quantile at 0.1%.
_QUANTILE_ACCURACY = 1000


def approx_performer_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct ticket buyers across each performer's events.

    Builds one HyperLogLog sketch of a few kilobytes per event and merges them per performer, which
    avoids joining buyers to performers. ``num_events`` counts the events with at least one buyer.
    """
    tables = open_tables(spark, source)
    sketches = (
        event_buyers(tables, tables["live_event"])
        .groupBy("event_id")
        .agg(hll_sketch_agg("cust_id", _SKETCH_BITS).alias("buyers"))
    )
    return (
        attach(bookings(tables), sketches, "event_id")
        .groupBy("performer_id")
        .agg(
            count("*").alias("num_events"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("audience"),
        )
    )


def approx_buyer_age_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of buyer age, in days, for each event.

    Age is calculated as of the event's first day, and each buyer is counted once per ticket.
    """
    tables = open_tables(spark, source)
    events = tables["live_event"].filter(col("begin_date").isNotNull())
    patrons = tables["patron"].filter(col("cust_dob").isNotNull())
    age_days = datediff("begin_date", "cust_dob").cast("long")
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        age_days, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        tables["ticket"]
        .join(tables["ticket_order"].join(patrons, "cust_id"), "order_id")
        .join(tables["event_seller"].join(events, "event_id"), "event_seller_id")
        .groupBy("event_id")
        .agg(
            count("*").alias("num_tickets"),
            *(quantiles[i].alias(f"p{p}_days") for i, p in enumerate(percentiles)),
        )
    )


def approx_heavy_buyers(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Find likely resellers: accounts that hold at least ``1 / one_in`` of all tickets.

    Tickets have to be joined to orders anyway, after which an exact count per account costs little
    more than a sketch, so ``est_tickets`` is exact.
    """
    tables = open_tables(spark, source)
    accounts = (
        tickets_per_order(tables)
        .join(tables["ticket_order"].filter(col("cust_id").isNotNull()), "order_id")
        .groupBy("cust_id")
        .agg(F.sum("num_tickets").alias("est_tickets"))
    )
    total = accounts.select(F.sum("est_tickets")).scalar()
    return accounts.withColumn("total_tickets", total).filter(
        col("est_tickets") * one_in >= col("total_tickets")
    )


def approx_similar_events(
    spark: SparkSession, source: Source, *, threshold: float = 0.3, min_buyers: int = 5
) -> DataFrame:
    """Find pairs of events with similar sets of buyers.

    ``similarity`` is the Jaccard similarity of the two buyer sets. The search prunes candidates
    rather than sampling, so every pair at or above ``threshold`` is found.
    """
    tables = open_tables(spark, source)
    audiences = event_buyers(tables, tables["live_event"]).select("event_id", "cust_id")
    pairs = similar_sets(audiences.toDF("set", "item"), threshold, min_buyers)
    return pairs.toDF(
        "first_event_id", "second_event_id", "shared_buyers", "similarity"
    )
