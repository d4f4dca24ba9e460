"""Streaming jobs over orders: fulfilment tracking and sessionization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    hour,
    lead,
    least,
    lit,
    minute,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from stubline.functions.clock import minutes, whole_seconds_between
from stubline.operators.joins import union_old_and_new, union_all
from stubline.operators.running import with_prefix_maxima
from stubline.plans.sales import orders_with_vip_flag
from stubline.sources.scratch import materialize, materialized
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.warehouse import DELETED, StoredTable, Warehouse
from stubline.streaming.feed import Backfill, Feed


def _with_ticket_delays(
    tickets: DataFrame, orders: DataFrame, within_minutes: int
) -> DataFrame:
    """Add the matched order id as ``found`` and, for on-time tickets, the delay as ``wait``."""
    ordered_at = col("ordered_at")
    issued_at = col("issued_at")
    is_on_time = issued_at.between(ordered_at, ordered_at + minutes(within_minutes))
    order_times = orders.select(col("order_id").alias("found"), ordered_at)
    return (
        tickets.join(order_times, col("order_id") == col("found"), "left")
        .withColumn(
            "wait", when(is_on_time, whole_seconds_between(ordered_at, issued_at))
        )
        .drop("ordered_at")
    )


def _match_tickets(
    orders: DataFrame,
    new_tickets: DataFrame,
    waiting_tickets: DataFrame,
    within_minutes: int,
) -> DataFrame:
    """Return per-order totals of new on-time tickets, plus each ticket that starts or stops waiting.

    Counting ``ticket_id`` makes both branches need the same columns, so they reuse the join's
    shuffle. Grouping by ``found`` instead of ``order_id`` lets Spark split a skewed join key.
    """
    new_df, waiting_df = (
        _with_ticket_delays(df, orders, within_minutes)
        for df in (new_tickets, waiting_tickets)
    )
    has_order = col("found").isNotNull()
    is_on_time = col("wait").isNotNull()
    totals = new_df.groupBy("found").agg(
        count(when(is_on_time, col("ticket_id"))).alias("added"),
        F.min("wait").alias("wait"),
    )
    newly_matched = waiting_df.filter(has_order).withColumn(
        "added", is_on_time.cast("long")
    )
    return union_all(
        [totals.filter(is_on_time), new_df.filter(~has_order), newly_matched],
        fill_missing=True,
    )


def _update_order_ticket_stats(orders: DataFrame, matches: DataFrame) -> DataFrame:
    """Update each order's on-time ticket count and shortest wait from new ``matches``."""
    on_time_stats = matches.groupBy(col("found").alias("order_id")).agg(
        F.sum("added").alias("added"), F.min("wait").alias("wait")
    )
    return orders.join(on_time_stats, "order_id", "left").select(
        "order_id",
        "ordered_at",
        (zeroifnull("prompt_tickets") + zeroifnull("added")).alias("prompt_tickets"),
        least("wait_seconds", "wait").alias("wait_seconds"),
    )


def stream_order_fulfilment(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    feed: Feed = Backfill(),
    within_minutes: int = 60,
) -> DataFrame:
    """Join the order and ticket streams to find orders ticketed within ``within_minutes``.

    The ``order_fulfilment`` table has one row per order; those with a timestamp are returned. A
    ticket that arrives before its order is buffered in ``waiting_ticket`` until the order arrives,
    with no timeout.
    """
    warehouse = Warehouse(spark, out_dir)
    fulfilment_table = warehouse.table(
        "order_fulfilment",
        "order_id long, ordered_at timestamp_ntz, prompt_tickets long, wait_seconds long",
        ["order_id"],
    )
    waiting_table = warehouse.table(
        "waiting_ticket",
        "ticket_id long, order_id long, issued_at timestamp_ntz",
        ["ticket_id"],
    )

    def process_batch(tables: Tables, batch_label: str) -> None:
        new_orders = tables["ticket_order"].select("order_id", "ordered_at")
        tickets = tables["ticket"].select(waiting_table.schema.names).dropna()
        existing_orders = fulfilment_table.read(
            only=tickets.select("order_id").distinct()
        )
        with materialized(
            union_all([existing_orders, new_orders], fill_missing=True)
        ) as orders:
            matches = materialize(
                _match_tickets(orders, tickets, waiting_table.read(), within_minutes)
            )
            fulfilment_table.upsert(
                _update_order_ticket_stats(orders, matches), batch_label
            )
            changes = matches.select(
                *tickets.columns, col("found").isNotNull().alias(DELETED)
            )
            waiting_table.upsert(
                changes.filter(col("ticket_id").isNotNull()), batch_label
            )

    streamed_tables = ["ticket_order", "ticket"]
    feed.run(
        open_tables(spark, source),
        streamed_tables,
        warehouse,
        "order_fulfilment",
        process_batch,
    )
    return fulfilment_table.read().dropna(subset=["ordered_at"]).drop("ordered_at")


def _aggregate_order_slots(orders: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each patron's orders into gap-sized time slots, which never span two sessions.

    The number of slots is bounded by the date range, however many orders a patron places.
    """
    minute_of_day = hour("ordered_at") * 60 + minute("ordered_at")
    return (
        orders.withColumns(
            {"day": to_date("ordered_at"), "slot": floor(minute_of_day / gap_minutes)}
        )
        .groupBy("cust_id", "day", "slot")
        .agg(
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
            count("*").alias("num_orders"),
            count_if("is_vip").alias("num_vip_orders"),
        )
        .drop("day", "slot")
    )


def _find_candidate_sessions(
    sessions_table: StoredTable, orders: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the stored sessions within the gap of a day on which their patron has an order."""
    gap = minutes(gap_minutes)
    start = col("first_order_at")
    end = col("last_order_at")
    order_days = orders.select("cust_id", to_date("ordered_at").alias("day")).distinct()
    candidates = (
        sessions_table.versions()
        .withColumn("day", explode(sequence(to_date(start - gap), to_date(end + gap))))
        .join(order_days, ["cust_id", "day"], "left_semi")
    )
    # Materialize the keys so Spark knows they are few and avoids shuffling all sessions.
    return sessions_table.read(only=materialize(candidates.select(*sessions_table.key)))


def _with_session_starts(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Add ``opened`` (start time, if an interval starts a session) and ``alone`` (its only interval).

    Each interval is replicated to every day that it or its trailing gap overlaps, so days can be
    sorted independently. One that extends past midnight is never marked ``alone``.
    """
    start = col("first_order_at")
    expiry = col("last_order_at") + minutes(gap_minutes)
    day_window = Window.partitionBy("cust_id", "day").orderBy(start, "is_new")
    max_prior_expiry = F.max(expiry).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = lead(start).over(day_window)
    starts_session = coalesce(start > max_prior_expiry, lit(True))
    ends_session = coalesce(next_start > expiry, to_date(expiry) == col("day"))
    return (
        intervals.withColumn("day", explode(sequence(to_date(start), to_date(expiry))))
        .withColumns(
            {
                "opened": when(starts_session, start),
                "alone": starts_session & ends_session,
            }
        )
        .filter(col("day") == to_date(start))
        .drop("day")
    )


def _session_changes(
    stored_sessions: DataFrame, new_slots: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return sessions that ``new_slots`` start or extend, and deletes for those merged into others.

    Only intervals that may share a session are merged, and only one value per day is carried forward.
    """
    start = col("first_order_at")
    is_new = col("is_new")
    is_isolated = col("alone")
    prefix_args = (col("cust_id"), to_date(start), [start, is_new])
    intervals = materialize(
        _with_session_starts(union_old_and_new(stored_sessions, new_slots), gap_minutes)
    )
    sessionized = with_prefix_maxima(
        materialize(intervals.filter(~is_isolated)), *prefix_args, start=col("opened")
    )
    merged = sessionized.groupBy(
        "cust_id", coalesce("opened", "start").alias("first_order_at")
    ).agg(
        F.max("last_order_at").alias("last_order_at"),
        F.sum("num_orders").alias("num_orders"),
        F.sum("num_vip_orders").alias("num_vip_orders"),
        bool_or(is_new).alias("changed"),
    )
    is_superseded = ~is_new & col("opened").isNull()
    inserts_and_deletes = intervals.filter((is_new & is_isolated) | is_superseded)
    inserts_and_deletes = inserts_and_deletes.select(
        *stored_sessions.columns, is_superseded.alias(DELETED)
    )
    return union_all(
        [merged.filter("changed").drop("changed"), inserts_and_deletes],
        fill_missing=True,
    )


def stream_order_sessions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    feed: Feed = Backfill(),
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each patron's orders into the ``order_session`` table.

    A gap of more than ``gap_minutes`` starts a new session. Sessions are never finalized, so a
    late order that bridges two sessions merges them.
    """
    warehouse = Warehouse(spark, out_dir)
    sessions_table = warehouse.table(
        "order_session",
        "cust_id long, first_order_at timestamp_ntz, last_order_at timestamp_ntz, "
        "num_orders long, num_vip_orders long",
        ["cust_id", "first_order_at"],
    )

    def process_batch(tables: Tables, batch_label: str) -> None:
        orders = orders_with_vip_flag(tables).dropna(subset=["cust_id", "ordered_at"])
        new_slots = _aggregate_order_slots(orders, gap_minutes)
        stored_sessions = _find_candidate_sessions(sessions_table, orders, gap_minutes)
        sessions_table.upsert(
            _session_changes(stored_sessions, new_slots, gap_minutes), batch_label
        )

    feed.run(
        open_tables(spark, source),
        ["ticket_order"],
        warehouse,
        "order_session",
        process_batch,
    )
    return sessions_table.read()
