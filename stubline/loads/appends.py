"""Bulk loads that resolve the names in requests to ids and append the rows.

Each load writes to the working copy in ``out_dir`` through its :mod:`~stubline.loads.journal`, so a
failed load leaves the table unchanged and reruns are idempotent. New ids continue from the current
maximum in ``request_id`` order. Rows are not deduplicated against the target table; use the merge
jobs for that. With ``all_or_none``, a single rejected request fails the whole load.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from stubline.loads.decisions import decide_performances
from stubline.loads.journal import open_journal
from stubline.loads.requests import REQUEST_KINDS, is_accepted, mark_rejected
from stubline.loads.rulebook import LoadRule, build_load_rules
from stubline.operators.joins import attach, union_old_and_new, with_counts
from stubline.sources.schemas import SCHEMAS
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, Tables

# Load performers first because performances may reference them.
_DEPENDENCY_ORDER = ("performers", "performances", "listings")


def _null_unless_accepted(*columns: str) -> list[Column]:
    return [when(is_accepted(), col(name)).alias(name) for name in columns]


def get_appended_rows(outcomes: DataFrame, table: str) -> DataFrame:
    """Return the row each request appended to ``table``, or nulls and its rejection reason."""
    return outcomes.select(
        "request_id", *_null_unless_accepted(*SCHEMAS[table].names), "reason"
    )


def load_performers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    all_or_none: bool = False,
) -> DataFrame:
    """Append the requested performers, rejecting those whose type name is unknown or ambiguous."""
    journal = open_journal(spark, source, out_dir)
    return journal.load(
        build_load_rules()["performers"], all_or_none=all_or_none
    ).select(
        "request_id", "performer_id", "performer_type_id", "performer_name", "reason"
    )


def load_performances(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    all_or_none: bool = False,
) -> DataFrame:
    """Append the requested performances, resolving event, performer and stage names in that order.

    A rejected request reports only its first validation failure. Security staffing is not checked.
    """
    journal = open_journal(spark, source, out_dir)
    outcomes = journal.load(build_load_rules()["performances"], all_or_none=all_or_none)
    return get_appended_rows(outcomes, "performance")


def load_event_sellers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    allow_missing: bool = False,
    all_or_none: bool = False,
) -> DataFrame:
    """Append the requested listings, matching sellers on name and country, events on name and dates.

    With ``allow_missing``, an unknown seller or event is stored as null instead of being rejected.
    """
    journal = open_journal(spark, source, out_dir)
    rule = build_load_rules()[
        "listings_allowing_missing" if allow_missing else "listings"
    ]
    outcomes = journal.load(rule, all_or_none=all_or_none)
    return get_appended_rows(outcomes, "event_seller")


def _validate_atomic_batches(
    requests: DataFrame, tables: Tables, earlier: DataFrame
) -> DataFrame:
    """Validate new ``requests``, taking the ``earlier`` outcomes of their batches into account."""
    validated = materialize(decide_performances(requests, tables))
    all_outcomes = union_old_and_new(
        earlier.select("batch_id", "reason"), validated.select("batch_id", "reason")
    )
    batch_status = all_outcomes.groupBy("batch_id").agg(
        bool_or(~col("is_new") & is_accepted()).alias("closed"),
        bool_or(~is_accepted()).alias("spoiled"),
    )
    outcomes = mark_rejected(
        attach(validated, batch_status, "batch_id"), batch_refused=col("spoiled")
    )
    reason = when(col("closed"), "batch_closed").otherwise(col("reason"))
    return outcomes.withColumn("reason", reason)


def load_batches_all_or_nothing(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Commit each batch of performances atomically, rejecting the batch if any request fails.

    Valid requests in a failed batch, including late arrivals, are rejected as ``batch_refused``.
    Requests that arrive after their batch has committed are rejected as ``batch_closed`` and
    excluded from its counts. ``rows_written`` is counted from the performance table after the load.
    """
    journal = open_journal(spark, source, out_dir)
    validate = partial(
        _validate_atomic_batches, earlier=journal.outcomes("performance")
    )
    outcomes = journal.load(LoadRule("whole_batches", "performance", validate))
    outcomes = outcomes.filter(~col("reason").eqNullSafe("batch_closed"))
    is_failed = col("reason") != "batch_refused"
    batch_summary = outcomes.groupBy("batch_id").agg(
        count("*").alias("num_requests"),
        count_if(is_failed).alias("num_failed"),
        F.min(when(is_failed, col("request_id"))).alias("first_failed_request_id"),
        (count_if(is_failed) == 0).alias("committed"),
    )
    written_counts = (
        outcomes.join(journal.copy["performance"], "performance_id", "left_semi")
        .groupBy("batch_id")
        .agg(count("*").alias("rows_written"))
    )
    return with_counts(batch_summary, "batch_id", written_counts)


def run_all_loads(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    run: str = "initial",
) -> DataFrame:
    """Run the performer, performance and listing loads in order, each seeing earlier writes.

    Completed loads are recorded in the ``finished_load`` table and skipped on a restart with the
    same ``run`` name. Use a new name to process requests that have arrived since.
    """
    journal = open_journal(spark, source, out_dir)
    finished_loads = journal.copy.warehouse.table(
        "finished_load",
        "run string, request_kind string, num_accepted long, num_rejected long, table_rows long",
    )
    for rule in map(build_load_rules().get, _DEPENDENCY_ORDER):
        kind, label = rule.kind, f"{run}.{rule.kind}"
        if finished_loads.has(label):
            continue
        outcomes = journal.load(rule)
        table_rows = journal.copy[REQUEST_KINDS[kind].table].select(count("*")).scalar()
        load_summary = outcomes.select(
            lit(run).alias("run"),
            lit(kind).alias("request_kind"),
            count_if(is_accepted()).alias("num_accepted"),
            count("reason").alias("num_rejected"),
        )
        finished_loads.append(load_summary.withColumn("table_rows", table_rows), label)
    return finished_loads.read().filter(col("run") == run).drop("run")
