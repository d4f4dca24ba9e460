"""Retry rejected requests after the rows they reference have been loaded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stubline.loads.journal import Journal, open_journal
from stubline.loads.requests import REQUEST_KINDS, new_id
from stubline.loads.rulebook import build_load_rules
from stubline.sources.tables import Source


def _get_initially_rejected(journal: Journal, *kinds: str) -> DataFrame:
    rejected = journal.outcomes(*kinds).filter(col("first_reason").isNotNull())
    return rejected.select(
        "request_id", "request_kind", "first_reason", "reason", new_id()
    )


def retry_open_rejects(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date | None = None
) -> DataFrame:
    """Retry each request in ``rejected_request`` using the rule that rejected it.

    Requests that now pass are loaded and removed from the table; the rest remain with their latest
    reason. Rejections that depend on a whole batch or on request order are final. Returns every
    request ever rejected, with its ``first_reason`` and its current ``reason`` or ``new_id``.
    """
    journal = open_journal(spark, source, out_dir)
    for rule in build_load_rules(as_of).values():
        if journal.rule_of(rule.kind) == rule.name:
            journal.retry(rule)
    return _get_initially_rejected(journal, *REQUEST_KINDS)


def retry_rejected_requests(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load performances and listings before sellers, events and performers, then retry the rejects.

    Shows which rejections were caused only by load order. Each request is loaded at most once.
    """
    journal = open_journal(spark, source, out_dir)
    rules = build_load_rules()
    for name in ("performances", "listings", "sellers", "events", "performers"):
        journal.load(rules[name])
    for name in ("performances", "listings"):
        journal.retry(rules[name])
    return _get_initially_rejected(journal, "performance", "event_seller")
