"""Loads that validate each row against a business rule before writing.

Only requests that would violate a rule are rejected. Existing violations are left in place and do
not block the load. Like the plain loads, these are applied exactly once through the journal.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stubline.loads.appends import get_appended_rows
from stubline.loads.journal import open_journal
from stubline.loads.requests import is_accepted
from stubline.loads.rulebook import build_load_rules
from stubline.sources.tables import Source


def guarded_order_load(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Load order requests, rejecting VIP orders by patrons under 21 and any missing a patron or fee."""
    journal = open_journal(spark, source, out_dir)
    outcomes = journal.load(build_load_rules(as_of)["guarded_orders"])
    return outcomes.select("request_id", "order_id", "cust_id", "fee_id", "reason")


def guarded_performance_load(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load performance requests, rejecting musicians at events with insufficient security.

    Returns the requests that reached the security check. Those with an unparseable time or an
    unresolved name appear only in the reject table.
    """
    journal = open_journal(spark, source, out_dir)
    outcomes = journal.load(build_load_rules()["guarded_performances"])
    return outcomes.filter(
        is_accepted() | (col("reason") == "musician_security")
    ).select(
        "request_id",
        "performance_id",
        "event_id",
        "performer_id",
        "num_security",
        is_accepted().alias("accepted"),
    )


def guarded_ticket_load(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Load ticket requests, rejecting sales by barred sellers and sales to minors.

    Only stored tickets can bar a seller; a rejected sale to a minor does not.
    """
    outcomes = open_journal(spark, source, out_dir).load(
        build_load_rules(as_of)["guarded_tickets"]
    )
    return outcomes.select(
        "request_id", "ticket_id", "order_id", "event_seller_id", "reason"
    )


def guarded_seller_load(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Load seller requests, rejecting re-registrations by barred sellers."""
    outcomes = open_journal(spark, source, out_dir).load(
        build_load_rules(as_of)["guarded_sellers"]
    )
    return outcomes.select("request_id", "ticket_seller_id", "barred_seller_id")


def guarded_event_load(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    all_or_none: bool = False,
) -> DataFrame:
    """Load event requests, rejecting those whose name already violates the attendance rule.

    With ``all_or_none``, any rejected request fails the load and leaves the table unchanged.
    """
    journal = open_journal(spark, source, out_dir)
    outcomes = journal.load(
        build_load_rules()["guarded_events"], all_or_none=all_or_none
    )
    return get_appended_rows(outcomes, "live_event")
