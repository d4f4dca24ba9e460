"""Named load rules that accept or reject individual requests."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from stubline import policy
from stubline.loads import decisions
from stubline.plans.rules import attendance_per_name, barred_sellers
from stubline.sources.tables import Tables


class LoadRule(NamedTuple):
    """A validation rule for parsed requests of one ``kind``; ``as_of`` is set if age-dependent."""

    name: str
    kind: str
    decide: Callable[[DataFrame, Tables], DataFrame]
    as_of: date | None = None


def build_load_rules(as_of: date | None = None) -> dict[str, LoadRule]:
    """Return all load rules keyed by name, in dependency order (referenced tables first)."""
    audit_date = policy.audit_date(as_of)

    def skip_validation(requests: DataFrame, _tables: Tables) -> DataFrame:
        return requests

    def validate_sellers(requests: DataFrame, tables: Tables) -> DataFrame:
        return decisions.validate_seller_requests(
            requests, barred_sellers(tables, audit_date)
        )

    def validate_events(requests: DataFrame, tables: Tables) -> DataFrame:
        names_over_threshold = decisions.find_names_over_threshold(
            attendance_per_name(tables)
        )
        return decisions.validate_event_requests(requests, names_over_threshold)

    def validate_tickets(requests: DataFrame, tables: Tables) -> DataFrame:
        return decisions.validate_ticket_requests(
            requests, tables, barred_sellers(tables, audit_date), audit_date
        )

    decide_listings_lenient = partial(decisions.decide_listings, allow_missing=True)
    rules = (
        LoadRule("performers", "performer", decisions.decide_performers),
        LoadRule("sellers", "seller", skip_validation),
        LoadRule("guarded_sellers", "seller", validate_sellers, audit_date),
        LoadRule("events", "event", skip_validation),
        LoadRule("guarded_events", "event", validate_events),
        LoadRule(
            "guarded_orders",
            "order",
            partial(decisions.decide_orders, as_of=audit_date),
            audit_date,
        ),
        LoadRule("performances", "performance", decisions.decide_performances),
        LoadRule(
            "guarded_performances", "performance", decisions.decide_guarded_performances
        ),
        LoadRule("listings", "event_seller", decisions.decide_listings),
        LoadRule("listings_allowing_missing", "event_seller", decide_listings_lenient),
        LoadRule("tickets", "ticket", decisions.decide_tickets),
        LoadRule("guarded_tickets", "ticket", validate_tickets, audit_date),
    )
    return {rule.name: rule for rule in rules}
