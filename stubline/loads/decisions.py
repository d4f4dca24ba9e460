"""Key resolution and validation for each request type.

Each validator takes typed requests and returns them with the target table's columns, except its id,
and the first validation failure as ``reason``. Nothing in this module writes data.

A table may include pending rows from other requests, tagged with the originating request id in the
``ADDED_BY`` column. A pending row is visible only to requests with a higher id.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stubline import policy
from stubline.functions.dates import is_under_age
from stubline.functions.text import match_key, matches_any
from stubline.loads.requests import mark_rejected
from stubline.operators.joins import attach, attach_null_safe, with_flag
from stubline.operators.keys import natural_key, resolve_keys, resolve_keys_as_of
from stubline.plans import lookups
from stubline.plans.lineups import performers_of_type, security_per_event
from stubline.plans.lookups import LookupSpec
from stubline.sources.tables import Tables

ADDED_BY = "added_by"


def _resolve_lookup(
    requests: DataFrame,
    tables: Tables,
    lookup: LookupSpec,
    noun: str,
    allow_missing: bool = False,
) -> DataFrame:
    """Resolve the lookup's id, rejecting failures as ``missing_<noun>`` or ``ambiguous_<noun>``."""
    stored = lookup.stored(tables)
    resolve_args = (requests, stored, lookup.key, lookup.id_name, "matches")
    if ADDED_BY in stored.columns:
        resolved = resolve_keys_as_of(*resolve_args, at="request_id", since=ADDED_BY)
    else:
        resolved = resolve_keys(*resolve_args)
    rejection_rules = {f"ambiguous_{noun}": col("matches") > 1}
    if not allow_missing:
        rejection_rules[f"missing_{noun}"] = col("matches") == 0
    return mark_rejected(resolved, **rejection_rules).drop("matches")


def _precedes_request(request_id_column: str) -> Column:
    return col(request_id_column).isNull() | (
        col(request_id_column) < col("request_id")
    )


def _join_by_foreign_key(
    requests: DataFrame, stored: DataFrame, id_name: str, noun: str
) -> DataFrame:
    """Left join ``stored`` on ``id_name``, rejecting unmatched requests as ``missing_<noun>``."""
    exists = col("found").isNotNull()
    if ADDED_BY in stored.columns:
        exists &= _precedes_request(ADDED_BY)
    joined = requests.join(stored.withColumn("found", lit(True)), id_name, "left")
    return mark_rejected(joined, **{f"missing_{noun}": ~exists}).drop("found", ADDED_BY)


def decide_performers(requests: DataFrame, tables: Tables) -> DataFrame:
    """Resolve the performer's type."""
    return _resolve_lookup(requests, tables, lookups.PERFORMER_TYPE, "type")


def decide_performances(requests: DataFrame, tables: Tables) -> DataFrame:
    """Resolve event, performer and stage, in that order."""
    return (
        requests.transform(_resolve_lookup, tables, lookups.EVENT, "event")
        .transform(_resolve_lookup, tables, lookups.PERFORMER, "performer")
        .transform(_resolve_lookup, tables, lookups.STAGE, "stage")
    )


def decide_guarded_performances(requests: DataFrame, tables: Tables) -> DataFrame:
    """Resolve names to ids, then reject musicians at events with too few security staff."""
    musicians = performers_of_type(tables, policy.MUSICIAN)
    with_staffing = (
        decide_performances(requests, tables)
        .transform(attach, security_per_event(tables), "event_id", "left")
        .fillna(0, ["num_security"])
        .transform(with_flag, musicians, "performer_id", "musician")
    )
    is_understaffed = col("num_security") < policy.MUSICIAN_SECURITY_STAFF
    return mark_rejected(
        with_staffing, musician_security=col("musician") & is_understaffed
    )


def decide_listings(
    requests: DataFrame, tables: Tables, allow_missing: bool = False
) -> DataFrame:
    """Resolve the seller, then the event. ``allow_missing`` accepts unmatched ones as null ids."""
    with_seller = _resolve_lookup(
        requests, tables, lookups.SELLER, "seller", allow_missing
    )
    return _resolve_lookup(
        with_seller, tables, lookups.EVENT_BY_DATES, "event", allow_missing
    )


def decide_orders(requests: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    """Validate the patron and fee foreign keys, and reject VIP orders from patrons under 21."""
    orders = (
        requests.transform(_join_by_foreign_key, tables["patron"], "cust_id", "patron")
        .transform(_join_by_foreign_key, tables.codes("fee"), "fee_id", "fee")
        .withColumn("ordered_at", col("requested_at"))
    )
    is_under_vip_age = is_under_age("cust_dob", policy.VIP_AGE, as_of)
    return mark_rejected(
        orders,
        vip_under_21=matches_any("fee_name", *policy.VIP_FEES) & is_under_vip_age,
    )


def decide_tickets(requests: DataFrame, tables: Tables) -> DataFrame:
    """Validate the order and listing foreign keys."""
    return (
        requests.transform(
            _join_by_foreign_key, tables["ticket_order"], "order_id", "order"
        )
        .transform(
            _join_by_foreign_key, tables["event_seller"], "event_seller_id", "listing"
        )
        .withColumn("issued_at", col("requested_at"))
    )


def validate_ticket_requests(
    requests: DataFrame, tables: Tables, barred_sellers: DataFrame, as_of: date
) -> DataFrame:
    """Validate the order and listing, and reject sales by ``barred_sellers`` or to minors."""
    tickets = (
        decide_tickets(requests, tables)
        .transform(with_flag, barred_sellers, "ticket_seller_id", "barred")
        .join(tables["patron"], "cust_id", "left")
    )
    is_minor = is_under_age("cust_dob", policy.ADULT_AGE, as_of)
    return mark_rejected(tickets, barred_seller=col("barred"), under_18=is_minor)


def validate_seller_requests(
    requests: DataFrame, barred_sellers: DataFrame
) -> DataFrame:
    """Reject requests matching a barred seller's name and country, adding ``barred_seller_id``."""
    key_columns = list(lookups.SELLER.key)
    barred_keys = (
        barred_sellers.dropna(subset=key_columns)
        .groupBy(natural_key(barred_sellers, key_columns).alias("outlet"))
        .agg(F.min("ticket_seller_id").alias("barred_seller_id"))
    )
    keyed_requests = requests.withColumn("outlet", natural_key(requests, key_columns))
    sellers = attach(keyed_requests, barred_keys, "outlet", "left")
    return mark_rejected(sellers, barred_seller=col("barred_seller_id").isNotNull())


def find_names_over_threshold(attendance: DataFrame) -> DataFrame:
    """Return the event names whose stored ``attendance`` already exceeds the threshold."""
    names = attendance.filter(col("num_tickets") > policy.ATTENDANCE_THRESHOLD)
    return names.select("name_key", lit(None).cast("long").alias("crossed_by"))


def validate_event_requests(
    requests: DataFrame, names_over_threshold: DataFrame
) -> DataFrame:
    """Reject new events whose name violates the attendance rule.

    ``names_over_threshold`` has one row per violating ``name_key``. ``crossed_by`` is the id of the
    request that pushed it over the threshold, or null if it was already over.
    """
    keyed_requests = requests.withColumn("name_key", match_key("event_name"))
    events = attach_null_safe(
        keyed_requests, names_over_threshold.withColumn("over", lit(True)), "name_key"
    )
    return mark_rejected(
        events, gender_attendance=col("over") & _precedes_request("crossed_by")
    )
