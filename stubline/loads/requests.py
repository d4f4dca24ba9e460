"""Parse, deduplicate and validate the request log."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from stubline.functions.clock import parse_time_of_day
from stubline.functions.dates import parse_day
from stubline.sources.schemas import id_column
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, open_tables
from stubline.sources.warehouse import Warehouse


class RequestKind(NamedTuple):
    """The target table of a request kind and the log columns that hold its parameters."""

    table: str
    parameters: tuple[str, ...]


_EVENT_COLUMNS = ("event_name", "begin_date", "end_date")
_SELLER_COLUMNS = ("ticket_seller_name", "ticket_seller_country")

REQUEST_KINDS = {
    "performer": RequestKind("performer", ("performer_type_name", "performer_name")),
    "performance": RequestKind(
        "performance",
        ("event_name", "performer_name", "stage_name", "start_time", "end_time"),
    ),
    "event_seller": RequestKind("event_seller", _EVENT_COLUMNS + _SELLER_COLUMNS),
    "event": RequestKind("live_event", _EVENT_COLUMNS),
    "seller": RequestKind("ticket_seller", _SELLER_COLUMNS),
    "order": RequestKind("ticket_order", ("cust_id", "fee_id")),
    "ticket": RequestKind("ticket", ("order_id", "event_seller_id")),
}

# Columns common to all request kinds.
ENVELOPE_COLUMNS = ("request_id", "batch_id", "requested_at", "request_kind")


def first_reject_reason(**conditions: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    )


def mark_rejected(requests: DataFrame, **conditions: Column) -> DataFrame:
    """Set ``reason`` to the name of the first true condition, keeping any existing reason."""
    return requests.withColumn(
        "reason", coalesce("reason", first_reject_reason(**conditions))
    )


def is_accepted() -> Column:
    """Return a predicate that is true for requests with no reject reason."""
    return col("reason").isNull()


def new_id() -> Column:
    """Return the id assigned to an accepted request of any kind in its target table."""
    kind = col("request_kind")
    ids = (
        when(kind == name, col(id_column(spec.table)))
        for name, spec in REQUEST_KINDS.items()
    )
    return coalesce(*ids).alias("new_id")


def _is_unparseable(raw_col: str, parsed: Column) -> Column:
    return col(raw_col).isNotNull() & parsed.isNull()


def _with_parsed_times(requests: DataFrame) -> DataFrame:
    start = parse_time_of_day("start_time")
    end = parse_time_of_day("end_time")
    invalid = _is_unparseable("start_time", start) | _is_unparseable("end_time", end)
    return mark_rejected(requests, bad_time=invalid).withColumns(
        {"start_us": start, "end_us": end}
    )


def _with_parsed_dates(requests: DataFrame) -> DataFrame:
    begin = parse_day("begin_date")
    end = parse_day("end_date")
    invalid = _is_unparseable("begin_date", begin) | _is_unparseable("end_date", end)
    return mark_rejected(requests, bad_date=invalid).withColumns(
        {"begin_date": begin, "end_date": end}
    )


def parse_requests(request_log: DataFrame, kind: str) -> DataFrame:
    """Deduplicate the requests of one kind and parse their times and dates.

    ``sent`` holds the raw parameters. ``reason`` is ``bad_time`` or ``bad_date`` if parsing fails
    and null otherwise; downstream load checks may set it for the remaining requests.
    """
    parameters = REQUEST_KINDS[kind].parameters
    requests = (
        request_log.filter(col("request_kind") == kind)
        .select(*ENVELOPE_COLUMNS, *parameters)
        .distinct()
        .withColumns({"sent": struct(*parameters), "reason": lit(None).cast("string")})
    )
    if "start_time" in parameters:
        requests = _with_parsed_times(requests)
    if "begin_date" in parameters:
        requests = _with_parsed_dates(requests)
    return requests


def select_rejects(requests: DataFrame) -> DataFrame:
    """Return the rejected rows of parsed ``requests`` with their raw parameters and reason."""
    return requests.filter(~is_accepted()).select(*ENVELOPE_COLUMNS, "sent.*", "reason")


def preview_requests(
    spark: SparkSession, source: Source, *, kind: str = "event"
) -> DataFrame:
    """Return the deduplicated, parsed requests of one kind without loading them."""
    return parse_requests(open_tables(spark, source)["load_request"], kind).drop("sent")


def validate_requests(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate raw requests, and quarantine the invalid ones.

    Valid requests are written to ``valid_request``, partitioned by kind. The rest are written to
    ``quarantined_request`` with their raw parameters and the first applicable reason out of
    ``unknown_kind``, ``bad_time`` and ``bad_date``. Malformed values never fail the job.
    """
    request_log = open_tables(spark, source)["load_request"]
    is_known_kind = coalesce(col("request_kind").isin(*REQUEST_KINDS), lit(False))
    requests = materialize(
        request_log.groupBy(request_log.columns)
        .agg(count("*").alias("deliveries"))
        .withColumn(
            "sent",
            struct(*(c for c in request_log.columns if c not in ENVELOPE_COLUMNS)),
        )
        .withColumn("reason", first_reject_reason(unknown_kind=~is_known_kind))
        .transform(_with_parsed_times)
        .transform(_with_parsed_dates)
        .withColumn("sent", when(~is_accepted(), col("sent")))
        .drop("start_time", "end_time")
    )
    warehouse = Warehouse(spark, out_dir)
    warehouse.table("quarantined_request").replace(select_rejects(requests))
    warehouse.table("valid_request").replace(
        requests.filter(is_accepted()).drop("sent", "reason"),
        partition_by=["request_kind"],
    )
    return requests.select(
        "request_id",
        "deliveries",
        "start_us",
        "end_us",
        "begin_date",
        "end_date",
        "reason",
    )
