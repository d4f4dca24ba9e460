"""Dry runs of the lookups that resolve natural keys in the request log to ids.

``status`` is ``ok`` for one matching row, ``missing`` for none and ``ambiguous`` for several. With
``strict``, an ambiguous key fails the job instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stubline.loads.decisions import decide_performances
from stubline.loads.requests import select_rejects, parse_requests
from stubline.operators.joins import union_all
from stubline.operators.keys import resolve_keys
from stubline.plans import lookups
from stubline.plans.lookups import LookupSpec
from stubline.sources.tables import Source, Tables, open_tables


def _resolve(tables: Tables, kind: str, lookup: LookupSpec, strict: bool) -> DataFrame:
    requests = parse_requests(tables["load_request"], kind)
    resolved = resolve_keys(
        requests,
        lookup.stored(tables),
        lookup.key,
        lookup.id_name,
        "num_matches",
        strict=strict,
    )
    num_matches = col("num_matches")
    status = (
        when(num_matches == 0, "missing")
        .when(num_matches == 1, "ok")
        .otherwise("ambiguous")
    )
    return resolved.select(
        "request_id",
        num_matches,
        status.alias("status"),
        col(lookup.id_name).alias("resolved_id"),
    )


def _union_lookup_results(results: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(
            "request_id",
            lit(name).alias("lookup_name"),
            "num_matches",
            "status",
            "resolved_id",
        )
        for name, df in results.items()
    )


def lookup_performer_type(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Look up the performer type for each performer request by name."""
    return _resolve(
        open_tables(spark, source), "performer", lookups.PERFORMER_TYPE, strict
    )


def lookup_event_by_name(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Look up the event for each performance request by name. Recurring events are ambiguous."""
    return _resolve(open_tables(spark, source), "performance", lookups.EVENT, strict)


def lookup_performer(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Look up the performer for each performance request by name."""
    return _resolve(
        open_tables(spark, source), "performance", lookups.PERFORMER, strict
    )


def lookup_stage(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Look up the stage for each performance request by name."""
    return _resolve(open_tables(spark, source), "performance", lookups.STAGE, strict)


def lookup_ticket_seller(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Look up the seller for each listing request by name and country."""
    return _resolve(open_tables(spark, source), "event_seller", lookups.SELLER, strict)


def lookup_event_by_dates(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Look up the event for each listing request by name, begin date and end date."""
    return _resolve(
        open_tables(spark, source), "event_seller", lookups.EVENT_BY_DATES, strict
    )


def resolve_names(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Look up every type, event, performer and stage name in performer and performance requests."""
    tables = open_tables(spark, source)
    return _union_lookup_results(
        {
            "performer_type": lookup_performer_type(spark, tables, strict=strict),
            "event": lookup_event_by_name(spark, tables, strict=strict),
            "performer": lookup_performer(spark, tables, strict=strict),
            "stage": lookup_stage(spark, tables, strict=strict),
        }
    )


def resolve_composite_keys(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Look up both the seller and the event of every listing request."""
    tables = open_tables(spark, source)
    return _union_lookup_results(
        {
            "seller": lookup_ticket_seller(spark, tables, strict=strict),
            "event": lookup_event_by_dates(spark, tables, strict=strict),
        }
    )


def preview_performance_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw performance requests a load would reject, with their first reject reason."""
    tables = open_tables(spark, source)
    requests = parse_requests(tables["load_request"], "performance")
    return select_rejects(decide_performances(requests, tables))
