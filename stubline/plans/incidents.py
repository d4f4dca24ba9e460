"""Incident reports. The incident log has one row per incident and ticket involved."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    try_divide,
    when,
)

from stubline import policy
from stubline.operators.components import components_by_shared_key
from stubline.operators.joins import with_counts
from stubline.plans.lineups import performances_of_type, security_per_event
from stubline.plans.sales import tickets_per_event, vip_orders
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.views import publish_view

_VIP_TICKETS = "num_of_vvip_and_vip_ticket"


def log_with_injury_flag(tables: Tables) -> DataFrame:
    """Return the incident log with ``is_injury``, which is false for a null or unknown type."""
    return tables.flag_label(
        tables["incident_log"], "is_injury", "incident_type", policy.INJURY
    )


def incident_tickets_per_event(tables: Tables) -> DataFrame:
    """Count the distinct tickets in the log as ``event_id, incident_tickets, injury_tickets``."""
    return (
        log_with_injury_flag(tables)
        .groupBy("ticket_id")
        .agg(bool_or("is_injury").alias("is_injury"))
        .join(tables["ticket"], "ticket_id")
        .groupBy("event_seller_id")
        .agg(count("*").alias("involved"), count_if("is_injury").alias("injured"))
        .join(tables["event_seller"], "event_seller_id")
        .groupBy("event_id")
        .agg(
            F.sum("involved").alias("incident_tickets"),
            F.sum("injured").alias("injury_tickets"),
        )
    )


def _type_counts(tables: Tables) -> DataFrame:
    counts = (
        tables["incident_log"]
        .groupBy("incident_type_id")
        .agg(count_distinct("incident_id").alias("num_of_incidents"))
    )
    return tables.codes("incident_type").join(counts, "incident_type_id")


def _type_vip_counts(tables: Tables) -> DataFrame:
    counts = (
        tables["incident_log"]
        .join(tables["ticket"], "ticket_id")
        .join(vip_orders(tables), "order_id")
        .groupBy("incident_type_id")
        .agg(count("*").alias(_VIP_TICKETS))
    )
    return tables.codes("incident_type").join(counts, "incident_type_id")


def _type_ranking(tables: Tables) -> DataFrame:
    # Each code kind has low cardinality, so a plain window is enough to rank its codes.
    kinds = tables["code_list"].selectExpr("code_id AS incident_type_id", "code_kind")
    counts = _type_counts(tables).join(kinds, "incident_type_id")
    rank_window = Window.partitionBy("code_kind").orderBy("num_of_incidents")
    rank = dense_rank().over(rank_window).cast("long").alias("incidents_dense_rank")
    vip_counts = _type_vip_counts(tables).drop("incident_type_name")
    return with_counts(counts, "incident_type_id", vip_counts).select(
        "incident_type_id", "incident_type_name", _VIP_TICKETS, "num_of_incidents", rank
    )


def incident_type_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct incidents of each type, regardless of how many tickets each involves.

    Published as the view ``incident_type_counts``. Types with no incidents are omitted.
    """
    return publish_view(
        open_tables(spark, source), "incident_type_counts", _type_counts
    )


def incident_type_vip_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often VIP and VVIP tickets are involved in each type of incident.

    Log rows are counted, so a ticket in two incidents counts twice. Published as the view
    ``incident_type_vip_counts``.
    """
    return publish_view(
        open_tables(spark, source), "incident_type_vip_counts", _type_vip_counts
    )


def incident_type_dense_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank incident types by ascending incident count, with their VIP and VVIP ticket counts.

    Ties share a rank and leave no gaps. Published as the view ``incident_type_dense_rank``, along
    with the ``incident_type_counts`` and ``incident_type_vip_counts`` views.
    """
    tables = open_tables(spark, source)
    incident_type_counts(spark, tables)
    incident_type_vip_counts(spark, tables)
    return publish_view(tables, "incident_type_dense_rank", _type_ranking)


def incident_rate_by_security(spark: SparkSession, source: Source) -> DataFrame:
    """Compare incident rates across security staffing levels, with and without musicians.

    Shows whether the staffing required by the musician rule correlates with fewer incidents.
    ``incident_rate`` is the fraction of tickets that appear in the log; null without tickets.
    """
    tables = open_tables(spark, source)
    musician_sets = (
        performances_of_type(tables, policy.MUSICIAN)
        .groupBy("event_id")
        .agg(count("*").alias("musician_sets"))
    )
    events = with_counts(
        tables["live_event"].select("event_id"),
        "event_id",
        security_per_event(tables),
        musician_sets,
        tickets_per_event(tables),
        incident_tickets_per_event(tables),
    )
    required_staff = policy.MUSICIAN_SECURITY_STAFF
    security_band = (
        when(col("num_security") == 0, "none")
        .when(col("num_security") < required_staff, f"under_{required_staff}")
        .otherwise(f"{required_staff}_plus")
    )
    return (
        events.groupBy(
            security_band.alias("security_band"),
            (col("musician_sets") > 0).alias("has_musician"),
        )
        .agg(
            count("*").alias("num_events"),
            *(
                F.sum(c).alias(c)
                for c in ("num_tickets", "incident_tickets", "injury_tickets")
            ),
        )
        .withColumn("incident_rate", try_divide("incident_tickets", "num_tickets"))
    )


def incident_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group incidents into cases: the connected components formed by shared tickets.

    ``case_id`` is the component's minimum incident id. An incident without tickets is its own case.
    """
    log = open_tables(spark, source)["incident_log"]
    incident_tickets = log.filter(col("ticket_id").isNotNull())
    components = components_by_shared_key(
        incident_tickets, "incident_id", "ticket_id", "case_id"
    )

    # All of a ticket's incidents are in one case, so count it once, under its minimum incident id.
    ticket_counts = (
        incident_tickets.groupBy("ticket_id")
        .agg(F.min("incident_id").alias("incident_id"))
        .groupBy("incident_id")
        .agg(count("*").alias("tickets"))
    )
    incidents = (
        with_counts(log.select("incident_id").distinct(), "incident_id", ticket_counts)
        .join(components, "incident_id", "left")
        .withColumn("case_id", coalesce("case_id", "incident_id"))
    )
    cases = incidents.groupBy("case_id").agg(
        count("*").alias("case_incidents"), F.sum("tickets").alias("case_tickets")
    )
    return incidents.join(materialize(cases), "case_id").select(
        "incident_id", "case_id", "case_incidents", "case_tickets"
    )
