"""Performer co-occurrence graph: each event two performers share adds an edge between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from stubline.operators.communities import find_communities
from stubline.operators.components import components_by_shared_key
from stubline.operators.joins import with_counts
from stubline.operators.memberships import count_partners, build_memberships
from stubline.operators.pagerank import pagerank
from stubline.plans.lineups import bookings
from stubline.session import run_concurrently
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, open_tables

_BASE_INFLUENCE = 0.15


def assign_communities(
    performers: DataFrame, performer_bookings: DataFrame
) -> DataFrame:
    """Return ``performer_id, community_id, community_size`` per performer, based on bookings."""
    labels = find_communities(
        build_memberships(performer_bookings, "performer_id", "event_id")
    )
    stats = labels.groupBy("community").agg(
        F.min("member").alias("community_id"), count("*").alias("community_size")
    )
    members = labels.join(materialize(stats), "community").withColumnRenamed(
        "member", "performer_id"
    )
    return performers.join(members, "performer_id", "left").select(
        "performer_id",
        coalesce("community_id", "performer_id").alias("community_id"),
        coalesce("community_size", lit(1)).alias("community_size"),
    )


def performer_circuits(spark: SparkSession, source: Source) -> DataFrame:
    """Group performers into touring circuits, the connected components of the co-occurrence graph.

    ``circuit_id`` is the component's lowest performer id. An isolated performer is its own circuit.
    """
    tables = open_tables(spark, source)
    components = components_by_shared_key(
        bookings(tables), "performer_id", "event_id", "circuit_id"
    )
    members = (
        tables["performer"]
        .join(components, "performer_id", "left")
        .select(
            "performer_id", coalesce("circuit_id", "performer_id").alias("circuit_id")
        )
    )
    sizes = materialize(
        members.groupBy("circuit_id").agg(count("*").alias("circuit_size"))
    )
    return members.join(sizes, "circuit_id").select(
        "performer_id", "circuit_id", "circuit_size"
    )


def performer_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each performer's weighted PageRank score and distinct partner count.

    Connected performers have a mean score of 1. Isolated performers get the base score of 0.15.
    """
    tables = open_tables(spark, source)
    graph = build_memberships(bookings(tables), "performer_id", "event_id")
    partner_counts, scores = run_concurrently(
        spark,
        lambda: count_partners(graph).toDF("performer_id", "num_partners"),
        lambda: pagerank(graph, damping=1 - _BASE_INFLUENCE).toDF(
            "performer_id", "influence"
        ),
    )
    return (
        with_counts(
            tables["performer"].select("performer_id"), "performer_id", partner_counts
        )
        .join(scores, "performer_id", "left")
        .fillna(_BASE_INFLUENCE, ["influence"])
    )


def performer_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities of performers who mostly share events with each other.

    A community is identified by its lowest performer id and never spans two circuits. The result
    is deterministic.
    """
    tables = open_tables(spark, source)
    return assign_communities(tables["performer"], bookings(tables))
