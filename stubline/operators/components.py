"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, when

from stubline.operators.joins import attach
from stubline.sources.scratch import iterate, materialize


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's lowest neighbour."""
    return attach(edges, _lowest_neighbours(edges, "low"), "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its lower neighbours, to the lowest of them."""
    is_relinked = col("low") != col("lowest")
    return (
        attach(edges, _lowest_neighbours(edges, "high"), "high")
        .groupBy(
            when(is_relinked, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
        )
        .agg(bool_or(col("moved") | is_relinked).alias("moved"))
    )


def _star_contraction_step(edges: DataFrame) -> DataFrame:
    return _small_star(_large_star(edges))


def connected_components(edges: DataFrame, node_col: str, name: str) -> DataFrame:
    """Find the connected components of ``edges``, which must satisfy ``high > low``.

    Returns ``node_col`` and, as ``name``, the lowest node of its component. That lowest node has
    no row of its own.
    """
    distinct_edges = materialize(edges.select("high", "low").distinct())
    iterations = iterate(
        distinct_edges, _star_contraction_step, moved=count_if("moved")
    )
    stars = next(state for state, metrics in iterations if not metrics["moved"])
    return stars.select(col("high").alias(node_col), col("low").alias(name))


def components_by_shared_key(
    df: DataFrame, node_col: str, key_col: str, name: str
) -> DataFrame:
    """Find the connected components of nodes linked by shared non-null keys.

    Returns ``node_col`` and, as ``name``, the lowest node of its component. That lowest node and
    any isolated nodes have no row. Nodes that share a key are linked to the lowest of them rather
    than pairwise, so the number of edges is linear in the number of nodes per key.
    """
    node_keys = df.select(col(node_col).alias("high"), col(key_col).alias("key"))
    node_ranges = node_keys.groupBy("key").agg(
        F.min("high").alias("low"), F.max("high").alias("last")
    )
    edges = attach(node_keys, node_ranges.filter(col("low") != col("last")), "key")
    return connected_components(edges.filter(col("high") != col("low")), node_col, name)
