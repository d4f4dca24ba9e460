"""PageRank over the co-membership graph defined by :mod:`~stubline.operators.memberships`."""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, lit, when

from stubline.operators.joins import attach, never_broadcast
from stubline.operators.memberships import link_weight
from stubline.sources.scratch import iterate, materialize

# Steps in one query plan reuse the membership shuffles, but AQE is slow on longer plans.
_STEPS_PER_CHECKPOINT = 6
# A member or group above this share or number of edges is a hot key, worth splitting across tasks.
_HOT_KEY_SHARE = 0.05
_HOT_KEY_ARCS = 1_000_000


def _chebyshev_factors(damping: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        # Round up to three decimals so the factor soon stabilizes and Spark reuses generated code.
        yield math.ceil(factor * 1000) / 1000


def _join_arcs_to_sums(
    arcs: DataFrame, sums: DataFrame, on: list[str], skewed: bool
) -> DataFrame:
    """Join ``arcs`` to ``sums``, reusing the partitioning of ``sums`` unless the key is skewed."""
    arcs = never_broadcast(arcs)
    return attach(arcs, sums, on) if skewed else arcs.join(sums, on)


def _pagerank_step(
    scores: DataFrame,
    arcs: DataFrame,
    damping: float,
    factor: float,
    skewed: dict[str, bool],
) -> DataFrame:
    """Propagate scores to the hubs and back. Uses ``scores`` once, so steps chain in one plan."""
    is_self_arc, score = col("own"), col("score")
    base_score = when(
        is_self_arc, factor * (1 - damping) + (1 - factor) * col("earlier")
    ).otherwise(0)
    contribution = factor * damping * score * col("share") + base_score
    hub_sums = (
        _join_arcs_to_sums(arcs, scores, ["member"], skewed["member"])
        .groupBy("hub", "own")
        .agg(
            F.sum(contribution).alias("flow"),
            F.sum(when(is_self_arc, score)).alias("score"),
        )
    )
    return (
        _join_arcs_to_sums(arcs, hub_sums, ["hub", "own"], skewed["hub"])
        .groupBy("member")
        .agg(F.sum("flow").alias("score"), F.sum("score").alias("earlier"))
    )


def pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return ``member, score``: weighted PageRank, normalized to a mean score of 1.

    Each group is a hub that sums its members' contributions and sends the total back to them. A
    per-member hub subtracts the member's own contribution and carries its previous score forward.
    The graph is undirected, so Chebyshev acceleration applies and needs under a third of the steps
    of power iteration. Iteration stops once no score's relative change exceeds ``tolerance``.
    """
    members = materialize(
        memberships.groupBy("member").agg(
            link_weight(), count("*").alias("groups"), F.max("size").alias("largest")
        )
    )
    group_arcs = attach(memberships, members, "member").select(
        "member", "group", lit(False), 1 / col("weight")
    )
    self_arcs = members.select(
        "member", "member", lit(True), -col("groups") / col("weight")
    )
    arcs = materialize(
        group_arcs.union(self_arcs).toDF("member", "hub", "own", "share")
    )
    skew_limit = least(_HOT_KEY_SHARE * F.sum("groups"), lit(_HOT_KEY_ARCS))
    skew_flags = members.select(
        F.max("groups") > skew_limit, F.max("largest") > skew_limit
    )
    skewed = skew_flags.toDF("member", "hub").first().asDict()

    initial_score = (
        1 - damping + damping * col("weight") / members.select(avg("weight")).scalar()
    )
    scores = members.select(
        "member", initial_score.alias("score"), initial_score.alias("earlier")
    )
    factors = _chebyshev_factors(damping)

    def run_steps(state: DataFrame) -> DataFrame:
        for factor in islice(factors, _STEPS_PER_CHECKPOINT):
            state = _pagerank_step(state, arcs, damping, factor, skewed)
        return state

    not_converged = F.abs(col("score") - col("earlier")) > tolerance * F.abs("score")
    iterations = iterate(scores, run_steps, unsettled=count_if(not_converged))
    converged = next(state for state, metrics in iterations if not metrics["unsettled"])
    return converged.select("member", "score")
