"""Community detection on the graph implied by :mod:`~stubline.operators.memberships`."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from stubline.operators.joins import attach, never_broadcast, union_all
from stubline.operators.memberships import link_weight
from stubline.sources.scratch import iterate, materialize

_FLOAT_TOLERANCE = 1e-9
# Up to this group size, scoring all of a group's communities is cheaper than pruning them.
_MAX_SMALL_GROUP_SIZE = 64
_LINKS_PER_SLICE = 4096


def _expected_links(volume: Column, total_weight: float) -> Column:
    """Return a member's expected links to a community of ``volume`` under the null model."""
    return col("weight") / total_weight * volume


def _score_current_communities(
    assigned_memberships: DataFrame,
    member_counts: DataFrame,
    volumes: DataFrame,
    total_weight: float,
) -> DataFrame:
    """Compute each member's gain from ``staying`` and its ``contribution`` to modularity."""
    links, volume = col("links"), col("volume")
    return (
        attach(
            assigned_memberships.withColumnRenamed("community", "option"),
            member_counts,
            ["group", "option"],
        )
        .groupBy("member", "weight", "option")
        .agg(F.sum(col("present") - 1).alias("links"))
        .transform(attach, volumes, "option")
        .select(
            "member",
            "weight",
            col("option").alias("community"),
            (links - _expected_links(volume - col("weight"), total_weight)).alias(
                "staying"
            ),
            ((links - _expected_links(volume, total_weight)) / total_weight).alias(
                "contribution"
            ),
        )
    )


def move_members(
    assignments: DataFrame,
    memberships: DataFrame,
    total_weight: float,
    active_memberships: DataFrame | None = None,
) -> DataFrame:
    """Move each ``member`` of ``assignments`` to the ``community`` with the best modularity gain.

    All links are counted, but candidate communities are pruned. Half of a member's gain from
    staying is split across its groups as thresholds, and each group proposes only the communities
    whose member count in that group exceeds its threshold. A community that no group proposes has
    too few links to beat staying. Pruned links are then looked up for the candidates that could
    still win. See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004).

    ``total_weight`` is the sum of ``weight``. ``contribution`` sums to the modularity before the
    move. ``active_memberships`` restricts the result to a subset of members and must contain all
    of their memberships.
    """
    active_memberships = (
        memberships if active_memberships is None else active_memberships
    )
    assignments = never_broadcast(assignments)
    candidate = col("community").alias("option")
    grouped_memberships = memberships.join(assignments, "member").groupBy(
        "group", candidate
    )
    member_counts = never_broadcast(
        materialize(grouped_memberships.agg(count("*").alias("present")))
    )
    volumes = assignments.groupBy("community").sum("weight").toDF("option", "volume")
    current_scores = materialize(
        _score_current_communities(
            active_memberships.join(assignments, "member"),
            member_counts,
            volumes,
            total_weight,
        )
    )

    max_pruned_gain = greatest(col("staying") / 2, lit(0))
    threshold = max_pruned_gain * (col("size") - 1) / col("weight")
    member_count = col("present")
    thresholds = active_memberships.join(
        never_broadcast(current_scores), "member"
    ).withColumn("floor", threshold)
    candidates = (
        thresholds.join(member_counts, "group")
        .filter((member_count > col("floor")) & (col("option") != col("community")))
        .groupBy("member", "weight", "staying", "option")
        .agg(F.sum(member_count).alias("links"))
        .transform(attach, volumes, "option")
        .withColumn("gain", col("links") - _expected_links(col("volume"), total_weight))
        .filter(col("gain") + max_pruned_gain >= col("staying") - _FLOAT_TOLERANCE)
        .select("member", "weight", "option", "gain")
    )
    pruned_links = (
        never_broadcast(candidates)
        .join(thresholds.filter(col("floor") >= 1), ["member", "weight"])
        .join(member_counts, ["group", "option"])
        .filter(member_count <= col("floor"))
        .select("member", "weight", "option", member_count.alias("gain"))
    )
    current_gains = current_scores.withColumnsRenamed(
        {"community": "option", "staying": "gain"}
    )
    return (
        union_all([current_gains, candidates, pruned_links], fill_missing=True)
        .groupBy("member", "weight", "option")
        .agg(
            F.round(F.sum("gain"), 6).alias("gain"),
            F.sum("contribution").alias("contribution"),
        )
        .groupBy("member", "weight")
        .agg(
            F.max(struct("gain", "option"))["option"].alias("community"),
            F.sum("contribution").alias("contribution"),
        )
    )


def _move_small_group_members(
    assignments: DataFrame, memberships: DataFrame, total_weight: float
) -> DataFrame:
    """Like :func:`move_members`, for members whose groups are all small (not ``crowded``).

    Every community in their groups is scored. High-degree members are split into several slices.
    """
    volumes = assignments.groupBy("community").agg(F.sum("weight").alias("volume"))
    assignments = attach(assignments, never_broadcast(volumes), "community")
    candidate = struct(col("community").alias("option"), "volume", "present")
    num_slices = ceil(col("weight") / _LINKS_PER_SLICE)
    links = col("links")
    volume = col("volume")
    is_current = col("stays")
    volume_without_member = when(is_current, volume - col("weight")).otherwise(volume)
    gain = F.round(
        links - _expected_links(volume_without_member, total_weight), 6
    ).alias("gain")
    contribution = when(
        is_current, (links - _expected_links(volume, total_weight)) / total_weight
    )
    return (
        memberships.filter(col("size") <= _MAX_SMALL_GROUP_SIZE)
        .join(never_broadcast(assignments), "member")
        .repartition("group")
        .withColumn(
            "present", count("*").over(Window.partitionBy("group", "community"))
        )
        .withColumn("options", collect_set(candidate).over(Window.partitionBy("group")))
        .filter(~col("crowded"))
        .select("member", "weight", "community", inline("options"))
        .withColumn("stays", col("option") == col("community"))
        .withColumn("slice", pmod(xxhash64("option"), num_slices))
        .repartition("member", "slice")
        .groupBy("member", "slice", "weight", "option", "volume", "stays")
        .agg(F.sum(col("present") - is_current.cast("int")).alias("links"))
        .select(
            "member",
            "slice",
            "weight",
            "option",
            gain,
            contribution.alias("contribution"),
        )
        .groupBy("member", "slice", "weight")
        .agg(
            F.max(struct("gain", "option")).alias("best"),
            F.sum("contribution").alias("part"),
        )
        .groupBy("member", "weight")
        .agg(
            F.max("best")["option"].alias("community"),
            F.sum("part").alias("contribution"),
        )
    )


def find_communities(memberships: DataFrame) -> DataFrame:
    """Return a deterministic, high-modularity assignment as ``member, community``.

    Members start in the community of their largest group and are then reassigned synchronously,
    as in the first phase of the Louvain method, until modularity stops improving. Communities
    propagate only along links. Their ids are arbitrary.

    Iterations avoid broadcast joins: their tables grow with the graph and would be collected on
    the driver again in every iteration.
    """
    assignments = materialize(
        memberships.groupBy("member").agg(
            link_weight(),
            F.max(struct("size", "group"))["group"].alias("community"),
            (F.max("size") > _MAX_SMALL_GROUP_SIZE).alias("crowded"),
        )
    )
    weight_sum, has_large_groups = assignments.select(
        F.sum("weight"), bool_or("crowded")
    ).first()
    total_weight = float(weight_sum or 1)
    if has_large_groups:
        flags = never_broadcast(assignments.select("member", "crowded"))
        flagged_memberships = materialize(memberships.join(flags, "member"))
        active_memberships = flagged_memberships.filter("crowded")
        active_groups = never_broadcast(active_memberships.select("group").distinct())
        neighbour_memberships = materialize(
            attach(flagged_memberships, active_groups, "group", "semi")
        )
    else:
        flagged_memberships = memberships.withColumn("crowded", lit(False))

    def reassign_members(state: DataFrame) -> DataFrame:
        reassigned = _move_small_group_members(state, flagged_memberships, total_weight)
        if has_large_groups:
            reassigned = reassigned.unionByName(
                move_members(
                    state, neighbour_memberships, total_weight, active_memberships
                )
            )
        return reassigned

    iterations = iterate(
        assignments.drop("crowded"), reassign_members, before=F.sum("contribution")
    )
    best_assignments = assignments
    best_modularity = -math.inf
    for reassigned, metrics in iterations:
        modularity = metrics["before"] or 0.0
        if modularity <= best_modularity + _FLOAT_TOLERANCE:
            break
        best_assignments = assignments
        best_modularity = modularity
        assignments = reassigned
    return best_assignments.select("member", "community")
