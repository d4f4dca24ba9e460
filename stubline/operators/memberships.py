"""Co-membership graphs, in which members are connected by the groups they share.

An edge's weight is the number of shared groups. A group of n members implies n * (n - 1) / 2 edges,
so the graph operators aggregate through the groups instead of materializing an edge list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from stubline.operators.joins import attach, never_broadcast, union_all
from stubline.operators.running import with_prefix_sums
from stubline.sources.scratch import materialize

_TILE_ROWS = 512
_BLOCKS_PER_SIZE = 64
# Up to this group size, enumerating member pairs is cheaper than building equivalence classes.
_MAX_PAIRWISE_GROUP_SIZE = 64


def build_memberships(pairs: DataFrame, member_col: str, group_col: str) -> DataFrame:
    """Build the graph operators' input: ``member, group, size`` for groups of two or more.

    ``pairs`` must not contain duplicate memberships.
    """
    pairs = pairs.select(col(member_col).alias("member"), col(group_col).alias("group"))
    sizes = pairs.groupBy("group").agg(count("*").alias("size")).filter(col("size") > 1)
    return materialize(attach(pairs, sizes, "group"))


def link_weight() -> Column:
    """Aggregate one member's memberships into its weighted degree, aliased ``weight``."""
    return F.sum(col("size") - 1).alias("weight")


def _with_larger_groups_hash(memberships: DataFrame) -> DataFrame:
    """Return ``member, group`` with ``history``, a 128-bit hash of the member's larger groups."""
    block = (
        pmod(xxhash64("group"), lit(_BLOCKS_PER_SIZE)) - col("size") * _BLOCKS_PER_SIZE
    )
    hashes = {f"part_{n}": shiftright(xxhash64(lit(n), "group"), 32) for n in range(4)}
    prefix_sums = with_prefix_sums(
        memberships, col("member"), block, ["group"], **hashes
    )
    return prefix_sums.select("member", "group", struct(*hashes).alias("history"))


def _cooccurring_class_pairs(classes: DataFrame) -> DataFrame:
    """Return distinct ``own, other`` classes sharing a group. The join is tiled to reduce skew."""
    tile_counts = classes.groupBy("group").agg(
        ceil(count("*") / _TILE_ROWS).alias("tiles")
    )
    tiled = attach(classes, tile_counts, "group")
    tile_id = pmod(xxhash64("own"), "tiles").alias("tile")
    return (
        tiled.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .transform(never_broadcast)
        .join(
            tiled.select("group", tile_id, col("own").alias("other")), ["group", "tile"]
        )
        .select("own", "other")
        .distinct()
    )


def _already_counted_class_pairs(
    class_pairs: DataFrame, member_classes: DataFrame
) -> DataFrame:
    """Return the ``class_pairs`` that are contained in another co-occurring class pair."""
    expanded = class_pairs.withColumn("meeting", struct("own", "other"))
    for side in ("own", "other"):
        expanded = (
            expanded.withColumn("member", col(side)["lowest"])
            .join(member_classes, "member")
            .withColumn(side, explode("classes"))
            .filter(col(side)["members"] >= col("meeting")[side]["members"])
            .drop("member", "classes")
        )
    expanded = expanded.filter(struct("own", "other") != col("meeting"))
    return expanded.join(class_pairs, ["own", "other"], "left_semi").select("meeting.*")


def _enumerate_member_pairs(memberships: DataFrame) -> DataFrame:
    """Return distinct member pairs ``own < other`` that share a group. All groups must be small."""
    return (
        memberships.groupBy("group")
        .agg(collect_list("member").alias("members"))
        .withColumn("own", explode("members"))
        .select("own", explode("members").alias("other"))
        .filter(col("own") < col("other"))
        .distinct()
    )


def _pairs_covered_by_classes(
    pairs: DataFrame, class_pairs: DataFrame, member_classes: DataFrame
) -> DataFrame:
    """Return the member ``pairs`` that are covered by a co-occurring class pair."""
    expanded = pairs.withColumn("pair", struct("own", "other"))
    for side in ("own", "other"):
        expanded = (
            expanded.join(member_classes.withColumnRenamed("member", side), side)
            .withColumn(side, explode("classes"))
            .drop("classes")
        )
    return (
        expanded.join(class_pairs, ["own", "other"], "left_semi")
        .select("pair.*")
        .distinct()
    )


def _explode_endpoints(pairs: DataFrame, count_delta: int) -> DataFrame:
    endpoints = explode(array("own", "other"))
    return pairs.select(endpoints.alias("member"), lit(count_delta).alias("reach"))


def _count_large_group_only_partners(
    large_groups: DataFrame, small_groups: DataFrame
) -> DataFrame:
    """Return ``member, reach``: partial counts of the partners found only in ``large_groups``."""
    hashed = materialize(_with_larger_groups_hash(large_groups))
    class_id = struct(F.min("member").alias("lowest"), count("*").alias("members"))
    classes = materialize(hashed.groupBy("group", "history").agg(class_id.alias("own")))
    # A member's classes all differ in size, so this set stays small even if it is in many groups.
    member_classes = attach(hashed, classes, ["group", "history"]).groupBy("member")
    member_classes = materialize(
        member_classes.agg(collect_set("own").alias("classes"))
    )
    class_pairs = materialize(_cooccurring_class_pairs(classes))
    class_counts = (
        class_pairs.join(
            _already_counted_class_pairs(class_pairs, member_classes),
            ["own", "other"],
            "left_anti",
        )
        .groupBy("own")
        .agg(F.sum("other.members").alias("reach"))
    )
    member_counts = attach(
        member_classes.select("member", explode("classes").alias("own")),
        class_counts,
        "own",
    )
    # Each member is counted once as its own partner, so subtract one.
    self_corrections = member_classes.select("member", lit(-1).alias("reach"))
    double_counted = _pairs_covered_by_classes(
        _enumerate_member_pairs(small_groups.join(member_classes, "member", "semi")),
        class_pairs,
        member_classes,
    )
    return union_all(
        [
            member_counts.select("member", "reach"),
            self_corrections,
            _explode_endpoints(double_counted, -1),
        ]
    )


def count_partners(memberships: DataFrame) -> DataFrame:
    """Return ``member, num_partners``: each member's exact number of distinct neighbors.

    A partner is counted in the largest shared group. Within a group, members that belong to the
    same larger groups therefore form an *equivalence class*, and large groups join these classes
    instead of individual members. A member's classes are nested, so a class is identified by its
    minimum member and its size, and a class pair has already been counted if and only if another
    co-occurring class pair contains it. Small groups enumerate their member pairs, and any pairs
    also counted in a large group are subtracted.
    """
    small_groups = memberships.filter(col("size") <= _MAX_PAIRWISE_GROUP_SIZE)
    small_counts = _explode_endpoints(_enumerate_member_pairs(small_groups), 1)
    large_groups = memberships.filter(col("size") > _MAX_PAIRWISE_GROUP_SIZE)
    counts = (
        small_counts
        if large_groups.isEmpty()
        else small_counts.unionByName(
            _count_large_group_only_partners(large_groups, small_groups)
        )
    )
    return counts.groupBy("member").agg(F.sum("reach").alias("num_partners"))
