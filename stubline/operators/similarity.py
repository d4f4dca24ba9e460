"""An exact Jaccard similarity join using prefix filtering on pairs of rare items.

With items sorted by ascending frequency, two similar sets must share several items in their
prefixes. Items are hashed into one fewer bucket than the required prefix overlap, so by the
pigeonhole principle two shared items fall into the same bucket. Sets are therefore joined on item
pairs within each bucket, and a frequent item generates no candidates by itself.
See Wang et al., "Local Similarity Search for Unstructured Text" (2016).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from stubline.functions.clock import floor_div
from stubline.operators.joins import attach, never_broadcast, union_all
from stubline.operators.ranking import with_row_number
from stubline.sources.scratch import materialize


def _ceil_multiply(count: Column, ratio: Fraction) -> Column:
    return -floor_div(-count * ratio.numerator, ratio.denominator)


def _min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    return _ceil_multiply(size + other_size, threshold / (1 + threshold))


def _size_band(size: Column) -> Column:
    return length(F.bin(size)) - 1


def order_items_by_frequency(set_items: DataFrame, min_size: int) -> DataFrame:
    """Return the items that occur in multiple sets, ranked within each set by ascending frequency.

    ``remaining`` is the length of the suffix starting at the item. Each set ends with a null
    sentinel item, which completes the signature pair when one shared item is enough.
    """
    sizes = set_items.groupBy("set").agg(F.count("*").alias("size"))
    frequencies = set_items.groupBy("item").agg(F.count("*").alias("sets"))
    shared_items = attach(
        set_items, sizes.filter(col("size") >= min_size), "set"
    ).transform(attach, frequencies.filter(col("sets") > 1), "item")
    numbered = with_row_number(shared_items, ["set", "sets", "item"], "at")
    set_ends = numbered.groupBy("set", "size").agg(F.max("at").alias("last"))
    remaining = zeroifnull(col("last") - col("at") + 1).alias("remaining")
    items = union_all(
        [attach(numbered, set_ends, ["set", "size"]), set_ends], fill_missing=True
    )
    return materialize(items.select("set", "size", "item", remaining))


def _signatures(
    items: DataFrame, smaller_size: Column, threshold: Fraction
) -> DataFrame:
    """Return ``set, size, signature`` for pairs whose smaller set has ``smaller_size`` or more.

    Both sets of a pair must use the same buckets, so the bucket count is derived from ``band``,
    the floor of log2 of the smaller size. Each bucket holds a few items regardless of set size.
    """
    band_min = expr("shiftleft(1L, band)")
    num_buckets = greatest(
        floor_div(_min_overlap(band_min, band_min, threshold), 2), lit(1)
    )
    required_overlap = _min_overlap(
        col("size"), greatest(smaller_size, band_min), threshold
    )
    return (
        items.filter(col("remaining") >= required_overlap - num_buckets)
        .withColumn("item", xxhash64("item"))
        .groupBy("set", "size", "band", pmod("item", num_buckets))
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("*", posexplode("items").alias("at", "second"))
        .withColumn("first", explode(F.slice("items", 1, col("at"))))
        .select("set", "size", xxhash64("band", "first", "second").alias("signature"))
    )


def candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one ``small, small_size, large, large_size`` row per signature two sets share."""
    size = col("size")
    min_match_size = _ceil_multiply(col("size"), threshold)
    as_smaller = items.withColumn("band", _size_band(size))
    as_larger = items.withColumn(
        "band", explode(sequence(_size_band(min_match_size), _size_band(size)))
    )
    smaller = _signatures(as_smaller, size, threshold).toDF(
        "small", "small_size", "signature"
    )
    larger = _signatures(as_larger, min_match_size, threshold).toDF(
        "large", "large_size", "signature"
    )
    return (
        never_broadcast(smaller)
        .join(larger, "signature")
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(col("small_size") >= _ceil_multiply(col("large_size"), threshold))
        .drop("signature")
    )


def similar_sets(
    set_items: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return ``first, second, shared, similarity`` for all set pairs at or above ``threshold``.

    ``set_items`` must contain distinct ``set, item`` rows. Sets with fewer than ``min_size`` items
    are excluded, and ``first`` is the lower id.
    """
    exact_threshold = Fraction(str(threshold))
    items = order_items_by_frequency(materialize(set_items), min_size)
    candidates = candidate_pairs(items, exact_threshold).distinct()
    item_lookup = items.select("set", "item")
    overlap = col("shared")
    small_size = col("small_size")
    large_size = col("large_size")
    return (
        candidates.join(item_lookup.toDF("small", "item"), "small")
        .join(item_lookup.toDF("large", "item"), ["large", "item"])
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(overlap >= _min_overlap(small_size, large_size, exact_threshold))
        .select(
            least("small", "large").alias("first"),
            greatest("small", "large").alias("second"),
            overlap,
            (overlap / (small_size + large_size - overlap)).alias("similarity"),
        )
    )
