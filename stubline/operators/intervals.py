"""Interval overlap detection within groups, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from stubline.operators.joins import attach, never_broadcast
from stubline.operators.ranking import top_n_per_group, with_row_number

_PAGE_BITS = 5


def overlapping_pairs(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Find the pairs of rows in each group whose half-open ``[start, end)`` intervals overlap.

    Returns the two rows as the structs ``earlier`` and ``later``, ordered by start. Uses a sweep
    line: all endpoints are numbered in time order, and an interval matches exactly the starts
    numbered between its own endpoints. The join key is a page of those row numbers, so the work
    scales with the output size and a skewed group is spread over many tasks.
    """
    intervals = df.filter(col("start") < col("end")).withColumn(
        "span", struct(*df.columns)
    )
    endpoints = intervals.select(
        *group_cols, id_col, "span", explode(lit([True, False])).alias("opens")
    )
    endpoint_time = when(col("opens"), col("span.start")).otherwise(col("span.end"))
    endpoints = with_row_number(
        endpoints, [*group_cols, endpoint_time, "opens", id_col], "at"
    )

    def page_number(position: Column) -> Column:
        return shiftright(position, _PAGE_BITS)

    starts = endpoints.filter("opens")
    ends = endpoints.filter("NOT opens").select(id_col, col("at").alias("closed_at"))
    first_pos = col("at") + 1
    last_pos = col("closed_at") - 1
    paged_intervals = (
        starts.join(ends, id_col)
        .filter(first_pos <= last_pos)
        .withColumn(
            "page", explode(sequence(page_number(first_pos), page_number(last_pos)))
        )
        .transform(never_broadcast)
    )
    paged_starts = starts.select(
        page_number(col("at")).alias("page"),
        col("at").alias("arrival"),
        col("span").alias("later"),
    )
    return (
        paged_intervals.join(paged_starts, "page")
        .filter(col("arrival").between(first_pos, last_pos))
        .select(col("span").alias("earlier"), "later")
    )


def _dyadic_blocks(level: Column) -> Column:
    """Return an interval's aligned blocks of width ``2 ** level``.

    One block contains its start. Up to two more belong to the minimal dyadic decomposition, over
    all levels, of its tail ``(start, end]``.
    """
    start_block = call_function("shiftright", col("start"), level)
    stop_block = call_function("shiftright", col("end") + 1, level)
    has_inner_blocks = start_block + 1 < stop_block

    def make_block(index: Column, is_tail: bool) -> Column:
        return struct(index.alias("block"), lit(is_tail).alias("is_tail"))

    return array(
        make_block(start_block, False),
        when(
            has_inner_blocks & (start_block.bitwiseAND(1) == 0),
            make_block(start_block + 1, True),
        ),
        when(
            has_inner_blocks & (stop_block.bitwiseAND(1) == 1),
            make_block(stop_block - 1, True),
        ),
    )


def _staggered_overlaps(intervals: DataFrame) -> DataFrame:
    """Count, per shared block, the overlaps where one interval starts in the other's tail."""
    max_lengths = intervals.groupBy("group").agg(
        F.max(col("end") - col("start")).alias("longest")
    )
    max_level = length(F.bin("longest")) - 1
    blocks = (
        attach(intervals, max_lengths.filter(col("longest") > 0), "group")
        .withColumn("level", explode(sequence(lit(0), max_level)))
        .select("group", "id", "level", inline(_dyadic_blocks(col("level"))))
        .filter(col("block").isNotNull())
    )
    join_keys = ["group", "level", "block", "is_tail"]
    block_counts = (
        blocks.groupBy(join_keys)
        .agg(count("*").alias("others"), F.min("id").alias("lowest"))
        .withColumn("is_tail", ~col("is_tail"))
    )
    return (
        never_broadcast(blocks)
        .join(block_counts, join_keys)
        .select("group", "id", "others", "lowest")
    )


def _same_start_overlaps(intervals: DataFrame) -> DataFrame:
    """Count the overlaps between intervals with the same start."""
    join_keys = ["group", "start"]
    counts = (
        intervals.groupBy(join_keys)
        .agg((count("*") - 1).alias("others"))
        .filter(col("others") > 0)
    )
    two_lowest_ids = (
        top_n_per_group(intervals, join_keys, ["id"], 2, "place")
        .groupBy(join_keys)
        .agg(F.min("id").alias("first"), F.max("id").alias("second"))
    )
    lowest_other_id = when(col("id") == col("first"), col("second")).otherwise(
        col("first")
    )
    return attach(intervals, counts.join(two_lowest_ids, join_keys), join_keys).select(
        "group", "id", "others", lowest_other_id.alias("lowest")
    )


def count_overlaps(intervals: DataFrame) -> DataFrame:
    """Count each interval's overlaps within its group, and find the lowest overlapping id.

    ``intervals`` has ``group``, ``id`` and inclusive integer bounds ``start <= end``. Returns
    ``group, id, others, lowest``, omitting intervals without overlaps. No pairs are generated: the
    work per interval is logarithmic in its group's maximum interval length, even if all overlap.
    """
    return (
        _staggered_overlaps(intervals)
        .unionByName(_same_start_overlaps(intervals))
        .groupBy("group", "id")
        .agg(F.sum("others").alias("others"), F.min("lowest").alias("lowest"))
    )
