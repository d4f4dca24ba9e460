"""Running totals and maxima within groups of any size.

Each group is sorted by ``block``, nulls last, and then by ``order``. Running aggregates are
computed in parallel within blocks, and only a group's per-block aggregates are combined in one
task. Null group keys form their own group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, greatest, struct, zeroifnull

Order = Sequence[Column | str]


def _with_running_aggregate(
    rows: DataFrame,
    block_key: Column,
    order: Order,
    values: dict[str, Column],
    agg_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = preceding.partitionBy("_block.group").orderBy(
        asc_nulls_last("_block.number")
    )
    block_window = preceding.partitionBy("_block").orderBy(*order)
    keyed = rows.withColumn("_block", block_key)
    prefix = struct(
        *(agg_fn(col(name)).over(group_window).alias(name) for name in values)
    )
    block_prefixes = (
        keyed.groupBy("_block")
        .agg(*(agg_fn(value).alias(name) for name, value in values.items()))
        .select("_block", prefix.alias("_carried"))
    )
    return (
        keyed.withColumns(
            {name: agg_fn(value).over(block_window) for name, value in values.items()}
        )
        .join(block_prefixes, "_block")
        .withColumns(
            {name: merge_fn(col(name), col("_carried")[name]) for name in values}
        )
        .drop("_block", "_carried")
    )


def _block_key(group: Column, block: Column) -> Column:
    return struct(group.alias("group"), block.alias("number"))


def with_prefix_sums(
    rows: DataFrame, group: Column, block: Column, order: Order, **amounts: Column
) -> DataFrame:
    """Add a column per entry in ``amounts``: its sum over the group's preceding rows, or 0."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return zeroifnull(left) + zeroifnull(right)

    return _with_running_aggregate(
        rows, _block_key(group, block), order, amounts, F.sum, null_safe_add
    )


def with_prefix_maxima(
    rows: DataFrame, group: Column, block: Column, order: Order, **values: Column
) -> DataFrame:
    """Add a column per entry in ``values``: its maximum over the group's preceding rows."""
    return _with_running_aggregate(
        rows, _block_key(group, block), order, values, F.max, greatest
    )
