"""Global ranks and row numbers that avoid a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    struct,
)

from stubline.operators.joins import attach
from stubline.sources.scratch import checkpoint

# Scores are bucketed into bands of equal width on a log scale. At eight bands per doubling, about
# a thousand bands cover the full bigint range.
_BANDS_PER_DOUBLING = 8


def _band(score: Column) -> Column:
    value = score.cast("double")
    return floor(signum(value) * log2(F.abs(value) + 1) * _BANDS_PER_DOUBLING)


def _band_offsets(score_counts: DataFrame) -> DataFrame:
    """Return each band's rank offset: the total weight of the lower bands in its group."""
    band_sizes = (
        score_counts.groupBy("_group", "_band")
        .agg(F.sum("_weight").alias("size"))
        .groupBy("_group")
        .agg(collect_list(struct("_band", "size")).alias("sizes"))
        .withColumn("_band", explode("sizes._band"))
    )
    lower_bands = F.filter("sizes", lambda band: band["_band"] < col("_band"))
    offset = aggregate(
        lower_bands, lit(0).cast("long"), lambda acc, band: acc + band["size"]
    )
    return band_sizes.select("_group", "_band", offset.alias("_ahead_of_band"))


def with_rank(
    df: DataFrame,
    score_col: str,
    name: str,
    *,
    within: Sequence[Column | str] = (),
    descending: bool = True,
    dense: bool = False,
) -> DataFrame:
    """Add the SQL ``RANK`` (or ``DENSE_RANK``) of a non-null integer ``score_col`` as ``name``.

    A plain window shuffles a whole group, or the whole table, to one task. Instead, rows are first
    counted per distinct score, which removes skew from ties. Running totals are then computed in
    parallel within score bands, and only a group's band totals are combined in one task.
    The result is lazy, so it can back a view. Nulls in ``within`` form their own group.
    """
    keyed = df.withColumns(
        {
            "_group": struct(*within) if within else lit(0),
            "_level": bitwise_not(score_col) if descending else col(score_col),
        }
    )
    score_counts = (
        keyed.groupBy("_group", "_level")
        .count()
        .withColumns(
            {
                "_weight": lit(1) if dense else col("count"),
                "_band": _band(col("_level")),
            }
        )
    )
    band_window = Window.partitionBy("_group", "_band").orderBy("_level")
    ranks = (
        score_counts.withColumn(
            "_ahead_in_band", F.sum("_weight").over(band_window) - col("_weight")
        )
        .join(_band_offsets(score_counts), ["_group", "_band"])
        .select(
            "_group",
            "_level",
            (col("_ahead_of_band") + col("_ahead_in_band") + 1).alias(name),
        )
    )
    return attach(keyed, ranks, ["_group", "_level"], "left").select(*df.columns, name)


def number_and_count_rows(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with consecutive 1-based row numbers by ``order``, and the total row count.

    ``order`` must not have ties. Rows are range-partitioned, numbered within each partition and
    checkpointed, so the numbers are stable across task retries. Only one summary row per partition
    is collected to the driver. The result is sorted both across and within partitions.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partitions = sorted(
        sorted_df.groupBy("_slice").agg(count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((size for _, size, _ in partitions), initial=1)
    offsets = {
        index: start - min_id for (index, _, min_id), start in zip(partitions, starts)
    }
    offset_literals = (
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    row_number = (
        col("_serial") + expr(f"array({', '.join(offset_literals)})")[col("_slice")]
    )
    return sorted_df.select(*df.columns, row_number.alias(name)), sum(
        size for _, size, _ in partitions
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add row numbers using :func:`number_and_count_rows`, discarding the row count."""
    return number_and_count_rows(df, order, name)[0]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order``, with a 1-based row number in ``name``.

    Spark also applies a small ``row_number`` limit before the shuffle, so each task shuffles at
    most ``n`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return (
        df.withColumn(name, row_number)
        .filter(col(name) <= n)
        .withColumn(name, col(name).cast("long"))
    )
