"""Join and union helpers shared by the plans."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, pmod, struct

_SALT_BUCKETS = 4


def attach(
    rows: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that was just grouped or joined by the same key.

    Adaptive query execution (AQE) splits a skewed key of ``rows`` across tasks only if both sides
    of the join come directly from a shuffle. A summary is already partitioned by its key, so Spark
    would skip that shuffle and process the skewed key in one task. ``greatest(key, key)`` preserves
    the key's value but hides its partitioning from Spark. A small summary is still broadcast.

    If nearly all ``rows`` may share a few keys, materialize the summary and use a plain join
    instead: a broadcast join chosen after the shuffle runs with at most one task per key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        summary.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def attach_null_safe(rows: DataFrame, summary: DataFrame, on: str) -> DataFrame:
    """Left-join with :func:`attach`, treating null keys as equal."""
    struct_key = {"_boxed": struct(on)}
    joined = attach(
        rows.withColumns(struct_key),
        summary.withColumns(struct_key).drop(on),
        "_boxed",
        "left",
    )
    return joined.drop("_boxed")


def with_flag(rows: DataFrame, members: DataFrame, on: str, flag: str) -> DataFrame:
    """Add a non-null ``flag`` marking the keys found in ``members``, where ``on`` is unique."""
    flagged = members.select(on, lit(True).alias(flag))
    return attach(rows, flagged, on, "left").fillna(False, [flag])


def join_salted(
    rows: DataFrame, small_df: DataFrame, on: str, salt_by: str
) -> DataFrame:
    """Inner-join with salting, splitting each key of ``rows`` across tasks by column ``salt_by``.

    Use this for narrow rows that hold little besides the join key: they compress so well that AQE
    can fail to detect skew. ``small_df`` is replicated to every salt bucket.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(_SALT_BUCKETS)))
    replicated = small_df.withColumn("_salt", explode(lit(list(range(_SALT_BUCKETS)))))
    return salted.join(replicated, [on, "_salt"]).drop("_salt")


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint that the next join of ``rows`` should be a shuffle sort-merge join.

    Spark estimates exploded rows at their size before the explode, so a broadcast could far exceed
    the threshold. The threshold also does not limit the total size of broadcasts in a loop.
    """
    return rows.hint("merge")


def with_counts(df: DataFrame, on: str, *count_dfs: DataFrame) -> DataFrame:
    """Left-join each of ``count_dfs`` to ``df``, filling missing counts with 0.

    ``on`` must be unique in every input.
    """
    for count_df in count_dfs:
        df = df.join(count_df, on, "left").fillna(
            0, [c for c in count_df.columns if c != on]
        )
    return df


def matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``rows`` on all columns of ``keys``, using null-safe equality."""
    renamed = keys.toDF(*(f"_other_{name}" for name in keys.columns))
    conditions = [col(name).eqNullSafe(col(f"_other_{name}")) for name in keys.columns]
    return rows.join(renamed, conditions, how)


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null if ``fill_missing``."""
    return reduce(lambda rows, df: rows.unionByName(df, fill_missing), dfs)


def union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union both DataFrames, adding an ``is_new`` column that marks each row's source."""
    return old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
