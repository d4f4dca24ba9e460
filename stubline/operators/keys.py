"""Natural key lookups and surrogate id assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from stubline.functions.text import match_key
from stubline.operators.joins import attach
from stubline.operators.ranking import top_n_per_group, with_row_number
from stubline.session import run_concurrently
from stubline.sources.scratch import materialize


def natural_key(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Combine ``key_cols`` of ``df`` into a struct, with strings normalized for matching."""
    types = {field.name: field.dataType for field in df.schema}
    return struct(
        *(
            match_key(c).alias(c) if isinstance(types[c], StringType) else c
            for c in key_cols
        )
    )


def resolve_keys(
    requests: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    match_count_col: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Look up each request in ``stored`` by the natural key ``key_cols``.

    Adds the number of matching rows as ``match_count_col`` and, for a unique match, its id as
    ``id_col``. Keys containing a null never match. Stored rows are aggregated by key first, so the
    join cannot fan out. With ``strict``, evaluating a row with an ambiguous key raises an error.
    """
    candidates = (
        stored.dropna(subset=list(key_cols))
        .groupBy(natural_key(stored, key_cols).alias("_key"))
        .agg(count("*").alias("_matches"), F.min(id_col).alias("_id"))
    )
    joined = attach(
        requests.withColumn("_key", natural_key(requests, key_cols)),
        candidates,
        "_key",
        "left",
    )
    match_count = coalesce("_matches", lit(0))
    if strict:
        error_message = concat(lit(f"ambiguous key for {id_col}: "), to_json("_key"))
        joined = require(joined, match_count <= 1, error_message)
    return joined.withColumns(
        {match_count_col: match_count, id_col: when(match_count == 1, col("_id"))}
    ).drop("_key", "_matches", "_id")


def resolve_keys_as_of(
    requests: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    match_count_col: str,
    *,
    at: str,
    since: str,
) -> DataFrame:
    """Like :func:`resolve_keys`, but match only rows whose ``since`` precedes the request's ``at``.

    A row with a null ``since`` is always visible. The match count is capped at 2, since a key's two
    oldest rows determine whether it is missing, unique or ambiguous at any point in time.
    """
    keyed = stored.dropna(subset=list(key_cols)).select(
        natural_key(stored, key_cols).alias("_key"), struct(since, id_col).alias("_row")
    )
    candidates = (
        top_n_per_group(keyed, ["_key"], ["_row"], 2, "_place")
        .groupBy("_key")
        .agg(collect_list("_row").alias("_oldest"))
    )
    joined = attach(
        requests.withColumn("_key", natural_key(requests, key_cols)),
        candidates,
        "_key",
        "left",
    )
    visible_rows = F.filter(
        "_oldest", lambda row: row[since].isNull() | (row[since] < col(at))
    )
    match_count = coalesce(array_size(visible_rows), lit(0))
    return joined.withColumns(
        {
            match_count_col: match_count,
            id_col: when(match_count == 1, get(visible_rows, 0)[id_col]),
        }
    ).drop("_key", "_oldest")


def require(df: DataFrame, condition: Column, error_message: Column) -> DataFrame:
    """Return ``df`` with a lazy check that fails the job if a row violates ``condition``.

    The check is a filter, so it runs regardless of which columns are selected downstream.
    """
    return df.filter(when(condition, True).otherwise(raise_error(error_message)))


def get_max_id(stored: DataFrame, id_col: str) -> int:
    """Return the highest stored id, or 0 for an empty table."""
    return stored.select(zeroifnull(F.max(id_col))).first()[0]


def with_surrogate_ids(
    df: DataFrame,
    stored: DataFrame,
    id_col: str,
    order_col: str,
    condition: Column | None = None,
) -> DataFrame:
    """Assign consecutive ids above the highest in ``stored``, ordered by the unique ``order_col``.

    If given, ``condition`` must never be null. Rows that fail it are not sorted and get a null id.
    """
    df, max_id = run_concurrently(
        df.sparkSession, lambda: materialize(df), lambda: get_max_id(stored, id_col)
    )
    numbered = with_row_number(
        df if condition is None else df.filter(condition), [order_col], "_position"
    )
    numbered = numbered.withColumn(id_col, max_id + col("_position")).drop("_position")
    if condition is None:
        return numbered
    return numbered.unionByName(df.filter(~condition).withColumn(id_col, lit(None)))
