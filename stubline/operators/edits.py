"""Find strings at edit distance 1 using an equi-join.

An edit inserts, deletes or substitutes one code point. Two distinct strings are at edit distance 1
if and only if they share an edit signature (a *gap*): the same prefix and suffix around one
position, at which each string has either one code point or nothing.

Signatures are first compared by a rolling hash: the XOR of one hash per code point, each including
its offset from the start (in the prefix) or from the end (in the suffix). Shifting the gap by one
changes one term, so a cumulative XOR yields all signature hashes of a string in linear time. The
prefix and suffix are built only for signatures with matching hashes, which rules out hash
collisions without generating row pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    lag,
    left,
    levenshtein,
    lit,
    posexplode,
    size,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from stubline.operators.joins import attach, union_old_and_new
from stubline.sources.scratch import materialize, materialized

# Pairwise comparison is quadratic in row count and string length, but cheap within these limits.
_MAX_PAIRWISE_ROWS = 64
_MAX_PAIRWISE_LENGTH = 256


def _gap_hashes(text: Window) -> tuple[Column, Column]:
    """Return the hashes of the empty gap before each code point and the filled gap at it."""
    prefix_hash = xxhash64("_char", "_at")
    suffix_hash = xxhash64("_char", col("_at") - col("_length") - 1)
    full_window = text.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running_window = text.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_xor = bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(running_window)
    filled_hash = (
        bit_xor(suffix_hash)
        .over(full_window)
        .bitwiseXOR(running_xor)
        .bitwiseXOR(prefix_hash)
    )
    return filled_hash.bitwiseXOR(suffix_hash), filled_hash


def _explode_edit_signatures(
    rows: DataFrame, text: str, id_cols: Sequence[str]
) -> DataFrame:
    """Explode ``text`` into one row per hashed edit signature, covering every position."""
    text_window = Window.partitionBy(*id_cols).orderBy("_at")
    empty_hash, filled_hash = _gap_hashes(text_window)
    # Append an empty string as a sentinel for the gap after the last code point.
    chars = array_append(array_remove(split(text, ""), ""), "")
    is_run_start = ~lag("_char").over(text_window).eqNullSafe(col("_char"))
    return (
        rows.withColumn("_length", F.length(text))
        .select(*id_cols, "_length", posexplode(chars).alias("_at", "_char"))
        .withColumns(
            {"_empty": empty_hash, "_filled": filled_hash, "opens_run": is_run_start}
        )
        .withColumn("filled", explode(lit([True, False])))
        .filter(~col("filled") | (col("_char") != ""))
        .select(
            *id_cols,
            "_at",
            "filled",
            when(col("filled"), col("_filled")).otherwise(col("_empty")).alias("_hash"),
            (col("filled") & col("opens_run")).alias("opens_run"),
        )
    )


def shared_edit_signatures(
    rows: DataFrame, text: str, across: str, within: Sequence[str] = ()
) -> DataFrame:
    """Replace the non-null column ``text`` with the edit signatures that may match another row.

    Matching rows have equal ``within`` values and different ``across`` values. The columns other
    than ``text`` must be non-null and together uniquely identify a row. ``gap`` holds the prefix
    and suffix and is the join key; ``filled`` indicates whether a code point lies between them.
    Deleting any character from a run of repeats gives the same string, so a pair may share several
    signatures. To count it once, count only those where ``opens_run`` is true for the longer string.
    """
    id_cols = [name for name in rows.columns if name != text]
    join_keys = [*within, "_hash"]
    may_match = (F.min(across) != F.max(across)) & bool_or("opens_run")
    suffix_start = col("_at") + col("filled").cast("int") + 1
    signature = struct(
        left(text, "_at").alias("left"), substr(text, suffix_start).alias("right")
    )
    with materialized(_explode_edit_signatures(rows, text, id_cols)) as signatures_df:
        shared_hashes_df = (
            signatures_df.groupBy(*join_keys)
            .agg(may_match.alias("_may_match"))
            .filter("_may_match")
        )
        return materialize(
            attach(signatures_df, shared_hashes_df, join_keys, "semi")
            .join(rows, id_cols)
            .select(*id_cols, "filled", "opens_run", signature.alias("gap"))
        )


def find_match_candidates(
    rows: DataFrame, text: str, within: Sequence[str]
) -> DataFrame:
    """Return rows whose ``text`` may be within edit distance 1 of another row in the same block.

    ``within`` is the blocking key; both it and ``text`` must be non-null. Small blocks are compared
    pairwise, so their unmatched rows skip signature generation. Blocks that exceed the row count or
    string length limit are returned unfiltered, for :func:`shared_edit_signatures` to process.
    """
    block_keys = list(within)
    exceeds_limits = (count("*") > _MAX_PAIRWISE_ROWS) | (
        F.max(F.length(text)) > _MAX_PAIRWISE_LENGTH
    )
    large_blocks_df = materialize(
        rows.groupBy(*block_keys).agg(exceeds_limits.alias("_large")).filter("_large")
    )
    similar_texts = F.filter("_texts", lambda other: levenshtein(text, other, 1) >= 0)
    matched_df = (
        rows.join(large_blocks_df, block_keys, "anti")
        .withColumn("_texts", collect_list(text).over(Window.partitionBy(*block_keys)))
        .filter(size(similar_texts) > 1)
        .drop("_texts")
    )
    return materialize(
        matched_df.unionByName(rows.join(large_blocks_df, block_keys, "semi"))
    )


def _filter_by_max_length(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Drop rows whose text is too long to be within one edit of any text in ``reference_df``."""
    length = F.length("text")
    return rows.filter(length <= reference_df.select(F.max(length) + 1).scalar())


def one_edit_matches(probes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the count and minimum id of the stored rows at edit distance 1 from each probe.

    The output columns are ``id, matches, lowest``. Both inputs must have a unique ``id`` and a
    non-null ``text``, and no probe may equal a stored text. Stored rows are pre-aggregated by edit
    signature to avoid generating row pairs. Unmatched probes are omitted.
    """
    texts_df = union_old_and_new(
        _filter_by_max_length(stored, probes), _filter_by_max_length(probes, stored)
    )
    signatures_df = shared_edit_signatures(texts_df, "text", across="is_new")
    stored_counts_df = (
        signatures_df.filter(~col("is_new"))
        .groupBy(
            "gap", col("filled").alias("also_filled"), col("opens_run").alias("deletes")
        )
        .agg(count("*").alias("matches"), F.min("id").alias("lowest"))
    )
    is_substitution = col("filled") & col("also_filled")
    return (
        attach(signatures_df.filter("is_new"), stored_counts_df, "gap")
        .filter(is_substitution | col("opens_run") | col("deletes"))
        .groupBy("id")
        .agg(F.sum("matches").alias("matches"), F.min("lowest").alias("lowest"))
    )
