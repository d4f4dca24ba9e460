"""Detect verbatim or edited benchmark items in training documents by seed-and-extend alignment.

Corpus passages are joined to benchmark items on word n-grams to produce candidate pairs. Each pair
is then scored by Smith-Waterman alignment, which tolerates word substitutions, insertions and
deletions. Case, punctuation and whitespace are ignored throughout.

The corpus is scanned twice, and only the passages around seeds are shuffled, never the full text.
The benchmark can be any size: the only broadcast is a Bloom filter of at most 64 MB, whose false
positives are removed by an exact join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    forall,
    greatest,
    inline,
    least,
    lit,
    median,
    size,
    struct,
    transform,
    xxhash64,
)

from stubline.llm.alignment import MATCH, find_best_alignments
from stubline.llm.batches import (
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    slice_batches,
    spread,
)
from stubline.llm.corpus import KEY_TYPE, document_key, sanitized_text
from stubline.llm.words import WordScanner
from stubline.operators.joins import attach
from stubline.sources.scratch import materialize

# The Bloom filter has four 64-bit cells per n-gram, up to this limit. The low bits of an n-gram's
# hash select its cell, and the higher bits at these shifts select three bits within that cell.
_MAX_BLOOM_CELLS = 1 << 23
_BLOOM_BIT_SHIFTS = (40, 46, 52)

# An n-gram counts as rare up to this multiple of the median n-gram frequency of its item.
_RARITY_FACTOR = 4


def _build_bloom_filter(ngrams: DataFrame) -> Broadcast:
    num_cells = min(1 << (4 * ngrams.count()).bit_length(), _MAX_BLOOM_CELLS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    cell_masks = (
        ngrams.groupBy(col("gram").bitwiseAND(num_cells - 1).cast("int").alias("cell"))
        .agg(bit_or(expr(mask_sql)).alias("marks"))
        .toArrow()
    )
    bloom = np.zeros(num_cells, np.int64)
    bloom[cell_masks["cell"].to_numpy()] = cell_masks["marks"].to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast(bloom)


def _probe_bloom_filter(
    batches: Iterator[pa.RecordBatch], bloom: np.ndarray, seed_words: int
) -> Iterator[tuple]:
    """Yield each batch slice, its words, their hashes, and candidate seed positions and hashes."""
    scanner = WordScanner()
    for batch in slice_batches(batches):
        words = scanner.scan(batch["text"].to_pylist())
        hashes = words.hashes()
        positions, ngrams = words.ngrams(hashes, seed_words)
        for shift in _BLOOM_BIT_SHIFTS:
            hits = np.flatnonzero(
                (bloom[ngrams & (len(bloom) - 1)] >> ((ngrams >> shift) & 63)) & 1
            )
            positions, ngrams = positions[hits], ngrams[hits]
        yield batch, words, hashes.view(np.int64), positions, ngrams


def _tokenize_benchmark(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Tokenize each distinct ``item`` (id and digest) into hashed ``words`` and ``grams``.

    Items too short to contain an n-gram are dropped.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, hashes, positions, ngrams in _probe_bloom_filter(
            batches, np.array([-1]), seed_words
        ):
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "words": build_list_array(hashes, words.bounds),
                    "grams": build_list_array(
                        ngrams, np.searchsorted(positions, words.bounds)
                    ),
                }
            )

    item = struct(
        col("item_id").cast("long").alias("id"), xxhash64("text").alias("digest")
    )
    schema = "item struct<id: bigint, digest: bigint>, words array<bigint>, grams array<bigint>"
    distinct_items = benchmark.select(item.alias("item"), sanitized_text()).distinct()
    return materialize(
        distinct_items.mapInArrow(tokenize, schema).filter(size("grams") > 0)
    )


def _find_rare_ngram_runs(
    items: DataFrame, common_ngrams: DataFrame, run_length: int
) -> DataFrame:
    """Return ``item, gram`` pairs from runs of ``run_length`` common n-grams.

    Only runs that occur in few items are included.
    """
    common_by_item = common_ngrams.groupBy("item", "limit").agg(
        collect_list("gram").alias("shared")
    )
    runs = F.filter(
        transform("grams", lambda _, i: F.slice("grams", i + 1, run_length)),
        lambda run: (size(run) == run_length)
        & forall(run, lambda g: array_contains("shared", g)),
    )
    item_runs = items.join(common_by_item, "item").select(
        "item", "limit", explode(array_distinct(runs)).alias("run")
    )
    return (
        attach(item_runs, item_runs.groupBy("run").count(), "run")
        .filter(col("count") <= col("limit"))
        .select("item", explode("run").alias("gram"))
        .distinct()
    )


def _select_seeds(
    texts: DataFrame,
    items: DataFrame,
    seed_words: int,
    max_contexts: int,
    enough_words: int,
) -> DataFrame:
    """Select the ``item, gram`` pairs that are not benchmark boilerplate, with a ``rare`` flag.

    An n-gram's frequency (``spread``) is its number of distinct corpus contexts (previous and next
    word) plus the number of items containing it. Edited copies inflate this value, so it is never
    used to discard a seed. Boilerplate is identified by item count alone, which means that heavy
    contamination cannot hide an item or any part of it.
    """
    item_ngrams = items.select("item", explode(array_distinct("grams")).alias("gram"))
    bloom = _build_bloom_filter(item_ngrams)

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, hashes, positions, ngrams in _probe_bloom_filter(
            batches, bloom.value, seed_words
        ):
            doc_indices = words.owners[positions]
            ends = positions + seed_words
            prev_hashes = hashes[positions - 1] * (
                positions > words.bounds[doc_indices]
            )
            next_hashes = hashes.take(ends, mode="clip") * (
                ends < words.bounds[doc_indices + 1]
            )
            pairs = pa.table(
                {"gram": ngrams, "context": 31 * prev_hashes + next_hashes}
            )
            distinct_pairs = pairs.group_by(
                ["gram", "context"], use_threads=False
            ).aggregate([])
            yield from distinct_pairs.to_batches()

    frequencies = (
        texts.select("text")
        .mapInArrow(extract_contexts, "gram bigint, context bigint")
        .distinct()
        .select("gram", lit(False).alias("in_item"))
        .union(item_ngrams.select("gram", lit(True)))
        .groupBy("gram")
        .agg(count("*").alias("spread"), count_if("in_item").alias("holders"))
    )
    median_frequency = median("spread").over(Window.partitionBy("item"))
    limit = greatest(_RARITY_FACTOR * median_frequency, lit(max_contexts))
    ngram_stats = materialize(
        attach(item_ngrams, frequencies, "gram").withColumn("limit", limit)
    )
    is_common = col("holders") > col("limit")
    is_rare = col("spread") <= col("limit")
    specific_seeds = ngram_stats.filter(~is_common).select(
        "item", "gram", is_rare.alias("rare")
    )
    run_seeds = _find_rare_ngram_runs(
        items, ngram_stats.filter(is_common), max(enough_words - seed_words + 1, 1)
    )
    return materialize(specific_seeds.union(run_seeds.withColumn("rare", lit(False))))


def _extract_passages(
    texts: DataFrame, seeds: DataFrame, seed_words: int, radius: int
) -> DataFrame:
    """Extract the words within ``radius`` of each seed cluster, with its seeds and their offsets."""
    bloom = _build_bloom_filter(seeds)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, hashes, positions, ngrams in _probe_bloom_filter(
            batches, bloom.value, seed_words
        ):
            window_starts = (
                positions - (positions - words.bounds[words.owners[positions]]) % radius
            )
            cluster_offsets = np.append(
                np.flatnonzero(np.diff(window_starts, prepend=-1)), len(positions)
            )
            first_pos = positions[cluster_offsets[:-1]]
            last_pos = positions[cluster_offsets[1:] - 1]
            doc_indices = words.owners[first_pos]
            starts = np.maximum(first_pos - radius, words.bounds[doc_indices])
            lengths = (
                np.minimum(last_pos + radius, words.bounds[doc_indices + 1]) - starts
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_indices),
                    "origin": starts - words.bounds[doc_indices],
                    "passage": build_list_array(
                        hashes[spread(starts, lengths)], lengths_to_offsets(lengths)
                    ),
                    "grams": build_list_array(ngrams, cluster_offsets),
                    "places": build_list_array(
                        positions - np.repeat(starts, np.diff(cluster_offsets)),
                        cluster_offsets,
                    ),
                }
            )

    array_fields = ", ".join(
        f"{name} array<bigint>" for name in ("passage", "grams", "places")
    )
    return materialize(
        texts.mapInArrow(extract, f"key {KEY_TYPE}, origin bigint, {array_fields}")
    )


def _build_candidate_pairs(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair items with passages, trimmed to within twice the item length of their shared seeds."""
    hits = passages.select("key", "origin", inline(arrays_zip("grams", "places")))
    pairs = (
        hits.withColumnRenamed("grams", "gram")
        .join(seeds, "gram")
        .groupBy("key", "origin", "item")
        .agg(
            F.min("places").alias("earliest"),
            F.max("places").alias("latest"),
            bool_or("rare").alias("rare"),
        )
    )
    margin = 2 * size("words")
    offset = greatest(col("earliest") - margin, lit(0))
    return (
        pairs.join(passages.select("key", "origin", "passage"), ["key", "origin"])
        .join(items.select("item", "words"), "item")
        .select(
            "key",
            col("item.id").alias("item_id"),
            (col("origin") + offset).alias("origin"),
            F.slice("passage", offset + 1, col("latest") + margin - offset).alias(
                "passage"
            ),
            "words",
            "rare",
        )
    )


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = unpack_list_array(batch["words"])
        passage_starts = batch["origin"].to_numpy()
        scores, starts, ends = find_best_alignments(
            items, unpack_list_array(batch["passage"])
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "rare": batch["rare"],
                "item_id": batch["item_id"],
                "item_words": np.diff(items[1]),
                "score": scores,
                "start_word": passage_starts + starts,
                "end_word": passage_starts + ends,
            }
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    seed_words: int = 4,
    max_contexts: int = 64,
    min_similarity: float = 0.5,
    min_words: int = 8,
    enough_words: int = 13,
) -> DataFrame:
    """Find each document's best alignment with each matching benchmark item (``item_id, text``).

    Returns the document's ``key``, ``item_id``, ``similarity`` (1 for a verbatim copy), ``score``
    and the span ``start_word, end_word`` in the document. Ties go to the last span.

    Score thresholds are expressed in exactly matched words. A match must reach ``min_similarity``
    times the item length, and at least ``min_words`` (or the whole item, if shorter). Reaching
    ``enough_words`` is always sufficient. It must also contain an intact seed of ``seed_words``
    words.

    An n-gram with more than ``max_contexts`` contexts, and far more than its item's median, may be
    a common phrase. It is still a seed, but a match must score higher than the n-gram alone. An
    n-gram that occurs in that many items is boilerplate, and is a seed only where a run of
    ``enough_words`` words shared by few items would otherwise have none.

    Null texts and items shorter than a seed match nothing. Duplicate rows count once, and null ids
    are passed through.
    """
    texts = docs.select(document_key(), sanitized_text())
    items = _tokenize_benchmark(benchmark, seed_words)
    max_item_len = items.agg(F.max(size("words"))).first()[0] or seed_words
    seeds = _select_seeds(texts, items, seed_words, max_contexts, enough_words)
    pairs = _build_candidate_pairs(
        _extract_passages(texts, seeds, seed_words, 2 * max_item_len), seeds, items
    )

    bigint_cols = ("item_id", "item_words", "score", "start_word", "end_word")
    schema = f"key {KEY_TYPE}, rare boolean, " + ", ".join(
        f"{name} bigint" for name in bigint_cols
    )
    item_len = col("item_words")
    score_in_words = col("score") / MATCH
    required_words = greatest(
        item_len * min_similarity, least(item_len, lit(min_words))
    )
    best_match = F.max(
        struct(
            (score_in_words / item_len).alias("similarity"),
            "score",
            "start_word",
            "end_word",
        )
    )
    return (
        pairs.mapInArrow(_align_batches, schema)
        .filter(score_in_words >= least(required_words, lit(enough_words)))
        .filter(col("rare") | (score_in_words > seed_words))
        .groupBy("key", "item_id")
        .agg(best_match.alias("best"))
        .select("key", "item_id", "best.*")
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Report ``doc_id``, ``contaminated``, ``n_items`` and the best match for each row of ``docs``.

    See :func:`find_leaks` for the match columns and the supported ``options``.
    """
    best_match = F.max(
        struct("similarity", "score", "item_id", "start_word", "end_word")
    )
    leaks = (
        find_leaks(docs, benchmark, **options)
        .groupBy("key")
        .agg(count("*").alias("n_items"), best_match.alias("closest"))
    )
    return (
        attach(docs.select(document_key()), leaks, "key", "left")
        .select(
            "key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "closest.*",
        )
        .fillna(0, ["n_items", "similarity", "score"])
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_leaks`, without deduplicating the rest."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, **options).select("key").distinct()
    )
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "anti").select("row.*")
