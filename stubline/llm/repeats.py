"""Hash-based deduplication of lines, paragraphs and passages.

Each text is split into units. A unit is normalised to its words, ignoring case, punctuation and
spacing, and hashed to 128 bits. Digests are grouped across the whole corpus; the earliest ranked
occurrence of each is kept, and all others are removed.

A copied passage often starts and ends mid-line, so line matching misses it. In addition to lines or
paragraphs, some units therefore start at content-defined anchors (winnowing; Schleimer et al.,
2003), which fall at the same positions in every copy. A run of anchored units is then extended to
the passage boundaries by comparing its surrounding words with those of the earliest occurrence.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from stubline.llm.batches import lengths_to_offsets, slice_batches, spread
from stubline.llm.corpus import KEY_TYPE, document_key, sanitized_text
from stubline.llm.words import Words, WordScanner, mix64
from stubline.operators.joins import attach
from stubline.sources.scratch import materialize, materialized

# Delimiter regex for each unit type. A separator belongs to the preceding unit.
SEPARATORS = {"line": r"\n", "paragraph": r"\n(?:[^\S\n]*+\n)+"}

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_ANCHOR_WORDS = 4


def _find_delimited_units(
    texts: Sequence[str], words: Words, separator: str, min_words: int
) -> np.ndarray:
    """Return the first word index, word count, start and end of units of at least ``min_words``."""
    separator_ends = [
        offset + match.end()
        for offset, text in zip(words.origins.tolist(), texts)
        for match in re.finditer(separator, text)
    ]
    text_bounds = (words.origins, words.origins[1:] - 1)
    boundaries = np.sort(
        np.concatenate((np.array(separator_ends, np.int64), *text_bounds))
    )
    first_indices = np.searchsorted(words.starts, boundaries)
    units = np.array(
        [first_indices[:-1], np.diff(first_indices), boundaries[:-1], boundaries[1:]]
    )
    return units[:, units[1] >= max(min_words, 1)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_anchored_units(
    words: Words, hashes: np.ndarray, passage_words: int
) -> np.ndarray:
    """Select overlapping units by winnowing; all copies of a ``passage_words`` passage share one."""
    unit_words = passage_words // 2 + 1
    window_size = passage_words - unit_words + 1
    first_indices, ngram_hashes = words.ngrams(hashes, min(_ANCHOR_WORDS, unit_words))
    packed_keys = np.arange(len(hashes))
    packed_keys[first_indices] |= ngram_hashes & -(1 << 32)
    min_indices = _sliding_minimum(packed_keys, window_size) & 0xFFFFFFFF
    end_rows = words.owners[passage_words - 1 :]
    min_indices = min_indices[: len(end_rows)][
        words.owners[: len(end_rows)] == end_rows
    ]
    anchors = min_indices[np.diff(min_indices, prepend=-1) > 0]

    # In a run of identical words, every word would be an anchor. A subset gives the same coverage.
    is_consecutive = np.diff(anchors) == 1
    is_interior = np.concatenate(
        ([False], is_consecutive[:-1] & is_consecutive[1:], [False])
    )[: len(anchors)]
    change_counts = lengths_to_offsets(hashes[1:] != hashes[:-1])
    is_constant = (
        change_counts[anchors + unit_words - 1]
        == change_counts[np.maximum(anchors - 1, 0)]
    )
    anchors = anchors[
        ~(is_interior & is_constant) | (anchors % max(unit_words - 1, 1) == 0)
    ]

    ends = words.ends[anchors + unit_words - 1]
    return np.array(
        [anchors, np.full(len(anchors), unit_words), words.starts[anchors], ends]
    )


def _hash_word_runs(
    hashes: np.ndarray, first_indices: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Compute two 64-bit hashes for each run of words."""
    indices = spread(first_indices, counts)
    positional_hashes = mix64(
        hashes[indices] + (indices - np.repeat(first_indices, counts)).view(np.uint64)
    )
    starts = lengths_to_offsets(counts)[:-1]
    return [
        np.add.reduceat(terms, starts).view(np.int64)
        for terms in (positional_hashes, mix64(positional_hashes))
    ]


def _extract_units(
    texts: DataFrame, separator: str, min_words: int, passage_words: int | None
) -> DataFrame:
    def split_and_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in slice_batches(batches):
            batch_texts = batch["text"].to_pylist()
            words = scanner.scan(batch_texts)
            hashes = words.hashes()
            units = [_find_delimited_units(batch_texts, words, separator, min_words)]
            if passage_words:
                units.append(_find_anchored_units(words, hashes, passage_words))
            first_indices, counts, starts, ends = np.hstack(units)
            text_indices = words.owners[first_indices]
            digest, check_hash = _hash_word_runs(hashes, first_indices, counts)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "rank": batch["rank"].take(text_indices),
                    "start": (starts - words.origins[text_indices]).astype(np.int32),
                    "end": (ends - words.origins[text_indices]).astype(np.int32),
                    "digest": digest,
                    "check": check_hash,
                    "anchored": np.arange(len(first_indices)) >= units[0].shape[1],
                }
            )

    schema = (
        f"key {KEY_TYPE}, rank double, start int, end int, digest bigint, check bigint"
    )
    return texts.mapInArrow(split_and_hash, f"{schema}, anchored boolean")


def _find_repeated_units(units: DataFrame) -> DataFrame:
    """Return duplicates of an earlier unit (``origin``). Removal must not start before ``floor``."""
    # Most units are unique, so filter them out first by shuffling only half of the 128-bit hash.
    with materialized(units) as materialized_units:
        duplicate_digests = (
            materialized_units.groupBy("digest")
            .count()
            .filter(col("count") > 1)
            .select("digest")
        )
        candidates = materialize(
            attach(materialized_units, duplicate_digests, "digest", "semi")
        )
    sort_key = struct("rank", col("key.doc_id").isNull(), "key", "start", "end")
    dedup_keys = ["digest", "check", "anchored"]
    first_occurrences = candidates.groupBy(dedup_keys).agg(
        F.min(sort_key).alias("kept")
    )
    # A duplicate may overlap the retained occurrence.
    min_start = when(col("key") == col("kept.key"), col("kept.end")).otherwise(0)
    origin = struct("kept.key", "kept.start", "kept.end").alias("origin")
    return (
        attach(candidates, first_occurrences, dedup_keys)
        .withColumns({"floor": min_start, "start": greatest("start", min_start)})
        .filter(col("start") < col("end"))
        .groupBy("key")
        .agg(
            collect_set(struct("anchored", "start", "end", "floor", origin)).alias(
                "units"
            )
        )
        .select("key", inline("units"))
    )


def _merge_adjacent_repeats(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``repeats`` of the same kind into runs.

    ``edges`` locates the start and end of each run in the retained occurrences.
    """

    def build_edge(side: str, step: int) -> Column:
        offset = col("origin")[side].alias("at")
        return struct("origin.key", offset, lit(step).alias("step")).alias("edge")

    doc_window = Window.partitionBy("key", "anchored").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        repeats.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("key", "anchored", "run")
        .agg(
            F.min(struct("start", "floor", build_edge("start", -1))).alias("head"),
            F.max(struct("end", build_edge("end", 1))).alias("tail"),
        )
        .withColumn("edges", array("head.edge", "tail.edge"))
        .select("key", "anchored", "head.start", "tail.end", "head.floor", "edges")
    )


def _get_flanking_words(
    words: Words, row: int, offset: int, step: int, max_words: int
) -> np.ndarray:
    """Return up to ``max_words`` word indices after (``step`` 1) or before ``offset``, nearest first."""
    next_index = np.searchsorted(words.starts, words.origins[row] + offset)
    if step > 0:
        return np.arange(next_index, min(next_index + max_words, words.bounds[row + 1]))
    return np.arange(max(next_index - max_words, words.bounds[row]), next_index)[::-1]


def _with_flanks(runs: DataFrame, texts: DataFrame, max_words: int) -> DataFrame:
    """Explode runs by edge, adding ``step`` and ``flank``, the word hashes beyond the edge's origin."""

    def extract_flanks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in slice_batches(batches):
            words = scanner.scan(batch["text"].to_pylist())
            hashes = words.hashes().view(np.int64)
            flanks = [
                hashes[
                    _get_flanking_words(words, row, edge["at"], edge["step"], max_words)
                ]
                for row, edges in enumerate(batch["edges"].to_pylist())
                for edge in edges
            ]
            flanks = pa.array(flanks, pa.list_(pa.int64()))
            yield pa.record_batch({"edge": batch["edges"].flatten(), "flank": flanks})

    run_edges = runs.withColumn("edge", explode("edges"))
    edges_by_doc = run_edges.groupBy(col("edge.key").alias("key")).agg(
        collect_set("edge").alias("edges")
    )
    schema = f"edge struct<key: {KEY_TYPE}, at: int, step: int>, flank array<bigint>"
    flanks = (
        attach(texts, edges_by_doc, "key")
        .select("text", "edges")
        .mapInArrow(extract_flanks, schema)
    )
    return run_edges.join(flanks, "edge").withColumn("step", col("edge.step"))


def _extend_span(words: Words, hashes: np.ndarray, row: int, run: dict) -> dict:
    """Extend a run's span over the words that match its flank.

    If that reaches the first or last word, extend to the text boundary as well.
    """
    start = run["start"]
    end = run["end"]
    step = run["step"]
    flank = run["flank"]
    if flank is not None:
        candidates = _get_flanking_words(
            words, row, end if step > 0 else start, step, len(flank)
        )
        matched = candidates[
            np.logical_and.accumulate(hashes[candidates] == flank[: len(candidates)])
        ]
        text_offset = words.origins[row]
        start = max(
            (words.starts[matched] - text_offset).min(initial=start), run["floor"]
        )
        end = (words.ends[matched] - text_offset).max(initial=end)
        if text_offset + start == words.starts[words.bounds[row]]:
            start = 0
        if text_offset + end == words.ends[words.bounds[row + 1] - 1]:
            end = words.origins[row + 1] - 1 - text_offset
    return {"start": int(start), "end": int(end)}


def _remove_spans(text: str, spans: list[dict]) -> tuple[str, list[dict]]:
    """Return ``text`` without ``spans``, and the sorted spans, merged if overlapping or adjacent."""
    merged: list[dict] = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    boundaries = [
        0,
        *(offset for span in merged for offset in span.values()),
        len(text),
    ]
    return (
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        merged,
    )


def remove_repeats(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_words: int = 20,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the ``removed`` spans for each row.

    ``removed`` lists disjoint ``start, end`` spans in code points of the original text. A ``unit``
    (line or paragraph) is removed if it has at least ``min_words`` words and occurred earlier in
    any document. A duplicate passage of at least ``passage_words`` words is detected at any offset
    and removed in full. Passages over half that length may also be detected. Set ``passage_words``
    to None to deduplicate only lines or paragraphs.

    Occurrences are ordered by ascending numeric ``rank`` (nulls last), then ``doc_id`` (nulls
    last), then offset. Null text is returned as empty. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by hash.
    """
    rank_col = lit(None) if rank is None else rank
    rank_col = coalesce(rank_col.cast("double"), lit(float("inf"))).alias("rank")
    texts = docs.select(document_key(), sanitized_text(), rank_col)
    runs = _merge_adjacent_repeats(
        _find_repeated_units(
            _extract_units(texts, SEPARATORS[unit], min_words, passage_words)
        )
    )
    runs_by_doc = (
        _with_flanks(runs.filter("anchored"), texts, (passage_words or 0) // 2)
        .unionByName(runs.filter(~col("anchored")), allowMissingColumns=True)
        .groupBy("key")
        .agg(
            collect_list(struct("start", "end", "floor", "step", "flank")).alias("runs")
        )
    )

    def remove_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in slice_batches(batches):
            batch_texts, batch_runs = (
                batch["text"].to_pylist(),
                batch["runs"].to_pylist(),
            )
            words = scanner.scan(
                [
                    text if doc_runs else ""
                    for text, doc_runs in zip(batch_texts, batch_runs)
                ]
            )
            hashes = words.hashes().view(np.int64)
            spans = (
                [_extend_span(words, hashes, row, run) for run in doc_runs or []]
                for row, doc_runs in enumerate(batch_runs)
            )
            cleaned, removed = zip(*map(_remove_spans, batch_texts, spans))
            columns = {
                "text": pa.array(cleaned, pa.string()),
                "removed": pa.array(removed, _SPANS_TYPE),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id bigint, text string, removed array<struct<start: int, end: int>>"
    texts_with_runs = attach(texts, runs_by_doc, "key", "left").select(
        "key.doc_id", "text", "runs"
    )
    return texts_with_runs.mapInArrow(remove_runs, schema)
