"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from stubline.llm.batches import lengths_to_offsets, slice_batches, spread
from stubline.llm.corpus import (
    KEY_TYPE,
    distinct_documents,
    document_key,
    sanitized_text,
)
from stubline.llm.hamming import find_hamming_edges
from stubline.operators.components import connected_components
from stubline.operators.joins import attach
from stubline.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def _hash_shingles(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    words = [text.lower().split() for text in texts]
    word_counts = np.array([len(doc_words) for doc_words in words])
    joined = b"".join(b" ".join(doc_words) + b" " for doc_words in words if doc_words)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    starts = np.concatenate(([0], ends + 1))

    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    first_indices = spread(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    spans = zip(
        starts[first_indices].tolist(),
        ends[first_indices + np.repeat(widths - 1, shingle_counts)].tolist(),
    )
    hashes = [xxh64_intdigest(joined[start:end], HASH_SEED) for start, end in spans]
    return np.array(hashes, np.uint64), shingle_counts


def compute_fingerprints(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Compute each UTF-8 text's SimHash: the bits set in over half of its XXH64 shingle hashes."""
    hashes, shingle_counts = _hash_shingles(texts, shingle_words)
    non_empty = shingle_counts > 0
    offsets = lengths_to_offsets(shingle_counts)[:-1][non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[non_empty] |= (2 * bit_counts > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's cluster ``leader`` key."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fingerprints = compute_fingerprints(
                batch["text"].to_pylist(), shingle_words
            )
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    texts = docs.select(document_key(), sanitized_text().cast("binary").alias("text"))
    doc_fingerprints = materialize(
        texts.mapInArrow(fingerprint_batches, f"key {KEY_TYPE}, fingerprint bigint")
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_hamming_edges(distinct, max_distance), "fingerprint", "root"
    )
    clustered = distinct.join(components, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = clustered.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    return doc_fingerprints, attach(clustered, representatives, "root").select(
        "fingerprint", "first", "leader"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, a bigint ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Words are split on ASCII whitespace, with A-Z lower-cased. Fingerprints within Hamming distance
    ``max_distance`` are connected, and ``component_id`` is the smallest id in the connected
    component. Fingerprints are deduplicated before the search, so exact copies add no search cost.

    A text with fewer than ``shingle_words`` words forms one shingle. Null or blank text has
    fingerprint 0 and is matched like any other. Duplicate rows are preserved in the output. Rows
    with a null id are included, and ``component_id`` is null only if all ids in the group are null.
    """
    doc_fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    return attach(doc_fingerprints, groups, "fingerprint", "left").select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`."""
    _, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    representatives = groups.filter(col("first.key") == col("leader")).select(
        "first.key"
    )
    return (
        distinct_documents(docs, document_key())
        .join(representatives, "key", "semi")
        .select("row.*")
    )
