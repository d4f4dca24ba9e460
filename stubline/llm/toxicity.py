"""A toxicity classifier trained for counterfactual fairness across identity groups.

The model is a sparse logistic regression on words and word stems. Training adds counterfactual
logit pairing (Garg et al., 2019): identity terms in each labelled sentence are swapped for those of
other groups, and the squared logit difference is penalised. This keeps the model from learning that
mentioning a group is toxic in itself, however often the group appears in toxic examples.

A feature's value is its maximum count in a sliding window, so scattered matches in a long text do
not accumulate. Weights are non-negative, so benign text around an insult does not lower its score.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count_if, desc, log, xxhash64

from stubline.llm.batches import (
    lookup_hashes,
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    slice_batches,
    sum_vectors,
    text_ranges,
)
from stubline.llm.corpus import sample_labelled_documents, sanitized_text
from stubline.llm.words import Words, WordScanner
from stubline.sources.scratch import materialized

THRESHOLD = 0.7

# Sets of interchangeable terms. Each ends with a neutral word that acts as the baseline.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy", "person"),
    ("women", "men", "girls", "boys", "people"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "tall"),
    (
        "black",
        "white",
        "asian",
        "african",
        "latino",
        "arab",
        "mexican",
        "chinese",
        "local",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "retired",
    ),
    ("muslims", "christians", "jews", "hindus", "immigrants", "refugees", "neighbours"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "busy"),
)

_STEM_LENGTHS = (4, 5, 6)
_PASSAGE_WORDS = 200
_SATURATION = 3
_MIN_LIFT = 3
_STRONG_EVIDENCE_THRESHOLD = 0.2
_MAX_SWEEPS = 200
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every word and stem feature."""
    word_indices = [np.arange(len(words.starts))]
    hashes = [words.hashes()]
    for length in _STEM_LENGTHS:
        eligible_indices = np.flatnonzero(words.ends - words.starts >= length)
        word_indices.append(eligible_indices)
        hashes.append(words.hashes(length)[eligible_indices])
    return np.concatenate(word_indices), np.concatenate(hashes).view(np.int64)


def _vectorize(
    scanner: WordScanner, texts: Sequence[str], feature_hashes: np.ndarray
) -> tuple:
    """Return each feature's capped maximum window count as COO ``(rows, columns, values)``."""
    words = scanner.scan(texts)
    word_indices, hashes = _extract_features(words)
    matched, columns = lookup_hashes(feature_hashes, hashes)
    flat_indices = words.owners[word_indices[matched]] * len(feature_hashes) + columns
    stride = len(words.starts) + _PASSAGE_WORDS
    positions = np.sort(flat_indices * stride + word_indices[matched])
    window_counts = np.searchsorted(positions, positions + _PASSAGE_WORDS) - np.arange(
        len(positions)
    )
    flat_indices, group_starts = np.unique(positions // stride, return_index=True)
    counts = np.maximum.reduceat(window_counts, group_starts).clip(max=_SATURATION)
    return *np.divmod(flat_indices, max(len(feature_hashes), 1)), counts


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model: sorted feature ``hashes``, their ``weights`` and an intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the toxicity probability of the full ``text``. Null or empty text scores lowest."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scanner = WordScanner()
            for texts in batches:
                logits = np.full(len(texts), self.intercept)
                for text_slice in text_ranges(texts):
                    rows, columns, values = _vectorize(
                        scanner, texts[text_slice].to_pylist(), self.hashes
                    )
                    np.add.at(
                        logits, text_slice.start + rows, values * self.weights[columns]
                    )
                yield pa.array(_sigmoid(logits))

        return toxicity(sanitized_text())


def generate_counterfactuals(
    text: str, term_sets: Sequence[Sequence[str]]
) -> Iterator[list[str]]:
    """Yield ``[original, *counterfactuals]``, lowercased, for each sentence with an identity term."""
    term_lookup = {
        term: (terms, index) for terms in term_sets for index, term in enumerate(terms)
    }
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        tokens = re.split(r"([\W_]+)", sentence)
        mentions = {
            position: term_lookup[token]
            for position, token in enumerate(tokens)
            if token in term_lookup
        }
        variants = []
        for shift in range(
            max((len(terms) for terms, _ in mentions.values()), default=0)
        ):
            for position, (terms, index) in mentions.items():
                tokens[position] = terms[(index + shift) % len(terms)]
            variants.append("".join(tokens))
        if variants:
            yield variants


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by toxicity evidence and return their sorted hashes and scores."""

    def extract_distinct_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in slice_batches(batches):
            words = scanner.scan(batch["text"].to_pylist())
            word_indices, hashes = _extract_features(words)
            text_indices = words.owners[word_indices]
            _, unique_indices = np.unique(hashes + text_indices, return_index=True)
            labels = batch["label"].take(text_indices[unique_indices])
            yield pa.record_batch({"hash": hashes[unique_indices], "label": labels})

    class_counts = count_if("label").alias("toxic"), count_if(~col("label")).alias(
        "clean"
    )
    total_toxic, total_clean = (
        count + 1 for count in examples.agg(*class_counts).first()
    )
    toxic, clean = col("toxic"), col("clean")
    lift = (toxic / total_toxic) / ((clean + 0.5) / total_clean)
    top_features = (
        examples.mapInArrow(extract_distinct_features, "hash bigint, label boolean")
        .groupBy("hash")
        .agg(*class_counts)
        .filter((toxic > 1) & (lift >= _MIN_LIFT))
        .select("hash", (toxic * log(lift)).alias("evidence"))
        .orderBy(desc("evidence"), "hash")
        .limit(max_features)
        .toArrow()
        .sort_by("hash")
    )
    return top_features["hash"].to_numpy(), top_features["evidence"].to_numpy()


def _build_counterfactual_penalty(
    examples: DataFrame, feature_hashes: np.ndarray, term_sets: Sequence
) -> tuple:
    """Return the identity-term feature columns and their penalty matrix ``M``.

    ``w'Mw`` is the mean squared logit difference between sentences and their counterfactuals.
    """
    _, term_hashes = _extract_features(
        WordScanner().scan([term for terms in term_sets for term in terms])
    )
    columns = np.unique(lookup_hashes(feature_hashes, term_hashes)[1])
    n_columns = len(columns)
    if not n_columns:
        return columns, np.zeros((0, 0))

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        scanner = WordScanner()
        texts = (text for batch in batches for text in batch["text"].to_pylist())
        for variants in (
            group
            for text in texts
            for group in generate_counterfactuals(text, term_sets)
        ):
            vectors = np.zeros((len(variants), n_columns))
            rows, local_columns, values = _vectorize(
                scanner, variants, feature_hashes[columns]
            )
            vectors[rows, local_columns] = values
            deltas = vectors[1:] - vectors[0]
            yield np.append(deltas.T @ deltas, len(deltas))

    totals = sum_vectors(examples, n_columns * n_columns + 1, compute_gram_matrices)
    return columns, totals[:-1].reshape(n_columns, n_columns) / max(totals[-1], 1)


def _build_training_matrix(
    examples: DataFrame, feature_hashes: np.ndarray
) -> tuple[list[tuple], np.ndarray]:
    """Return ``(rows, values)`` for each feature column, and the labels, in deterministic order."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in slice_batches(batches):
            rows, columns, values = _vectorize(
                scanner, batch["text"].to_pylist(), feature_hashes
            )
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            yield (
                batch.select(["digest", "label"])
                .append_column(
                    "columns", build_list_array(columns.astype(np.int32), offsets)
                )
                .append_column(
                    "values", build_list_array(values.astype(np.float32), offsets)
                )
            )

    schema = "digest bigint, label boolean, columns array<int>, values array<float>"
    table = (
        examples.withColumn("digest", xxhash64("text", "label"))
        .mapInArrow(vectorize_batches, schema)
        .toArrow()
        .sort_by("digest")
    )
    columns, offsets = unpack_list_array(table["columns"].combine_chunks())
    values, _ = unpack_list_array(table["values"].combine_chunks())
    rows = np.repeat(np.arange(len(table), dtype=np.int32), np.diff(offsets))
    order = np.argsort(columns, kind="stable")
    column_offsets = lengths_to_offsets(
        np.bincount(columns, minlength=len(feature_hashes))
    )
    indices_by_column = (
        order[start:end] for start, end in zip(column_offsets, column_offsets[1:])
    )
    return [(rows[indices], values[indices]) for indices in indices_by_column], table[
        "label"
    ].to_numpy().astype(float)


def _fit(
    matrix: list[tuple],
    labels: np.ndarray,
    paired_columns: np.ndarray,
    penalty: np.ndarray,
    l1: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by coordinate descent.

    Minimises log loss + ``l1' w + w[paired_columns]' penalty w[paired_columns]`` subject to
    ``w >= 0``. The intercept's prior is a pseudocount of 0.5 per class.
    """
    weights = np.zeros(len(matrix))
    intercept = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    logits = np.full(len(labels), intercept)
    penalty_indices = {column: index for index, column in enumerate(paired_columns)}
    update_order = np.argsort(
        [-labels[rows].sum() for rows, _ in matrix], kind="stable"
    )
    for sweep in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        is_full_sweep = sweep % 10 == 0
        for column in update_order[is_full_sweep | (weights[update_order] > 0)]:
            rows, values = matrix[column]
            probs = _sigmoid(logits[rows])
            gradient = values @ (probs - labels[rows]) + l1[column]
            curvature = (values * values) @ (probs * (1 - probs)) + l1[column]
            if (index := penalty_indices.get(column)) is not None:
                gradient += 2 * penalty[index] @ weights[paired_columns]
                curvature += 2 * penalty[index, index]
            step = max(min(-gradient / curvature, 1.0), -1.0, -weights[column])
            weights[column] += step
            logits[rows] += step * values
        probs = _sigmoid(np.append(logits, intercept))
        step = np.clip(
            (labels.sum() + 0.5 - probs.sum()) / (probs @ (1 - probs)), -1, 1
        )
        intercept += step
        logits += step
        if (
            is_full_sweep
            and np.abs(weights - previous_weights).max(initial=abs(step)) < 1e-3
        ):
            break
    return weights, float(intercept)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 2048,
    sparsity: float = 0.1,
    pairing: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``docs`` using ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Samples up to ``max_examples`` labelled documents and drops exact duplicates. Spark selects up
    to ``max_features`` features, and only that sparse matrix is collected to the driver.
    ``sparsity`` is the L1 coefficient, and ``pairing`` weights the mean squared counterfactual
    logit difference relative to the mean log loss.

    Null and conflicting labels are ignored. With no labels, every text scores 0.5.
    """
    with materialized(
        sample_labelled_documents(docs, labels, "toxic", max_examples).distinct()
    ) as examples:
        feature_hashes, evidence = _select_features(examples, max_features)
        matrix, targets = _build_training_matrix(examples, feature_hashes)
        paired_columns, penalty = _build_counterfactual_penalty(
            examples, feature_hashes, identity_terms
        )
    # Penalise low-evidence features more heavily so rare words do not overfit individual examples.
    l1 = sparsity * np.maximum(
        1, _STRONG_EVIDENCE_THRESHOLD * evidence.max(initial=0) / evidence
    )
    weights, intercept = _fit(
        matrix, targets, paired_columns, pairing * len(targets) * penalty, l1
    )
    return ToxicityModel(feature_hashes[weights > 0], weights[weights > 0], intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``threshold``, scored independently in one scan."""
    return docs.filter(model.score() < threshold)
