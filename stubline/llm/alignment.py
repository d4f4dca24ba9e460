"""Batched Smith-Waterman local alignment of word sequence pairs."""

import numpy as np

from stubline.llm.batches import bounded_ranges

MATCH, MISMATCH, GAP = 2, -1, -1

# Cells pack the score (high bits) and alignment start column (low bits), so one max tracks both.
_START_BITS = 32
_MAX_CELLS_PER_BATCH = 1 << 17


def _pad_sequences(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray, pad_value: int
) -> np.ndarray:
    positions = offsets[indices, None] + np.arange(
        (offsets[indices + 1] - offsets[indices]).max()
    )
    return np.where(
        positions < offsets[indices + 1, None],
        values.take(positions, mode="clip"),
        pad_value,
    )


def _align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    n_pairs, width = passages.shape
    initial_row = np.arange(width + 1)
    gap_costs = initial_row * (-GAP << _START_BITS)
    row = np.tile(initial_row, (n_pairs, 1))
    best = row.copy()
    for word in items.T:
        match_scores = np.where(
            passages == word[:, None], MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        row[:, 1:] = np.maximum(
            row[:, :-1] + match_scores, row[:, 1:] + (GAP << _START_BITS)
        )
        # Skipping passage words depends on the left cell, so use a running max offset by gap cost.
        row = (
            np.maximum.accumulate(np.maximum(row, initial_row) + gap_costs, axis=1)
            - gap_costs
        )
        np.maximum(best, row, out=best)
    ends = (best >> _START_BITS).argmax(axis=1)
    return np.array(
        [*np.divmod(best[np.arange(n_pairs), ends], 1 << _START_BITS), ends]
    )


def find_best_alignments(items: tuple, passages: tuple) -> np.ndarray:
    """Return the score of each pair's best local alignment, and its start and end in the passage.

    Both arguments are ``(values, offsets)`` tuples encoding non-empty lists of word hashes. Pairs
    are bucketed by length and aligned in batches, keeping one scoring matrix row at a time.
    """
    item_lengths = np.diff(items[1])
    passage_lengths = np.diff(passages[1])
    buckets = np.ceil(np.log2(item_lengths)) * 64 + np.ceil(np.log2(passage_lengths))
    results = np.zeros((3, len(buckets)), np.int64)
    for bucket in np.unique(buckets):
        bucket_indices = np.flatnonzero(buckets == bucket)
        for batch in bounded_ranges(
            (item_lengths + passage_lengths)[bucket_indices], _MAX_CELLS_PER_BATCH
        ):
            indices = bucket_indices[batch]
            results[:, indices] = _align(
                _pad_sequences(*items, indices, -1),
                _pad_sequences(*passages, indices, -2),
            )
    return results
