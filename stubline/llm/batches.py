"""NumPy helpers for the Arrow batches that a task works through."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text handled in one step. It bounds a task's working arrays; a longer text is a step of its own.
SLICE_BYTES = 1 << 20

_PREFILTER_SLOTS = 1 << 18


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive items into ranges of at most ``limit`` in size, or else of one item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        fitting = np.searchsorted(
            ends, ends[start] - sizes[start] + limit, side="right"
        )
        stop = max(start + 1, int(fitting))
        yield slice(start, stop)
        start = stop


def text_ranges(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """:func:`bounded_ranges` of non-null ``texts`` by their bytes."""
    return bounded_ranges(pc.binary_length(texts).to_numpy() + 1, limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in non-empty batches of bounded ``text``."""
    for batch in batches:
        for rows in text_ranges(batch["text"], limit):
            yield batch[rows]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these ``lengths`` start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the stretches where ``mask`` is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ``texts`` as one array of code points with a line break after each, and their offsets."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list column without nulls, and each list's offset among them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """The reverse of :func:`list_parts`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lookup_hashes(
    known: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are among the sorted 64-bit hashes ``known``, and where they are there."""
    sieve = np.zeros(_PREFILTER_SLOTS, bool)
    sieve[known & (_PREFILTER_SLOTS - 1)] = True
    likely = np.flatnonzero(sieve[values & (_PREFILTER_SLOTS - 1)])
    places = np.searchsorted(known, values[likely]).clip(max=len(known) - 1)
    found = known[places] == values[likely]
    return likely[found], places[found]


def sum_vectors(
    rows: DataFrame, length: int, vectors_of: Callable[[Iterator], Iterator]
) -> np.ndarray:
    """The sum of the vectors of one ``length`` that ``vectors_of`` makes of each task's batches."""

    def task_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(vectors_of(batches), np.zeros(length))
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": slots, "total": totals[slots]})

    found = (
        rows.mapInArrow(task_totals, "slot bigint, total double")
        .groupBy("slot")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = np.zeros(length)
    totals[found["slot"].to_numpy()] = found["total"].to_numpy()
    return totals
