"""Hamming distance self-join of 64-bit fingerprints, using search plans from :mod:`.pigeonhole`."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stubline.llm.batches import (
    bounded_ranges,
    unpack_list_array,
    lengths_to_offsets,
    spread,
    sum_vectors,
)
from stubline.llm.pigeonhole import (
    FINGERPRINT_BITS,
    allocate_thresholds,
    gather_bits,
    group_bits,
    build_bitmask,
    choose_partition_count,
    split_into_chunks,
    generate_probe_masks,
    estimate_search_costs,
    distance_distribution,
)
from stubline.operators.joins import attach

_MAX_ROWS_PER_BATCH = 1 << 20


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _count_bit_pairs(fingerprints: DataFrame) -> tuple[np.ndarray, int]:
    """Return the co-occurrence matrix of set bits and the total number of fingerprints."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for values in map(_fingerprints_as_uint64, batches):
            bits = (
                (values[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)) & 1
            ).astype(float)
            yield np.append(bits.T @ bits, len(values))

    totals = sum_vectors(
        fingerprints, FINGERPRINT_BITS * FINGERPRINT_BITS + 1, count_batches
    )
    return totals[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS), int(totals[-1])


def _build_selectivity_tables(
    fingerprints: DataFrame, partitions: Sequence[list[int]], max_distance: int
) -> list[list]:
    """Build each bit partition's lookup tables for estimating a query's candidate count."""
    chunks = [chunk for bits in partitions for chunk in split_into_chunks(bits)]
    offsets = lengths_to_offsets([1 << len(chunk) for chunk in chunks])

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for values in map(_fingerprints_as_uint64, batches):
            bins = [
                offset + gather_bits(values, chunk)
                for offset, chunk in zip(offsets, chunks)
            ]
            yield np.bincount(np.concatenate(bins), minlength=offsets[-1])

    histograms = iter(
        np.split(sum_vectors(fingerprints, offsets[-1], count_batches), offsets[1:-1])
    )
    return [
        [
            distance_distribution(next(histograms), max_distance)
            for _ in split_into_chunks(b)
        ]
        for b in partitions
    ]


def _entries(
    fingerprints: DataFrame, max_distance: int, num_partitions: int | None
) -> DataFrame:
    """Emit an index row per fingerprint and bit partition, plus a row for each bucket it probes."""
    cooccurrence, num_fingerprints = _count_bit_pairs(fingerprints)
    partitions = group_bits(
        cooccurrence,
        num_fingerprints,
        num_partitions or choose_partition_count(num_fingerprints, max_distance),
    )
    # The broadcast size depends only on the 64-bit width and the distance: 4 MB at distance 3.
    selectivity_tables = fingerprints.sparkSession.sparkContext.broadcast(
        _build_selectivity_tables(fingerprints, partitions, max_distance)
    )

    def build_batch(
        partition_id: int, values: np.ndarray, masks: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        buckets = (
            (values & build_bitmask(partitions[partition_id]))[:, None] ^ masks
        ).ravel()
        return pa.record_batch(
            {
                "partition": np.full(len(buckets), partition_id, np.int8),
                "bucket": buckets.view(np.int64),
                "fingerprint": np.repeat(values, len(masks)).view(np.int64),
                "probing": np.full(len(buckets), is_probe),
            }
        )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in map(_fingerprints_as_uint64, batches):
            costs = [
                estimate_search_costs(values, *pair, num_fingerprints)
                for pair in zip(partitions, selectivity_tables.value)
            ]
            for partition_id, thresholds in enumerate(allocate_thresholds(costs)):
                yield build_batch(partition_id, values, np.zeros(1, np.uint64), False)
                for queries, masks in generate_probe_masks(
                    partitions[partition_id], thresholds
                ):
                    for batch_range in bounded_ranges(
                        np.full(len(queries), len(masks)), _MAX_ROWS_PER_BATCH
                    ):
                        yield build_batch(
                            partition_id, values[queries[batch_range]], masks, True
                        )

    schema = "partition tinyint, bucket bigint, fingerprint bigint, probing boolean"
    return fingerprints.mapInArrow(generate_entries, schema)


def _split_buckets_into_cells(entries: DataFrame, cell_size: int) -> DataFrame:
    """Group ``probes`` and ``members`` by bucket, salting skewed buckets into a grid of cells."""
    bucket_keys = ["partition", "bucket"]
    is_probe = col("probing")
    skewed_buckets = (
        entries.groupBy(*bucket_keys)
        .agg(
            ceil(count_if(is_probe) / cell_size).alias("rows"),
            ceil(count_if(~is_probe) / cell_size).alias("columns"),
        )
        .filter(greatest("rows", "columns") > 1)
    )

    def salt_or_replicate(count_col: str, should_salt: Column) -> Column:
        num_salts = greatest(count_col, lit(1))
        salt = array(pmod(xxhash64("fingerprint"), num_salts))
        return explode(
            when(should_salt, salt).otherwise(sequence(lit(0), num_salts - 1))
        )

    return (
        attach(entries, skewed_buckets, bucket_keys, "left")
        .withColumn("row", salt_or_replicate("rows", is_probe))
        .withColumn("column", salt_or_replicate("columns", ~is_probe))
        .repartition(*bucket_keys, "row", "column")
        .groupBy(*bucket_keys, "row", "column")
        .agg(
            collect_list(when(is_probe, col("fingerprint"))).alias("probes"),
            collect_list(when(~is_probe, col("fingerprint"))).alias("members"),
        )
        .filter(array_max("probes") > array_min("members"))
        .select("probes", "members")
    )


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component of ``edges`` (2 x n) to a star rooted at its minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[parents]])[:, parents != np.arange(len(nodes))]


def _verify_candidates(cells: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Return star edges for each cell's ``probe > member`` pairs within ``max_distance`` bits."""
    probes, probe_offsets = unpack_list_array(cells["probes"])
    members, member_offsets = unpack_list_array(cells["members"])
    starts = np.repeat(member_offsets[:-1], np.diff(probe_offsets))
    counts = np.repeat(np.diff(member_offsets), np.diff(probe_offsets))
    star_edges = [np.empty((2, 0), np.int64)]
    for batch_range in bounded_ranges(counts, _MAX_ROWS_PER_BATCH):
        high = np.repeat(probes[batch_range], counts[batch_range])
        low = members[spread(starts[batch_range], counts[batch_range])]
        is_match = (np.bitwise_count((high ^ low).view(np.uint64)) <= max_distance) & (
            high > low
        )
        star_edges.append(to_star_edges(np.array([high[is_match], low[is_match]])))
    return to_star_edges(np.hstack(star_edges))


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    partitions: int | None = None,
    cell_size: int = 1024,
) -> DataFrame:
    """Return ``high, low`` edges that transitively connect fingerprints within ``max_distance``.

    ``fingerprints`` must have a distinct, non-null bigint ``fingerprint`` column, and is scanned
    four times. Each task reduces its verified pairs to one edge per fingerprint, so a large cluster
    of near-duplicates is never written out pairwise. Only counts per bit pair and per 16-bit value
    are collected to the driver.

    ``partitions`` (the number of bit partitions, chosen by cost by default) and ``cell_size`` (how
    many of a bucket's fingerprints are grouped into one row) affect only performance.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in batches:
            high, low = _verify_candidates(cells, max_distance)
            yield pa.record_batch({"high": high, "low": low})

    entries = _entries(fingerprints.select("fingerprint"), max_distance, partitions)
    return _split_buckets_into_cells(entries, cell_size).mapInArrow(
        verify, "high bigint, low bigint"
    )
