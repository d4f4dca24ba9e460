"""Plan a Hamming distance search using the generalised pigeonhole principle.

Split the 64 bits into ``m`` partitions and give partition ``i`` a threshold ``t_i >= -1``. If the
thresholds sum to ``max_distance - m + 1``, any fingerprint within ``max_distance`` bits of a query
is within ``t_i`` bits of it in some partition. Every such allocation finds all neighbours, so each
query can use its cheapest one and skip (-1) partitions where it would have too many candidates.

See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64

# Histograms are built over chunks of a partition that are at most this many bits wide.
CHUNK_BITS = 16

# A probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 30


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints."""

    def estimate_cost(num_partitions: int) -> float:
        budgets = np.array_split(range(max_distance + 1), num_partitions)
        num_probes = sum(
            _hamming_ball_size(FINGERPRINT_BITS // num_partitions, len(budget) - 1)
            for budget in budgets
        )
        return num_probes * (
            PROBE_COST + num_fingerprints / 2 ** (FINGERPRINT_BITS / num_partitions)
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, num_partitions: int
) -> list[list[int]]:
    """Split the bits into equal-width partitions, keeping correlated bits together.

    ``cooccurrence[a, b]`` is the number of fingerprints with both bits set. Grouping correlated bits
    makes one partition unselective for some queries while the others stay selective, and
    per-partition thresholds exploit that difference.
    """
    means = np.diag(cooccurrence) / max(num_fingerprints, 1)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    covariance = cooccurrence / max(num_fingerprints, 1) - np.outer(means, means)
    abs_corr = np.abs(covariance / np.outer(stddevs, stddevs))
    np.fill_diagonal(abs_corr, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), num_partitions)):
        bits = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        partitions.append(bits)
    return partitions


def split_into_chunks(bits: Sequence[int]) -> list[list[int]]:
    """Split a partition's bits into chunks of at most ``CHUNK_BITS``."""
    return [
        chunk.tolist() for chunk in np.array_split(bits, -(-len(bits) // CHUNK_BITS))
    ]


def build_bitmask(bits: Sequence[int]) -> np.uint64:
    """Return a mask with only the given bits set."""
    return np.uint64(sum(1 << bit for bit in bits))


def gather_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into a small integer."""
    packed = sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )
    return packed.astype(np.int64)


def distance_distribution(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the Hamming distance distribution for every value of a chunk.

    Entry ``[d, value]`` is the fraction of ``histogram`` exactly ``d`` bits from ``value``.
    """
    distribution = np.zeros((max_distance + 1, len(histogram)), np.float32)
    distribution[0] = histogram / max(histogram.sum(), 1)
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        distribution[1:] += distribution[:-1][:, values ^ (1 << bit)]
    return distribution


def estimate_search_costs(
    queries: np.ndarray,
    bits: Sequence[int],
    distributions: Sequence[np.ndarray],
    num_fingerprints: int,
) -> np.ndarray:
    """Estimate the cost of searching the partition ``bits`` for each threshold and query.

    Entry ``[t + 1, query]`` is the probe cost plus the expected candidate count at threshold ``t``.
    ``distributions`` holds the :func:`distance_distribution` of each of the partition's chunks,
    which are assumed to be independent.
    """
    num_radii = len(distributions[0])
    probs = np.zeros((num_radii, len(queries)))
    probs[0] = 1
    for chunk, distribution in zip(split_into_chunks(bits), distributions):
        chunk_probs = distribution[:, gather_bits(queries, chunk)]
        probs = np.array(
            [
                (probs[: d + 1] * chunk_probs[d::-1]).sum(axis=0)
                for d in range(num_radii)
            ]
        )
    num_probes = np.array(
        [[float(_hamming_ball_size(len(bits), radius))] for radius in range(num_radii)]
    )
    return np.vstack(
        (
            np.zeros(len(queries)),
            PROBE_COST * num_probes + num_fingerprints * probs.cumsum(axis=0),
        )
    )


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the ``[partition, query]`` thresholds minimizing total :func:`estimate_search_costs`.

    Uses dynamic programming over the partitions to allocate a budget of ``max_distance + 1`` units,
    where a threshold ``t`` consumes ``t + 1``.
    """
    num_budgets, num_queries = costs[0].shape
    min_costs = np.full((num_budgets, num_queries), np.inf)
    min_costs[0] = 0
    backpointers = []
    for cost in costs:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_budgets)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_queries, num_budgets - 1)
    thresholds = np.empty((len(costs), num_queries), np.int64)
    for partition in reversed(range(len(costs))):
        allocated = backpointers[partition][remaining, np.arange(num_queries)]
        thresholds[partition] = allocated - 1
        remaining -= allocated
    return thresholds


def generate_probe_masks(
    bits: Sequence[int], thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per radius ``r``, the query indices with threshold >= ``r`` and all ``r``-bit masks."""
    for radius in range(thresholds.max(initial=-1) + 1):
        masks = np.array(
            [build_bitmask(subset) for subset in combinations(bits, radius)], np.uint64
        )
        yield np.flatnonzero(thresholds >= radius), masks
