"""SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stubline.llm import pigeonhole
from stubline.llm.hamming import find_hamming_edges
from stubline.llm.queries import simhash_groups
from stubline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_words, sample_rows
from tests.support import make_df

pytestmark = pytest.mark.parallel


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in columns),
        2,
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def hamming_components(values, max_distance: int = 3) -> dict:
    pairs = combinations(set(values), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return components(values, edges)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = hamming_components([value for _, value in fingerprints])
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in rows_with_id if other in groups[value]), default=None
            ),
        )
        for doc_id, value in fingerprints
    ]


def make_near_duplicates() -> list[tuple]:
    rng, rows = random.Random(1), []
    for cluster_id in range(6):
        words = random_words(cluster_id, 400)
        for _ in range(12):
            words[rng.randrange(400)] = rng.choice(["Edit", "EDIT", "édit"])
            rows.append((rng.randrange(10**6), rng.choice(" \n\t").join(words)))
    return rows


def test_groups_match_reference_on_near_duplicates_and_edge_cases(spark):
    rows = make_near_duplicates() + EDGE_CASE_ROWS
    expected = [
        (doc_id, to_signed_int64(value), group)
        for doc_id, value, group in expected_groups(rows)
    ]
    assert (
        len({group for *_, group in expected})
        < len({value for _, value, _ in expected}) - 10
    )
    actual = find_near_duplicate_groups(make_corpus(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_groups_match_reference_on_sample_documents(spark, sample):
    expected = expected_groups(sample_rows(sample, "documents", "doc_id", "text"))
    actual = sorted(map(tuple, simhash_groups(spark, sample).collect()))
    assert actual == sorted(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )


def test_keeps_one_row_per_group(spark):
    docs = make_corpus(spark, rows := make_near_duplicates() + EDGE_CASE_ROWS[:-2])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    # The two texts with doc_id 906 are unrelated, so each represents its own group.
    expected_ids = [*{group for *_, group in expected_groups(rows)}, 906]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    "distance, partitions", [(3, 2), (3, 3), (3, 4), (0, None), (6, None)]
)
def test_edges_connect_dense_clusters_without_emitting_all_pairs(
    spark, distance, partitions
):
    rng, values = random.Random(2), set()
    for size, n_variable_bits in [(600, 10), *[(8, 64)] * 40]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_variable_bits
        )
        masks = (
            sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 5)))
            for _ in range(size)
        )
        values |= {to_signed_int64(centre ^ mask) for mask in masks}
    fingerprints = make_df(spark, "fingerprint long", [(value,) for value in values])
    edges = find_hamming_edges(
        fingerprints, distance, partitions=partitions, cell_size=32
    ).collect()
    assert components(values, edges) == hamming_components(values, distance)
    assert len(edges) < 8 * len(values)


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.random.default_rng(3).random((3, 5, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(list(costs))
    valid = [
        option for option in product(range(-1, 4), repeat=3) if sum(option) == 3 - 3 + 1
    ]
    for query in range(50):
        best = min(
            valid, key=lambda option: sum(costs[range(3), np.add(option, 1), query])
        )
        assert tuple(thresholds[:, query]) == best


def test_query_skips_skewed_bit_partition():
    values = np.random.default_rng(4).integers(0, 2**48, 5000).astype(np.uint64) << 16
    costs = []
    for bits in np.arange(64).reshape(4, 16).tolist():
        histogram = np.bincount(pigeonhole.gather_bits(values, bits), minlength=1 << 16)
        distributions = [pigeonhole.distance_distribution(histogram, 3)]
        costs.append(
            pigeonhole.estimate_search_costs(
                values[:1], bits, distributions, len(values)
            )
        )
    thresholds = pigeonhole.allocate_thresholds(costs)[:, 0]
    assert thresholds[0] == -1 and sorted(thresholds[1:]) == [0, 0, 1]


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(5).integers(0, 2, (2000, 4))[:, np.arange(64) % 4]
    partitions = pigeonhole.group_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_partition_count(size, 3)
        for size in (10**4, 3 * 10**7, 10**10)
    ] == [4, 3, 2]
