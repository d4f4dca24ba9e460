"""Source mixing meets its targets, and the splitting tree assigns blocks like a full random shuffle."""

import random
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stubline.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from stubline.llm.queries import source_mix
from stubline.llm.splitting_tree import distribute_quotas, sample_hypergeometric
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_words,
    make_corpus,
    sample_rows,
    random_text,
)
from tests.support import make_df, rows

pytestmark = pytest.mark.parallel

SMALL_SHARDS = {"block_words": 40, "shard_blocks": 25}


def reference_targets(docs: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(ascii_words(text))
    ordered = sorted(sizes, key=lambda source: (source is None, source))
    uncapped, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(ordered)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not capped:
            return {
                s: (size, targets.get(s, scale * uncapped.get(s, 0)))
                for s, size in sizes.items()
            }
        targets |= capped
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }


def assert_meets_targets(plan: list, copy_counts: list[int], docs: list[tuple]) -> None:
    expected = Counter(
        (doc_id, source, len(ascii_words(text))) for doc_id, text, source in docs
    )
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == expected
    by_source = defaultdict(list)
    for row, count in zip(plan, copy_counts):
        by_source[row.source].append((row, count))
    for source, (size, target) in reference_targets(docs).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row, _ in source_rows
        )
        sampled_words = sum(row.size * count for row, count in source_rows)
        assert (
            abs(sampled_words - target)
            <= max(row.size for row, _ in source_rows) / 2 + 1e-6
        )
        counts = [count for _, count in source_rows]
        assert max(counts) <= min(3, min(counts) + 1)


def imbalanced_sources() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 30 + ["b"] * 6 + [None] * 5 + ["Z", "é", "\U0001f600", "￮", ""]
    docs = [
        (i, random_text(i, rng.randrange(40)), rng.choice(sources)) for i in range(600)
    ]
    return [
        *docs,
        *((*row, "b") for row in EDGE_CASE_ROWS[:-2]),
        (700, None, "wordless"),
    ]


def test_targets_are_capped_redistributed_and_met(spark):
    docs = make_corpus(spark, input_rows := imbalanced_sources())
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), **SMALL_SHARDS
    ).collect()
    assert_meets_targets(plan, [len(row.shards) for row in plan], input_rows)
    assert {len(row.shards) for row in plan} == {0, 1, 3}
    shard_sizes = Counter()
    for row in plan:
        shard_sizes.update(
            {shard: row.size * count for shard, count in Counter(row.shards).items()}
        )
    assert len(shard_sizes) > 8 and max(shard_sizes.values()) < 1.4 * min(
        shard_sizes.values()
    )


def test_meets_targets_with_more_sources_than_pools(spark):
    input_rows = [
        (i, random_text(i, 5 + i % 9), f"site {i % 700}") for i in range(2100)
    ]
    docs = make_corpus(spark, input_rows)
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), **SMALL_SHARDS
    ).collect()
    assert_meets_targets(plan, [len(row.shards) for row in plan], input_rows)


def test_meets_targets_on_sample_documents(spark, sample):
    plan = source_mix(spark, sample).collect()
    docs = sample_rows(sample, "documents", "doc_id", "text", "source")
    assert_meets_targets(plan, [row.taken / row.size for row in plan], docs)


def test_mixed_rows_match_plan_regardless_of_partitioning(spark):
    docs = make_corpus(spark, imbalanced_sources())
    weights = make_df(
        spark, "source string, weight double", [("hot", 1.0), (None, 2.0), ("b", None)]
    )
    plan = plan_mix(docs, weights, **SMALL_SHARDS).collect()
    mixed = mix_sources(
        docs.repartition(5), weights, shard_column="part", **SMALL_SHARDS
    )
    assert mixed.columns == [*docs.columns, "part"]
    actual = mixed.collect()
    assert Counter((row.doc_id, row.part) for row in actual) == Counter(
        (row.doc_id, shard) for row in plan for shard in row.shards
    )
    assert {row.source for row in actual} == {"hot", None}
    shard_ids = [row.part for row in actual]
    assert np.count_nonzero(np.diff(shard_ids)) == len(set(shard_ids)) - 1


def test_samples_follow_hypergeometric_distribution(spark):
    draw = sample_hypergeometric(*(lit(n).cast("long") for n in (7, 20, 16)), col("id"))
    counts = dict(spark.range(20_000).groupBy(draw.alias("drawn")).count().collect())
    expected_pmf = {
        k: comb(7, k) * comb(13, 16 - k) / comb(20, 16) for k in range(3, 8)
    }
    assert {k: count / 20_000 for k, count in counts.items()} == pytest.approx(
        expected_pmf, abs=0.012
    )


def test_assigns_each_block_once_across_balanced_shards(spark):
    quotas = {1: 4000, 2: 7990, 3: 1, 4: 0}
    assignments = rows(
        distribute_quotas(
            make_df(spark, "pool long, quota long", quotas.items()), 40, 7
        )
    )
    assert sorted(row[1:] for row in assignments) == [
        (s, d) for s in quotas for d in range(quotas[s])
    ]
    sizes = Counter(shard for shard, *_ in assignments)
    assert sorted(sizes) == list(range(300)) and set(sizes.values()) == {39, 40}
    first_pool_counts = np.bincount(
        [shard for shard, pool, _ in assignments if pool == 1]
    )
    assert first_pool_counts.var() == pytest.approx(40 * 1 / 3 * 2 / 3, rel=0.25)


@pytest.mark.parametrize("made", [[], [(1, None, None), (2, " ", "a")]])
def test_tables_without_words(spark, made):
    docs = make_corpus(spark, made)
    assert mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect() == []
