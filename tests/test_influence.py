"""Tests that partner counts and PageRank stay exact while limiting shuffles and writes."""

import random
from collections import Counter

import pytest

from stubline.operators.memberships import count_partners, build_memberships
from stubline.operators.pagerank import pagerank
from tests import brute_force
from tests.support import make_df, rows

pytestmark = pytest.mark.parallel


def random_network(spark, num_members: int, group_sizes: list[int]) -> tuple:
    rng = random.Random(12)
    groups = [rng.sample(range(num_members), size) for size in group_sizes]
    pairs = [
        (member, group) for group, members in enumerate(groups) for member in members
    ]
    memberships = build_memberships(make_df(spark, "m long, g long", pairs), "m", "g")
    return memberships, brute_force.link_weights(pairs)


def test_count_partners_avoids_scratch_tables_for_small_groups(spark, writes):
    memberships, weights = random_network(spark, 300, [2, 5, 20] * 50)
    recorded_writes = writes(spark)
    assert dict(rows(count_partners(memberships))) == Counter(src for src, _ in weights)
    assert recorded_writes == []


def test_count_partners_deduplicates_across_large_and_small_groups(spark):
    memberships, weights = random_network(spark, 400, [2, 9, 64, 65, 110] * 6)
    assert dict(rows(count_partners(memberships))) == Counter(src for src, _ in weights)


def test_pagerank_shuffles_once_per_aggregation_without_skew(spark, writes):
    memberships, weights = random_network(spark, 300, [2, 5, 20] * 50)
    recorded_writes = writes(spark)
    expected = pytest.approx(brute_force.pagerank(weights), rel=1e-7)
    assert dict(rows(pagerank(memberships))) == expected
    plan = recorded_writes[-1].plan
    assert "Broadcast" not in plan
    # Each join has two exchanges: one for the edges (reused across iterations) and one for the sums.
    assert plan.count("Exchange") == 2 * plan.count("SortMergeJoin") + 1
