"""Tests comparing the generic operators with brute-force results on multi-partition data."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, collect_list, desc, explode, lit, sort_array

from stubline.operators.communities import find_communities, move_members
from stubline.operators.components import components_by_shared_key
from stubline.operators.edits import one_edit_matches
from stubline.operators.intervals import count_overlaps, overlapping_pairs
from stubline.operators.keys import resolve_keys, resolve_keys_as_of, with_surrogate_ids
from stubline.operators.memberships import count_partners, build_memberships
from stubline.operators.pagerank import pagerank
from stubline.operators.ranking import with_row_number, with_rank
from stubline.operators.similarity import (
    order_items_by_frequency,
    candidate_pairs,
    similar_sets,
)
from tests import brute_force
from tests.support import make_df, rows

pytestmark = pytest.mark.parallel(
    settings={"spark.sql.adaptive.coalescePartitions.enabled": False}
)

SCORES = strategies.integers(-3, 3) | strategies.integers(-(2**63), 2**63 - 1)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    scores=strategies.lists(
        strategies.tuples(strategies.sampled_from(["a", None]), SCORES)
    ),
    descending=strategies.booleans(),
    dense=strategies.booleans(),
)
def test_rank_matches_brute_force(spark, scores, descending, dense):
    def compute_rank(group, score):
        ahead = [
            s
            for g, s in scores
            if g == group and (s > score if descending else s < score)
        ]
        return 1 + len(set(ahead) if dense else ahead)

    df = make_df(spark, "team string, score long", scores)
    ranked_df = with_rank(
        df, "score", "rank", within=["team"], descending=descending, dense=dense
    )
    assert Counter(rows(ranked_df)) == Counter(
        (g, s, compute_rank(g, s)) for g, s in scores
    )


def test_global_rank_with_many_ties(spark):
    scores = [int(1.07**n) for n in range(300)] * 2 + [5] * 300
    ranked_df = with_rank(make_df(spark, "score long", zip(scores)), "score", "rank")
    assert rows(ranked_df) == sorted(
        (s, 1 + sum(other > s for other in scores)) for s in scores
    )


def test_row_numbers_are_consecutive_and_ordered(spark):
    keys = random.Random(1).sample(range(-(2**50), 2**50), 500)
    result_df = with_row_number(
        make_df(spark, "key long", zip(keys)), [desc("key")], "position"
    )
    assert result_df.rdd.getNumPartitions() > 1
    assert [(row.position, row.key) for row in result_df.collect()] == list(
        enumerate(sorted(keys, reverse=True), 1)
    )


@pytest.mark.parametrize(("stored", "first"), [([], 1), ([2, 7], 8), ([-9], -8)])
def test_surrogate_ids_start_after_max_existing_id(spark, stored, first):
    requests_df = make_df(spark, "request long", zip([30, 10, 15, 20]))
    target_df = make_df(spark, "id long", zip(stored))
    result_df = with_surrogate_ids(
        requests_df, target_df, "id", "request", col("request") != 15
    )
    assert rows(result_df) == [
        (10, first),
        (15, None),
        (20, first + 1),
        (30, first + 2),
    ]


def test_lookups_distinguish_missing_and_ambiguous_keys_without_fanout(spark):
    lookup_df = make_df(
        spark, "id long, name string", [(1, "One"), (2, "two"), (3, "TWO "), (4, None)]
    )
    requests_df = make_df(spark, "name string", zip(["one ", "none", "Two", None]))
    assert rows(resolve_keys(requests_df, lookup_df, ["name"], "id", "matches")) == [
        (None, 0, None),
        ("Two", 2, None),
        ("none", 0, None),
        ("one ", 1, 1),
    ]


def test_as_of_lookups_match_only_earlier_rows(spark):
    same_name_rows = [(7, "a", 2), (3, "A", 4), (5, "a", 6)]
    lookup_df = make_df(spark, "id long, name string, since long", same_name_rows)
    df = make_df(spark, "at long, name string", [(at, "a") for at in (1, 3, 5, 7)])
    result_df = resolve_keys_as_of(
        df, lookup_df, ["name"], "id", "matches", at="at", since="since"
    )
    assert rows(result_df.drop("name")) == [
        (1, 0, None),
        (3, 1, 7),
        (5, 2, None),
        (7, 2, None),
    ]


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    chain = random.Random(2).sample(range(1000), 400)
    edges = [
        (node, key) for key in range(len(chain) - 1) for node in chain[key : key + 2]
    ]
    edges += [(node, 9000) for node in range(2000, 2200)] + [(3000, None), (3001, None)]
    df = make_df(spark, "node long, key long", edges * 2)
    actual = dict(rows(components_by_shared_key(df, "node", "key", "root")))
    expected = {
        **dict.fromkeys(chain, min(chain)),
        **dict.fromkeys(range(2000, 2200), 2000),
    }
    assert actual == {node: root for node, root in expected.items() if node != root}


def network(spark) -> tuple:
    """Return the memberships and reference edge weights of a test graph.

    It has two large overlapping groups, 90 small groups, a chain, an isolated pair and a singleton.
    """
    rng = random.Random(3)
    groups = [
        range(600),
        range(400, 1100),
        *(rng.sample(range(1150), 6) for _ in range(90)),
    ]
    groups += [*((n, n + 1) for n in range(2000, 2030)), (3000, 3001), (4000,)]
    pairs = [
        (member, group) for group, members in enumerate(groups) for member in members
    ]
    memberships = build_memberships(make_df(spark, "m long, g long", pairs), "m", "g")
    return memberships, brute_force.link_weights(pairs)


def test_partner_counts_are_exact(spark):
    memberships, weights = network(spark)
    assert dict(rows(count_partners(memberships))) == Counter(a for a, _ in weights)


@pytest.mark.parametrize(("pool", "sizes"), [(25, range(2, 9)), (200, [30, 30, 150])])
def test_partner_counts_are_exact_where_many_groups_overlap(spark, pool, sizes):
    rng = random.Random(pool)
    groups = [rng.sample(range(pool), rng.choice(sizes)) for _ in range(20)]
    pairs = [
        (member, group) for group, members in enumerate(groups) for member in members
    ]
    memberships = build_memberships(make_df(spark, "m long, g long", pairs), "m", "g")
    expected = Counter(a for a, _ in brute_force.link_weights(pairs))
    assert dict(rows(count_partners(memberships))) == expected


def test_count_partners_avoids_pair_explosion_for_many_large_groups(spark):
    # 200 groups of 1,000 in a ring, each sharing half its members with the next: 200 million pairs.
    ring_df = spark.range(200_000).selectExpr(
        "(id - 500 * (id DIV 1000)) % 100000", "id DIV 1000"
    )
    counts_df = count_partners(build_memberships(ring_df.toDF("m", "g"), "m", "g"))
    assert rows(counts_df.groupBy("num_partners").count()) == [(1499, 100_000)]


def test_count_partners_avoids_pair_explosion_for_very_large_group(spark):
    members_df = spark.range(200_000).select("id", explode(lit([1, 2])).alias("event"))
    counts_df = count_partners(build_memberships(members_df, "id", "event"))
    assert rows(counts_df.groupBy("num_partners").count()) == [(199_999, 200_000)]


def test_pagerank_matches_linear_system_solution(spark):
    memberships, weights = network(spark)
    expected = pytest.approx(brute_force.pagerank(weights), rel=1e-7)
    assert dict(rows(pagerank(memberships))) == expected


def test_communities_separate_cliques_joined_by_single_edge(spark):
    groups = [
        *combinations(range(5), 3),
        *combinations(range(10, 15), 3),
        (4, 10),
        (20, 21),
    ]
    pairs = [
        (member, group) for group, members in enumerate(groups) for member in members
    ]
    df = find_communities(
        build_memberships(make_df(spark, "m long, g long", pairs), "m", "g")
    )
    members = df.groupBy("community").agg(
        sort_array(collect_list("member")).alias("all")
    )
    assert rows(members, "all") == [
        ([0, 1, 2, 3, 4],),
        ([10, 11, 12, 13, 14],),
        ([20, 21],),
    ]


def actual_and_expected_moves(
    spark, groups: list, community: dict
) -> tuple[dict, dict]:
    """Return the community assignments from one `move_members` pass and from brute force."""
    pairs = [
        (member, group) for group, members in enumerate(groups) for member in members
    ]
    weights = brute_force.link_weights(pairs)
    degree = Counter()
    volume = Counter()
    weight_to = Counter()
    for (a, b), weight in weights.items():
        degree[a] += weight
        volume[community[a]] += weight
        weight_to[a, community[b]] += weight
        weight_to.setdefault((a, community[a]), 0)

    def modularity_gain(member: int, target: int) -> float:
        other_volume = volume[target] - degree[member] * (target == community[member])
        return round(
            weight_to[member, target] - degree[member] / weights.total() * other_volume,
            6,
        )

    assignments = [
        (member, weight, community[member]) for member, weight in degree.items()
    ]
    moved_df = move_members(
        make_df(spark, "member long, weight long, community long", assignments),
        build_memberships(make_df(spark, "m long, g long", pairs), "m", "g"),
        float(weights.total()),
    )
    expected = dict(sorted(weight_to, key=lambda move: (modularity_gain(*move), move)))
    return dict(rows(moved_df, "member", "community")), expected


def test_best_move_can_target_community_ranked_fourth_in_every_group(spark):
    # Each of member 0's groups holds three communities of three, and two members of community 99.
    groups = [[0, *range(100 * n, 100 * n + 11)] for n in (1, 2, 3)]
    community = {
        m: 99 if m % 100 > 8 else m - m % 100 % 3 for group in groups for m in group
    }
    actual, expected = actual_and_expected_moves(spark, groups, community)
    assert actual == expected and actual[0] == 99


def test_pruned_moves_match_brute_force(spark):
    rng = random.Random(7)
    groups = [
        rng.sample(range(start, start + 60), 30)
        for start in rng.choices(range(500), k=70)
    ]
    community = {member: (member + rng.randrange(25)) // 20 for member in range(560)}
    actual, expected = actual_and_expected_moves(spark, groups, community)
    assert actual == expected and sum(actual[m] != community[m] for m in actual) > 100


def random_spans(count: int) -> list[tuple]:
    rng = random.Random(4)
    starts = [rng.randrange(-150, 150) for _ in range(count)]
    return [
        (
            rng.choice([1, 1, 2, n]),
            n,
            start,
            start + rng.choice([0, 0, 1, 2, 7, 8, 300]),
        )
        for n, start in enumerate(starts)
    ]


def test_overlapping_pairs_are_returned_exactly_once(spark):
    spans = random_spans(400)
    df = make_df(spark, "group long, id long, start long, end long", spans)
    actual = rows(overlapping_pairs(df, ["group"], "id"), "earlier.id", "later.id")
    assert sorted(tuple(sorted(pair)) for pair in actual) == [
        (a[1], b[1])
        for a, b in combinations(spans, 2)
        if a[0] == b[0] and min(a[3], b[3]) > max(a[2], b[2])
    ]


def test_overlaps_are_counted_exactly(spark):
    spans = random_spans(400)
    expected = []
    for group, span_id, start, end in spans:
        others = [
            i
            for g, i, s, e in spans
            if g == group and i != span_id and s <= end and start <= e
        ]
        expected += [(group, span_id, len(others), min(others))] if others else []
    df = make_df(spark, "group long, id long, start int, end int", spans)
    assert rows(count_overlaps(df)) == sorted(expected)


def test_interval_operators_avoid_pair_explosion_for_large_group(spark):
    count = 100_000
    adjacent_df = spark.range(count).selectExpr(
        "1L AS group", "id", "id AS start", "id + 1 AS end"
    )
    assert overlapping_pairs(adjacent_df, ["group"], "id").count() == 0
    nested_df = adjacent_df.withColumn("end", lit(count))
    assert rows(count_overlaps(nested_df).select("others").distinct()) == [(count - 1,)]


def test_one_edit_matches_agree_with_edit_distance(spark):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product("ab🎪", repeat=size)
    ]
    words += [prefix + word for prefix in ("x" * 61, "y" * 300) for word in words[:30]]
    random.Random(5).shuffle(words)
    probes = list(enumerate(words[:70]))
    lookup = list(enumerate(words[70:] + words[70:90]))
    expected = []
    for probe_id, text in probes:
        candidates = [
            (i, other) for i, other in lookup if abs(len(text) - len(other)) <= 1
        ]
        matches = [
            i for i, other in candidates if brute_force.edit_distance(text, other) == 1
        ]
        expected += [(probe_id, len(matches), min(matches))] if matches else []
    input_dfs = (
        make_df(spark, "id long, text string", data) for data in (probes, lookup)
    )
    assert rows(one_edit_matches(*input_dfs)) == expected


def test_very_long_strings_are_matched_without_truncation(spark):
    text = "".join(random.Random(8).choices("abcé", k=200_000))
    probes = [(1, text[:-1]), (2, text[:70_000] + "x" + text[70_000:]), (3, text[2:])]
    input_dfs = (
        make_df(spark, "id long, text string", data) for data in (probes, [(9, text)])
    )
    assert rows(one_edit_matches(*input_dfs)) == [(1, 1, 9), (2, 1, 9)]


def test_frequent_items_generate_few_candidate_pairs(spark):
    rng = random.Random(9)
    sets = [
        [*rng.sample(range(120), 6), *range(-4 * n - 4, -4 * n)] for n in range(4000)
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    items = order_items_by_frequency(make_df(spark, "set long, item long", members), 5)
    assert candidate_pairs(items, Fraction(3, 10)).count() < len(members)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
@pytest.mark.parametrize("min_size", [1, 3])
def test_similar_sets_match_brute_force_jaccard(spark, threshold, min_size):
    rng = random.Random(6)
    sets = [{0, *rng.sample(range(40), rng.randrange(1, 20))} for _ in range(120)]
    sets += [{100 + n, *members} for n, members in enumerate(sets[:10])] + sets[:5]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) / len(a | b) >= threshold
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    df = make_df(spark, "set long, item long", members)
    assert rows(similar_sets(df, threshold, min_size)) == expected
