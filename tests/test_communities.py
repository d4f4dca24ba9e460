"""Tests that community detection considers every edge and uses no broadcasts."""

import random
from collections import Counter

import pytest

from stubline.operators.communities import find_communities
from stubline.operators.memberships import build_memberships
from tests import brute_force
from tests.support import make_df, rows

pytestmark = pytest.mark.parallel


def reference_communities(groups: list, weights: Counter) -> dict:
    degree, total_weight = Counter(), weights.total()
    for (src, _), weight in weights.items():
        degree[src] += weight

    def apply_best_moves(labels: dict) -> dict:
        volume = Counter()
        weight_to_community = Counter(dict.fromkeys(labels.items(), 0))
        for (src, dst), weight in weights.items():
            volume[labels[src]] += weight
            weight_to_community[src, labels[dst]] += weight

        def modularity_gain(member: int, candidate: int) -> float:
            other_volume = volume[candidate] - degree[member] * (
                candidate == labels[member]
            )
            return round(
                weight_to_community[member, candidate]
                - degree[member] / total_weight * other_volume,
                6,
            )

        return dict(
            sorted(weight_to_community, key=lambda move: (modularity_gain(*move), move))
        )

    groups_by_size = sorted(enumerate(groups), key=lambda group: len(group[1]))
    best_labels = {
        member: group for group, members in groups_by_size for member in members
    }
    while True:
        next_labels = apply_best_moves(best_labels)
        if (
            brute_force.modularity(weights, next_labels)
            <= brute_force.modularity(weights, best_labels) + 1e-9
        ):
            return best_labels
        best_labels = next_labels


@pytest.mark.parametrize(
    "large", [[], [range(70), range(50, 115)]], ids=["small", "mixed"]
)
def test_communities_match_reference_without_broadcast(spark, writes, large):
    rng = random.Random(11)
    starts = rng.choices(range(0, 300, 20), k=150)
    groups = [
        *large,
        *(rng.sample(range(start, start + 23), rng.randint(2, 12)) for start in starts),
    ]
    # Member 500 has over 4,096 edges, all from small groups.
    groups += [
        [500, *range(1000 + 63 * (n % 4), 1063 + 63 * (n % 4))] for n in range(70)
    ]
    pairs = [
        (member, group) for group, members in enumerate(groups) for member in members
    ]
    memberships = build_memberships(make_df(spark, "m long, g long", pairs), "m", "g")
    recorded_writes = writes(spark)
    actual = dict(rows(find_communities(memberships)))
    assert actual == reference_communities(groups, brute_force.link_weights(pairs))
    assert recorded_writes and not any(
        "Broadcast" in write.plan for write in recorded_writes
    )
