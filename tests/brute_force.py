"""Brute-force reference implementations of the distributed operators."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np


def link_weights(memberships) -> Counter:
    """Count the shared groups for each ordered pair of distinct members."""
    groups = defaultdict(set)
    for member, group in memberships:
        groups[group].add(member)
    return Counter(
        pair for members in groups.values() for pair in permutations(members, 2)
    )


def components(weights: Counter) -> dict:
    """Map each node with an edge to the smallest node in its connected component."""
    labels = {a: a for a, _ in weights}
    changed = True
    while changed:
        changed = False
        for a, b in weights:
            if labels[b] < labels[a]:
                labels[a], changed = labels[b], True
    return labels


def pagerank(weights: Counter) -> dict:
    """Compute weighted PageRank by solving its linear system."""
    node_index = {node: i for i, node in enumerate({a for a, _ in weights})}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (a, b), weight in weights.items():
        adjacency[node_index[a], node_index[b]] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(node_index, np.linalg.solve(coefficients, np.full(len(node_index), 0.15)))
    )


def modularity(weights: Counter, community: dict) -> float:
    total_weight = weights.total()
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    volumes = Counter()
    for (a, _), weight in weights.items():
        volumes[community[a]] += weight
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]
