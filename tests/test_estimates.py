"""Tests comparing approximate aggregates and graph metrics with exact values on sample data."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from stubline.plans.audience import (
    approx_buyer_age_quantiles,
    approx_performer_audience,
)
from stubline.plans.network import performer_communities, performer_influence
from tests import brute_force
from tests.support import connect_duckdb, reshuffled, rows

pytestmark = [
    pytest.mark.parallel,
    pytest.mark.parametrize("data", ["sample", "messy"]),
]

SALES_JOIN_SQL = """
    live_event JOIN event_seller USING (event_id) JOIN ticket USING (event_seller_id)
    JOIN ticket_order USING (order_id)
"""


def performer_link_weights(source: str) -> Counter:
    bookings_sql = """
        SELECT performer_id, event_id
        FROM performance JOIN performer USING (performer_id) JOIN live_event USING (event_id)
    """
    return brute_force.link_weights(connect_duckdb(source).sql(bookings_sql).fetchall())


def performer_ids(source: str) -> list[int]:
    return sorted(
        row[0] for row in connect_duckdb(source).sql("FROM performer").fetchall()
    )


def test_audience_estimates_are_within_five_percent(spark, folders, data):
    source = folders[data]
    exact_sql = f"""
        SELECT performer_id, count(DISTINCT event_id), count(DISTINCT cust_id)
        FROM {SALES_JOIN_SQL} JOIN performance USING (event_id) JOIN performer USING (performer_id)
        WHERE cust_id IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    assert rows(approx_performer_audience(spark, source)) == [
        (performer, event_count, pytest.approx(audience_size, rel=0.05))
        for performer, event_count, audience_size in connect_duckdb(source)
        .sql(exact_sql)
        .fetchall()
    ]


def test_age_quantiles_are_observed_values_within_rank_tolerance(spark, folders, data):
    source = folders[data]
    exact_sql = f"""
        SELECT event_id, list_sort(list(begin_date - cust_dob))
        FROM {SALES_JOIN_SQL} JOIN patron USING (cust_id)
        WHERE begin_date - cust_dob IS NOT NULL GROUP BY ALL
    """
    ages_by_event = dict(connect_duckdb(source).sql(exact_sql).fetchall())
    actual = rows(approx_buyer_age_quantiles(spark, source))
    assert [row[:2] for row in actual] == sorted(
        (event, len(ages)) for event, ages in ages_by_event.items()
    )
    for event, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, age in zip((0.1, 0.5, 0.9), estimates):
            min_rank = bisect_left(ages_by_event[event], age) + 1
            max_rank = bisect_right(ages_by_event[event], age)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_influence_matches_pagerank_of_co_performer_graph(spark, folders, data):
    source = folders[data]
    weights = performer_link_weights(source)
    scores = brute_force.pagerank(weights)
    partner_counts = Counter(src for src, _ in weights)
    assert rows(performer_influence(spark, source)) == [
        (
            performer,
            partner_counts[performer],
            pytest.approx(scores.get(performer, 0.15), rel=1e-7),
        )
        for performer in performer_ids(source)
    ]


def test_communities_stay_within_connected_components_and_are_deterministic(
    spark, folders, data
):
    source = folders[data]
    weights = performer_link_weights(source)
    components = brute_force.components(weights)
    actual = rows(performer_communities(spark, source))
    labels = {performer: community for performer, community, _ in actual}
    sizes = Counter(labels.values())
    assert list(labels) == performer_ids(source)
    for performer, community, size in actual:
        assert (
            community <= performer
            and labels[community] == community
            and size == sizes[community]
        )
        assert components.get(performer, performer) == components.get(
            community, community
        )
    assert brute_force.modularity(weights, labels) >= (
        0.7 if data == "sample" else -1e-9
    )
    assert rows(performer_communities(spark, reshuffled(spark, source))) == actual
