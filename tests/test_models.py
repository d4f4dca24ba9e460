"""Tests for model accuracy on holdout data and for the absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when, year

from stubline.models.events import predict_event_injury, predict_event_tickets
from stubline.models.patrons import assign_segments, predict_vip_order, segment_patrons
from stubline.models.recommendations import recommend, recommend_performers
from stubline.plans.network import assign_communities
from stubline.sources.tables import Extracts
from stubline.sources.warehouse import Warehouse
from tests import made_up as codes
from tests.support import connect_duckdb, make_df, reshuffled, rows

pytestmark = pytest.mark.parallel


def area_under_curve(labels, scores) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def assert_same_scores(first, second) -> None:
    key, _, score = first.columns
    assert dict(rows(first, key, score)) == pytest.approx(
        dict(rows(second, key, score)), rel=1e-9
    )


def early_tickets(tables):
    events_df = tables["live_event"].where("begin_date < DATE '2020-01-01'")
    listings_df = tables["event_seller"].join(events_df, "event_id", "left_semi")
    return tables["ticket"].join(listings_df, "event_seller_id", "left_semi")


def test_ticket_model_beats_mean_baseline_without_leakage(spark, sample, out):
    tables = Extracts(spark, sample)
    result_df = predict_event_tickets(spark, tables, out)
    scored_pdf = result_df.toPandas()
    actual = np.log1p(scored_pdf.actual_tickets)
    predicted = np.log1p(scored_pdf.predicted_tickets)
    assert np.sqrt(np.mean((actual - predicted) ** 2)) < 0.65 * actual.std()
    assert (
        Warehouse(spark, out)
        .table("model/event_tickets")
        .read()
        .first()
        .log_num_listings
        > 0
    )
    masked_tables = tables.replacing(ticket=early_tickets(tables))
    assert_same_scores(result_df, predict_event_tickets(spark, masked_tables))


def test_injury_model_meets_auc_threshold_without_leakage(spark, sample):
    tables = Extracts(spark, sample)
    result_df = predict_event_injury(spark, tables)
    scored_pdf = result_df.toPandas()
    assert area_under_curve(scored_pdf.had_injury, scored_pdf.risk) > 0.8
    train_df = tables["incident_log"].join(
        early_tickets(tables), "ticket_id", "left_semi"
    )
    assert_same_scores(
        result_df, predict_event_injury(spark, tables.replacing(incident_log=train_df))
    )


def test_vip_model_meets_auc_threshold_without_leakage(spark, sample):
    tables = Extracts(spark, sample)
    result_df = predict_vip_order(spark, tables)
    scored_pdf = result_df.toPandas()
    assert area_under_curve(scored_pdf.is_vip, scored_pdf.vip_probability) > 0.62
    masked_fee_id = when(year("ordered_at") < 2020, col("fee_id"))
    masked_tables = tables.replacing(
        ticket_order=tables["ticket_order"].withColumn("fee_id", masked_fee_id),
        patron=tables["patron"].select("cust_id", "cust_dob"),
    )
    assert_same_scores(result_df, predict_vip_order(spark, masked_tables))


@pytest.mark.parametrize(
    ("job", "highest", "truth"),
    [
        (
            predict_event_tickets,
            1e19,
            """SELECT event_id, count(ticket_id) FROM live_event
               LEFT JOIN event_seller USING (event_id) LEFT JOIN ticket USING (event_seller_id)
               WHERE year(begin_date) >= 2020 GROUP BY ALL""",
        ),
        (
            predict_event_injury,
            1,
            f"""SELECT event_id, count(*) FILTER (incident_type_id = {codes.INJURY}) > 0
                FROM live_event LEFT JOIN event_seller USING (event_id)
                LEFT JOIN ticket USING (event_seller_id) LEFT JOIN incident_log USING (ticket_id)
                WHERE year(begin_date) BETWEEN 2020 AND 2024 GROUP BY ALL""",
        ),
        (
            predict_vip_order,
            1,
            f"""SELECT order_id, coalesce(fee_id IN ({codes.VIP}, {codes.VVIP}), false)
                FROM ticket_order WHERE year(ordered_at) >= 2020""",
        ),
    ],
    ids=["tickets", "injury", "vip"],
)
def test_all_holdout_rows_are_scored_on_messy_data(spark, messy, job, highest, truth):
    scored = rows(job(spark, messy))
    assert (
        [row[:2] for row in scored]
        == sorted(connect_duckdb(messy).sql(truth).fetchall())
        != []
    )
    assert all(0 <= score <= highest for _, _, score in scored)


def test_models_score_without_training_data(spark, database):
    source = database(
        live_event=[(1, "First", date(2021, 1, 1))],
        patron=[(1,), (2,)],
        ticket_order=[(n, n, codes.VIP, datetime(2021, 1, 1)) for n in (1, 2)],
    )
    assert rows(predict_event_tickets(spark, source)) == [(1, 0, 0.0)]
    assert rows(predict_event_injury(spark, source)) == [(1, False, 0.5)]
    assert rows(predict_vip_order(spark, source)) == [(1, True, 0.5), (2, True, 0.5)]
    assert rows(segment_patrons(spark, source)) == [
        (1, 1, 0, 1.0, 0),
        (2, 1, 0, 1.0, 0),
    ]


def test_segments_are_compact_deterministic_and_reusable(spark, sample, out):
    result_df = segment_patrons(spark, sample, out)
    patrons = result_df.toPandas()
    points = np.log1p(patrons[["num_orders", "num_tickets"]]).assign(
        vip=patrons.vip_share
    )
    points = (points - points.mean()) / points.std(ddof=0)
    inertia = (
        ((points - points.groupby(patrons.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(patrons.segment) == set(range(5))
    assert inertia <= 0.22 * (points**2).to_numpy().sum()
    assert rows(segment_patrons(spark, reshuffled(spark, sample))) == rows(result_df)
    model_table = Warehouse(spark, out).table("model/patron_segments")
    assert rows(assign_segments(result_df.drop("segment"), model_table)) == rows(
        result_df
    )


def test_segmented_profiles_count_each_order_once(spark, messy):
    query = f"""
        SELECT cust_id, count(DISTINCT order_id) AS orders, count(ticket_id),
               count(DISTINCT order_id) FILTER (fee_id IN ({codes.VIP}, {codes.VVIP})) / orders
        FROM patron JOIN ticket_order USING (cust_id) LEFT JOIN ticket USING (order_id)
        GROUP BY cust_id ORDER BY cust_id
    """
    assert (
        rows(segment_patrons(spark, messy).drop("segment"))
        == connect_duckdb(messy).sql(query).fetchall()
    )


def performers_seen(source: str, comparison_op: str) -> dict[int, set]:
    query = f"""
        SELECT cust_id, list(performer_id)
        FROM patron JOIN ticket_order USING (cust_id) JOIN ticket USING (order_id)
        JOIN event_seller USING (event_seller_id) JOIN live_event USING (event_id)
        JOIN performance USING (event_id) JOIN performer USING (performer_id)
        WHERE begin_date {comparison_op} DATE '2020-01-01' GROUP BY ALL
    """
    return {
        patron: set(ids) for patron, ids in connect_duckdb(source).sql(query).fetchall()
    }


def assert_full_lists_of_unseen(recommended: list[tuple], seen: dict[int, set]) -> None:
    by_patron = defaultdict(list)
    for patron, rank, performer, score in recommended:
        by_patron[patron].append((-score, performer))
        assert rank == len(by_patron[patron])
    seen_by_anyone = set().union(*seen.values())
    assert by_patron.keys() <= seen.keys()
    for patron, seen_ids in seen.items():
        performers = {performer for _, performer in by_patron[patron]}
        assert by_patron[patron] == sorted(by_patron[patron])
        assert performers <= seen_by_anyone - seen_ids
        assert (
            len(performers)
            == len(by_patron[patron])
            == min(10, len(seen_by_anyone - seen_ids))
        )


def test_recommendations_meet_holdout_precision_threshold(spark, sample, out):
    recommended = rows(recommend_performers(spark, sample, out))
    assert_full_lists_of_unseen(recommended, performers_seen(sample, "<"))
    holdout = performers_seen(sample, ">=")
    hits = sum(
        performer in holdout.get(patron, ()) for patron, _, performer, _ in recommended
    )
    assert hits / len(recommended) > 0.05
    assert Warehouse(spark, out).table("recommendation").read().count() == len(
        recommended
    )


def test_recommendations_on_messy_data_ignore_holdout_tickets(spark, messy):
    tables = Extracts(spark, messy)
    recommended = rows(recommend_performers(spark, tables))
    assert_full_lists_of_unseen(recommended, performers_seen(messy, "<"))
    masked_tables = tables.replacing(ticket=early_tickets(tables))
    assert rows(recommend_performers(spark, masked_tables)) == recommended


def test_recommends_all_unseen_performers_when_fewer_than_k_remain(spark):
    lineups = {1: range(30), 2: range(20, 45), 3: (44, 45, 46), 4: (50, 51), 5: (60,)}
    attendance = {1: [1], 2: [1, 2], 3: [1, 3], 4: [4], 5: [1, 2, 3, 4, 5], 6: [2, 5]}
    bookings = [
        (performer, event) for event, lineup in lineups.items() for performer in lineup
    ]
    visits = [
        (patron, event) for patron, events in attendance.items() for event in events
    ]
    input_dfs = (
        make_df(spark, "cust_id long, event_id long", visits),
        make_df(spark, "performer_id long, event_id long", bookings),
    )
    recommended = rows(recommend(*input_dfs, 10))
    seen = {
        patron: {p for e in events for p in lineups[e]}
        for patron, events in attendance.items()
    }
    assert_full_lists_of_unseen(recommended, seen)
    assert rows(recommend(*(df.repartition(3) for df in input_dfs), 10)) == recommended


def test_recommends_most_popular_unseen_performers_in_community(spark):
    # Performers 0 to 5 share event 99, and performer n also has a solo event with n + 1 patrons.
    bookings = [
        (performer, event) for performer in range(6) for event in (performer, 99)
    ]
    visits = [
        (900, 99),
        *((10 * event + n, event) for event in range(6) for n in range(event + 1)),
    ]
    result_df = recommend(
        make_df(spark, "cust_id long, event_id long", visits),
        make_df(spark, "performer_id long, event_id long", bookings),
        2,
    )
    actual = rows(
        result_df.where("cust_id IN (0, 50, 900)"), "cust_id", "place", "performer_id"
    )
    assert actual == [(0, 1, 5), (0, 2, 4), (50, 1, 4), (50, 2, 3)]


def reference_recommendations(
    lineups: dict, attendance: dict, communities: dict, k: int
) -> list[tuple]:
    """Return each patron's top-k recommendations by scoring every unseen performer."""
    buyer_counts = Counter(event for events in attendance.values() for event in events)
    popularity = Counter()
    dominant_community = {}
    recommended = []
    for event, num_buyers in buyer_counts.items():
        popularity.update(dict.fromkeys(lineups[event], num_buyers))
        community_counts = Counter(communities[p] for p in lineups[event])
        dominant_community[event] = max(
            (count, c) for c, count in community_counts.items()
        )[1]
    scale = max(popularity.values()) + 1
    for patron, events in sorted(attendance.items()):
        audience_sizes = defaultdict(list)
        for event in events:
            audience_sizes[dominant_community[event]].append(buyer_counts[event])
        preferred = max(
            (len(sizes), -min(sizes), c) for c, sizes in audience_sizes.items()
        )[2]
        unseen = popularity.keys() - {p for event in events for p in lineups[event]}
        scores = {
            p: (communities[p] == preferred) + popularity[p] / scale
            for p in sorted(unseen)
        }
        top_k = sorted(scores, key=scores.get, reverse=True)[:k]
        recommended += [(patron, rank, p, scores[p]) for rank, p in enumerate(top_k, 1)]
    return recommended


def crowds_of_very_different_sizes() -> tuple[dict, dict, int]:
    # Patron 0's top ten all come from event 2, although event 3 also has unseen performers.
    lineups = {event: range(30 * event, 30 * event + 30) for event in range(4)}
    attendance = [[0, 1], *[[0]] * 29, *[[1]] * 19, *[[2]] * 10, [3]]
    return lineups, dict(enumerate(attendance)), 10


def overlapping_lineups() -> tuple[dict, dict, int]:
    rng = np.random.default_rng(1)
    lineups = {
        event: rng.permutation(70)[: rng.integers(1, 14)].tolist()
        for event in range(30)
    }
    attendance = {
        n: rng.permutation(30)[: rng.integers(1, 31)].tolist() for n in range(150)
    }
    return lineups, attendance, 3


def scenes_around_the_size_of_a_mask() -> tuple[dict, dict, int]:
    # Each community has one event with all its performers and up to four that omit some of them.
    rng = np.random.default_rng(2)
    communities = [1000 * size + np.arange(size) for size in (4, 63, 64, 65, 90)]
    subsets = [
        rng.permutation(c)[skip:].tolist()
        for c in communities
        for skip in (0, 2, 3, 12, 30)
    ]
    lineups = dict(enumerate(filter(None, subsets)))
    attendance = {
        n: rng.permutation(len(lineups))[: 1 + n % 7].tolist() for n in range(200)
    }
    return lineups, attendance, 10


@pytest.mark.parametrize(
    "case",
    [
        crowds_of_very_different_sizes,
        overlapping_lineups,
        scenes_around_the_size_of_a_mask,
    ],
)
def test_recommendations_match_brute_force_top_k(spark, case):
    lineups, attendance, k = case()
    bookings = [
        (performer, event) for event, lineup in lineups.items() for performer in lineup
    ]
    visits = [
        (patron, event) for patron, events in attendance.items() for event in events
    ]
    bookings_df = make_df(spark, "performer_id long, event_id long", bookings)
    result_df = recommend(
        make_df(spark, "cust_id long, event_id long", visits), bookings_df, k
    )
    communities_df = assign_communities(
        bookings_df.select("performer_id").distinct(), bookings_df
    )
    communities = dict(rows(communities_df, "performer_id", "community_id"))
    assert rows(result_df) == reference_recommendations(
        lineups, attendance, communities, k
    )


def test_recommend_avoids_materializing_candidates_for_small_communities(spark, writes):
    # A community of four performers cannot supply ten recommendations.
    bookings_df = spark.range(400).selectExpr(
        "id AS performer_id", "id DIV 4 AS event_id"
    )
    visits_df = spark.range(2000).selectExpr("id AS cust_id", "id % 100 AS event_id")
    recorded_writes = writes(spark)
    assert recommend(visits_df, bookings_df, 10).count() == 20_000
    assert sum(write.rows for write in recorded_writes) < 20_000


def test_recommend_avoids_patron_performer_join_explosion(spark):
    # Each of 5,000 patrons saw 20,000 performers, so joining them would produce 100 million pairs.
    bookings_df = spark.range(30_000).selectExpr(
        "id AS performer_id", "id % 3 AS event_id"
    )
    visits_df = spark.range(10_000).selectExpr(
        "id DIV 2 AS cust_id", "id % 3 AS event_id"
    )
    result_df = recommend(visits_df, bookings_df, 10)
    assert result_df.count() == 50_000
    assert (
        result_df.join(bookings_df, "performer_id")
        .join(visits_df, visits_df.columns)
        .isEmpty()
    )
