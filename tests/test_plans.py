"""Tests for physical query plans: scans, shuffles and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, when

from stubline.operators.joins import attach
from stubline.operators.keys import resolve_keys
from stubline.operators.ranking import with_rank
from stubline.plans import incidents, lists, metrics, performers, rules, sellers
from stubline.sources.bucketing import bucketed_by_order
from stubline.sources.tables import Extracts
from tests.support import rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df) -> str:
        df.collect()
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "job",
    [
        performers.performer_ticket_rank,
        performers.yearly_performer_rank,
        incidents.incident_type_dense_rank,
        metrics.extended_events,
        metrics.seller_injury_ratio,
        rules.rule_gender_attendance,
        rules.rule_seller_under_18,
        sellers.ticket_sales_rollup,
    ],
)
def test_main_jobs_scan_tickets_once_and_preserve_parallelism(
    spark, sample, final_plan, job
):
    with settings(spark, NO_BROADCAST):
        plan = final_plan(job(spark, sample))
    assert plan.count("/ticket.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|EvalPython|BroadcastExchange", plan)
    assert not re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", plan)


def test_ranking_prunes_ticket_scan_to_one_column(spark, sample, final_plan):
    plan = final_plan(performers.performer_ticket_rank(spark, sample))
    assert re.search(
        r"/ticket\.parquet.*ReadSchema: struct<event_seller_id:bigint>", plan
    )


def test_date_predicate_is_pushed_down_to_scan(spark, sample, final_plan):
    assert "LessThan(begin_date,2010-01-01)" in final_plan(
        lists.events_before(spark, sample)
    )


def test_top_events_applies_window_group_limit_before_shuffle(
    spark, sample, final_plan
):
    plan = final_plan(performers.top_events_per_performer(spark, sample))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: attach(df, df.groupBy("key").count(), "key"),
        lambda df: resolve_keys(
            df, df.toDF("found", "key"), ["key"], "found", "matches"
        ),
        lambda df: with_rank(df, "key", "rank"),
    ],
    ids=["attach", "resolve_keys", "with_rank"],
)
def test_hot_key_triggers_skew_join_optimization(spark, final_plan, operator):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(90_000, numPartitions=8).withColumn("key", key)
    with settings(spark, SMALL_PARTITIONS):
        assert "skew=true" in final_plan(operator(skewed_df))


def test_bucketed_tickets_join_orders_without_shuffle(spark, sample, final_plan):
    unbucketed = Extracts(spark, sample)
    bucketed = bucketed_by_order(unbucketed, buckets=8)

    def count_order_id_shuffles(tables, broadcast_threshold: str) -> int:
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            plan = final_plan(metrics.event_vip_tickets(spark, tables))
        return plan.count("Exchange hashpartitioning(order_id")

    # Only the code list fits under the 6k threshold. With broadcasting disabled, orders are
    # shuffled for the fee join and again by order_id, but bucketed tickets still need no shuffle.
    assert count_order_id_shuffles(unbucketed, "6k") == 2
    assert count_order_id_shuffles(bucketed, "6k") == 0
    assert count_order_id_shuffles(bucketed, "-1") == 1
    expected, actual = (
        rows(metrics.event_vip_tickets(spark, t)) for t in (unbucketed, bucketed)
    )
    assert expected == actual


def test_bucketing_is_skipped_when_order_id_is_skewed(spark, sample):
    tables = Extracts(spark, sample)
    order_id = when(col("ticket_id") % 3 == 0, 1).otherwise(col("order_id"))
    skewed_tables = tables.replacing(
        ticket=tables["ticket"].withColumn("order_id", order_id)
    )
    assert bucketed_by_order(skewed_tables, buckets=8) is skewed_tables
