"""Measure the impact of pending requests on the published metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stubline.loads.journal import open_journal
from stubline.loads.rulebook import build_load_rules
from stubline.plans.sql_access import publish_reports
from stubline.sources.tables import Source

_PUBLISHED_METRICS_SQL = """
    SELECT performer_id, 'music_count', num_of_singers_musicians FROM performer_extended
    UNION ALL
    SELECT performer_id,
           stack(2, 'performer_tickets', num_of_ticket, 'performer_rank', performer_ticket_rank)
    FROM performer_ticket_rank
    UNION ALL
    SELECT event_id,
           stack(2, 'vip_tickets', num_of_vvip_and_vip, 'orchestra_minutes', total_orchestra_time)
    FROM live_event_extended
"""


def live_report_changes(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish the reports, load pending tickets and performances, and return the changed metrics.

    Both snapshots run the same SQL query against the same published views. The first is persisted
    in ``metric_baseline``, so a rerun compares against the metrics from before any load.
    """
    journal = open_journal(spark, source, out_dir)
    join_keys = ["metric", "entity_id"]
    publish_reports(journal.copy)

    def read_metrics(value_col: str) -> DataFrame:
        return spark.sql(_PUBLISHED_METRICS_SQL).toDF("entity_id", "metric", value_col)

    baseline = journal.copy.warehouse.table("metric_baseline")
    metrics_before = baseline.replace(read_metrics("value_before"), "first")
    for rule_name in ("tickets", "performances"):
        journal.load(build_load_rules()[rule_name])
    comparison = metrics_before.join(read_metrics("value_after"), join_keys, "full")
    return comparison.filter(~col("value_before").eqNullSafe(col("value_after")))
