"""Streaming ingestion of listing requests."""

from pyspark.sql import DataFrame, SparkSession

from stubline.loads.appends import get_appended_rows
from stubline.loads.journal import open_journal
from stubline.loads.rulebook import build_load_rules
from stubline.sources.tables import Source, Tables
from stubline.streaming.feed import Backfill, Feed


def stream_load_event_sellers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    feed: Feed = Backfill()
) -> DataFrame:
    """Load listing requests continuously, each exactly once despite redeliveries and restarts.

    The stream shares its journal with the batch loads, so the two can alternate on the same
    working copy without either reapplying a request that the other has processed.
    """
    journal = open_journal(spark, source, out_dir)

    def process_batch(tables: Tables, _batch_label: str) -> None:
        journal.load(build_load_rules()["listings"], tables["load_request"])

    feed.run(
        journal.copy.origin,
        ["load_request"],
        journal.copy.warehouse,
        "listing_load",
        process_batch,
    )
    return get_appended_rows(journal.outcomes("event_seller"), "event_seller")
