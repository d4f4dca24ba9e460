"""Scheduling conflict detection for stages and performers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit, unix_date, when

from stubline.functions.clock import DAY_US
from stubline.operators.intervals import count_overlaps, overlapping_pairs
from stubline.plans.lineups import bookings
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, open_tables


def stage_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of overlapping performances on the same stage at the same event.

    Times have no date, so an event's performances are assumed to start on the same day, and an end
    before the start means crossing midnight. Adjacent or zero-length intervals do not overlap.
    """
    start, end = col("start_us"), col("end_us")
    performances = (
        open_tables(spark, source)["performance"]
        .dropna(subset=["event_id", "stage_id"])
        .select(
            "performance_id",
            "event_id",
            "stage_id",
            "performer_id",
            start.alias("start"),
            when(end < start, end + DAY_US).otherwise(end).alias("end"),
        )
    )
    id_cols = ("earlier.performance_id", "later.performance_id")
    same_performer = col("earlier.performer_id") == col("later.performer_id")
    return overlapping_pairs(
        performances, ["event_id", "stage_id"], "performance_id"
    ).select(
        least(*id_cols).alias("first_id"),
        greatest(*id_cols).alias("second_id"),
        "earlier.event_id",
        "earlier.stage_id",
        (least("earlier.end", "later.end") - col("later.start")).alias("overlap_us"),
        coalesce(same_performer, lit(False)).alias("same_performer"),
    )


def performer_date_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find bookings whose date range (inclusive) overlaps another event of the same performer.

    Each row includes the number of conflicting events and their lowest id. Events with a missing
    date, or that end before they begin, are excluded.
    """
    tables = open_tables(spark, source)
    valid_events = tables["live_event"].filter(col("begin_date") <= col("end_date"))
    intervals = (
        bookings(tables)
        .join(valid_events, "event_id")
        .select(
            "performer_id", "event_id", unix_date("begin_date"), unix_date("end_date")
        )
    )
    conflicts = count_overlaps(
        materialize(intervals.toDF("group", "id", "start", "end"))
    )
    return conflicts.toDF(
        "performer_id", "event_id", "num_conflicts", "first_other_event_id"
    )
