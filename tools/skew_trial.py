"""Runs jobs as if only the code list were small enough to broadcast, and reports skewed stages.

    python -m tools.skew_trial DATA [JOB_PATTERN]

Intended for data from ``tools.scale_data --hot``. Adaptive query execution (AQE) size thresholds
are scaled down to match that data. Task metrics come from Spark's event log. A stage is reported
if one task read over a fifth of the stage's shuffle records and more than ``NEGLIGIBLE_ROWS``.
"""

import argparse
import json
import re
import tempfile
from collections import defaultdict
from pathlib import Path

from stubline.catalog import all_jobs
from stubline.session import apply_defaults, map_concurrently, start_session

SKEW_SHARE_THRESHOLD = 0.2
NEGLIGIBLE_ROWS = 2500
JOB_PROPERTY = "stubline.job"
SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "16g",
    "spark.log.level": "ERROR",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "6k",
    "spark.sql.files.minPartitionNum": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def run_jobs(data: str, pattern: str) -> Path:
    """Run the jobs whose names match ``pattern`` and return the path to the Spark event log."""
    event_log_dir = tempfile.mkdtemp(prefix="stubline-events-")
    spark = start_session({**SETTINGS, "spark.eventLog.dir": event_log_dir})
    jobs = {name: job for name, job in all_jobs().items() if re.search(pattern, name)}

    def run_job(name: str) -> None:
        spark.sparkContext.setLocalProperty(JOB_PROPERTY, name)
        session = apply_defaults(spark.newSession())
        jobs[name](session, data).write.format("noop").mode("append").save()

    map_concurrently(spark, run_job, jobs)
    spark.stop()
    return next(Path(event_log_dir).glob("local-*"))


def report(event_log: Path) -> None:
    """Print the stages with skewed shuffle reads."""
    job_by_stage = {}
    shuffle_reads = defaultdict(list)
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                    JOB_PROPERTY, "?"
                )
            elif metrics := event.get("Task Metrics"):
                records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
                shuffle_reads[event["Stage ID"]].append(records_read)
    skewed_stages = sorted(
        (
            job_by_stage[stage_id],
            stage_id,
            max(row_counts),
            sum(row_counts),
            len(row_counts),
        )
        for stage_id, row_counts in shuffle_reads.items()
        if max(row_counts)
        > max(NEGLIGIBLE_ROWS, SKEW_SHARE_THRESHOLD * sum(row_counts))
    )
    for name, stage_id, max_rows, total_rows, num_tasks in skewed_stages:
        print(
            f"{name}: stage {stage_id}, one of {num_tasks} tasks read {max_rows} of {total_rows} rows"
        )
    print(f"{len(skewed_stages)} of {len(shuffle_reads)} stages are lopsided")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder of extracts")
    parser.add_argument(
        "pattern", nargs="?", default="", help="regular expression for job names"
    )
    report(run_jobs(**vars(parser.parse_args())))
