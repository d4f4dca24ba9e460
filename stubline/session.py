"""Spark session setup. These settings affect performance only, not results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 6

_RUNTIME_DEFAULTS = {
    # One hot key can account for a third of a table's rows, so split skewed join partitions even
    # at the cost of an extra shuffle. The thresholds are low because Spark measures partitions in
    # compressed bytes, and rows that share a key compress several times better than the rest.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Let stages that differ only in their codegen stage id reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}

_STARTUP_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat their plans; the default codegen cache holds 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding any that are already set."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. ``settings`` override the defaults."""
    config = {**_STARTUP_DEFAULTS, **(settings or {})}
    return apply_defaults(
        SparkSession.builder.appName("stubline").config(map=config).getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that small jobs fully utilize the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> list:
    """Apply ``action`` to each of ``items`` using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
