"""SQL views that are refreshed after writes to their source tables.

A DataFrame lists its files only once, so a view created from it would go stale. Each published
view is therefore registered with its builder function and rebuilt whenever the same session writes
to a table that it depends on.
"""

from collections.abc import Callable
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stubline.sources.tables import Extracts, Tables

ViewBuilder = Callable[[Tables], DataFrame]


class _View(NamedTuple):
    tables: Tables
    build: ViewBuilder
    reads: set[str]


def _get_view_registry(spark: SparkSession) -> tuple[RLock, dict[str, _View]]:
    """Return the lock and view registry, which are stored on the session to share its lifetime."""
    return vars(spark).setdefault("_stubline_views", (RLock(), {}))


def publish_view(tables: Tables, view_name: str, build: ViewBuilder) -> DataFrame:
    """Register ``build(tables)`` as the temp view ``view_name`` and return its current rows."""
    dependencies: set[str] = set()

    def read_and_track(table: str) -> DataFrame:
        if not isinstance(tables, Extracts):
            dependencies.add(table)
        return tables[table]

    lock, views = _get_view_registry(tables.spark)
    with lock:
        build(Tables(tables.spark, read_and_track)).createOrReplaceTempView(view_name)
        views[view_name] = _View(tables, build, dependencies)
        return tables.spark.table(view_name)


def republish(spark: SparkSession, table: str) -> None:
    """Rebuild the views that depend on ``table``, skipping any that have been dropped."""
    lock, views = _get_view_registry(spark)
    with lock:
        for name, view in list(views.items()):
            if table in view.reads and spark.catalog.tableExists(name):
                publish_view(view.tables, name, view.build)
