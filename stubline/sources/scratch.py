"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stubline.sources.folders import Folder

_RETAINED_STATES = 3

# Scratch tables created in each open scope. The scope id is stored in a Spark local property
# because a job's threads inherit local properties.
_SCOPE_PROPERTY = "stubline.scratch.scope"
_SCOPES: dict[str, list["_ScratchTable"]] = {}


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="stubline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A fresh folder in this application's part of ``spark.checkpoint.dir``."""
    app_dir = f"stubline-{spark.sparkContext.applicationId}"
    return Folder(spark, _checkpoint_root(spark)) / app_dir / f"{prefix}-{uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new scratch folder."""
    return (
        scratch_folder(spark, "output")
        if out_dir is None
        else Folder(spark, str(out_dir))
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and the order within partitions."""
    _checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


class _ScratchTable:
    """A DataFrame written to a new scratch folder, with metrics observed during the write."""

    def __init__(self, rows: DataFrame, **metrics: Column):
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        self._folder = scratch_folder(rows.sparkSession, "rows")
        scope_id = rows.sparkSession.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
        _SCOPES.get(scope_id, []).append(self)
        self._folder.write(rows)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(
            self._folder.path
        )
        self.measured = observation.get if metrics else {}

    def discard(self) -> None:
        """Delete this table's scratch folder."""
        fs, hadoop_path = self._folder.locate()
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables created in a ``with`` block and delete them on exit.

    DataFrames derived from these tables must be consumed inside the block.
    """
    sc, scope_id = spark.sparkContext, uuid4().hex
    outer_scope_id = sc.getLocalProperty(_SCOPE_PROPERTY)
    _SCOPES[scope_id] = []
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_id)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_id)
        for table in _SCOPES.pop(scope_id):
            table.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is kept until its :func:`scratch_scope` exits.

    Unlike a checkpoint or a cache, this gives the planner accurate size statistics up front.
    """
    return _ScratchTable(rows).rows


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the scratch table on exit."""
    table = _ScratchTable(rows)
    try:
        yield table.rows
    finally:
        table.discard()


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], **metrics: Column
) -> Iterator[tuple[DataFrame, dict]]:
    """Apply ``step`` repeatedly, yielding each new state and its observed ``metrics``.

    Each state is materialized to truncate the lineage. Only the latest three remain readable.
    """
    retained_states: deque[_ScratchTable] = deque()
    while True:
        retained_states.append(_ScratchTable(step(state), **metrics))
        if len(retained_states) > _RETAINED_STATES:
            retained_states.popleft().discard()
        state = retained_states[-1].rows
        yield state, retained_states[-1].measured
