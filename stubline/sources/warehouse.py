"""Output tables with atomic, idempotent writes.

Plain Parquet has no transactions, so each write goes to its own numbered folder and is committed
only once Spark adds the ``_SUCCESS`` marker. A write may have a label, and repeating it with the
same mode and label is a no-op, so an interrupted job can be rerun. Committed files are immutable,
so a DataFrame read earlier remains a consistent snapshot. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from stubline.operators.joins import matching, union_all
from stubline.operators.ranking import top_n_per_group
from stubline.sources.folders import Folder
from stubline.sources.schemas import SCHEMAS, id_column
from stubline.sources.scratch import materialized, output_folder
from stubline.sources.tables import Tables
from stubline.sources.views import republish

# Optional tombstone column in an upsert. A true value deletes the row's key from the table.
DELETED = "_deleted"

# Column that stores the commit number of each upserted row. The highest per key takes precedence.
_COMMIT = "_commit"

# Upserts are merged on read; the table is compacted after this many.
_UPSERTS_PER_REWRITE = 16


class Commit(NamedTuple):
    """A committed write. ``mode`` is ``append``, ``replace`` or ``upsert``."""

    number: int
    mode: str
    label: str
    path: str


@dataclass(frozen=True)
class StoredTable:
    """An output table stored as a sequence of commits.

    ``key`` identifies a row for upserts. ``base`` holds the initial rows, which are read in place
    instead of being copied. If ``schema`` is omitted, it is inferred from the files.
    """

    folder: Folder
    schema: StructType | None = None
    key: Sequence[str] = ()
    base: DataFrame | None = None
    after_write: Callable[[], None] | None = None
    partition_by: Sequence[str] = ()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        parts = ((name, *name.split("-", 2)) for name in self.folder.finished_names())
        return sorted(
            Commit(int(number), mode, unquote(label), (self.folder / name).path)
            for name, number, mode, label in parts
        )

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.commits())

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write("append", label, rows)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the committed files."""
        commit = self._write("replace", label, rows, partition_by)
        return self._scan([commit], rows.schema).select(rows.columns)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert or update ``rows`` by key. Only ``rows`` are written unless compaction is due."""
        self._write("upsert", label, rows)
        if (
            sum(commit.mode == "upsert" for commit in self._current())
            >= _UPSERTS_PER_REWRITE
        ):
            self.replace(self.read(), label)

    def accumulate(
        self, delta: DataFrame, label: str, aggs: Mapping[str, Callable[[str], Column]]
    ) -> None:
        """Merge ``delta``, which has one row per key, into the table's running aggregates.

        ``aggs`` maps each column to the aggregate that merges it, such as ``sum`` or ``min``.
        """
        if self.has(label):
            return
        if not self.commits():
            self.upsert(delta, label)
            return
        with materialized(delta) as updates:
            combined = self.read(only=updates.select(*self.key)).unionByName(updates)
            merged = combined.groupBy(*self.key).agg(
                *(fn(c).alias(c) for c, fn in aggs.items())
            )
            self.upsert(merged, label)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to the keys in ``only``."""
        active_commits = self._current()
        upserts = [commit for commit in active_commits if commit.mode == "upsert"]
        if upserts and self.schema is None:
            return self._as_written(upserts[-1]).read(only)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows if only is None else matching(rows, only, "left_semi")

        rows = filter_by_keys(self._without_upserts(active_commits))
        if not upserts:
            return rows
        schema = (
            StructType([*self.schema]).add(_COMMIT, "integer").add(DELETED, "boolean")
        )
        changes = filter_by_keys(self._scan(upserts, schema))
        unchanged_rows = matching(rows, changes.select(*self.key), "left_anti")
        if len(upserts) > 1:
            changes = top_n_per_group(changes, self.key, [desc(_COMMIT)], 1, "_place")
        upserted_rows = changes.filter(~col(DELETED).eqNullSafe(True))
        return unchanged_rows.unionByName(upserted_rows.select(self.schema.names))

    def versions(self) -> DataFrame:
        """Return written row versions without merging upserts: a cheap scan for candidate keys."""
        return self._scan(self._current(), self.schema)

    def read_commit(self, label: str) -> DataFrame:
        """Return the rows of the first commit with this label."""
        return self._scan(
            [c for c in self.commits() if c.label == label][:1], self.schema
        )

    def _current(self) -> list[Commit]:
        commits = self.commits()
        start = max(
            (i for i, c in enumerate(commits) if c.mode == "replace"), default=0
        )
        return commits[start:]

    def _without_upserts(self, active_commits: Sequence[Commit]) -> DataFrame:
        non_upserts = [commit for commit in active_commits if commit.mode != "upsert"]
        if self.base is None or any(commit.mode == "replace" for commit in non_upserts):
            return self._scan(non_upserts, self.schema)
        return (
            self.base.unionByName(self._scan(non_upserts, self.schema))
            if non_upserts
            else self.base
        )

    def _as_written(self, upsert: Commit) -> StoredTable:
        """Return this table with its schema and key inferred from an upsert's files."""
        file_schema = self._scan([upsert], None).schema
        fields = [
            field for field in file_schema if field.name not in (_COMMIT, DELETED)
        ]
        return StoredTable(
            self.folder, StructType(fields), file_schema[_COMMIT].metadata["key"]
        )

    def _scan(self, commits: Sequence[Commit], schema: StructType | None) -> DataFrame:
        spark = self.folder.spark
        if self.partition_by and len(commits) > 1:
            return union_all(self._scan([commit], schema) for commit in commits)
        if commits:
            reader = spark.read.schema(schema) if schema else spark.read
            return reader.parquet(*(commit.path for commit in commits))
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(1).limit(0).select(*null_cols)

    def _write(
        self,
        mode: str,
        label: str | None,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> Commit:
        label = label or uuid4().hex
        for commit in self.commits():
            if (commit.mode, commit.label) == (mode, label):
                return commit
        number = 1 + max(
            (int(name.split("-")[0]) for name in self.folder.names()), default=0
        )
        if mode == "upsert":
            rows = rows.select(
                "*", lit(number).alias(_COMMIT, metadata={"key": list(self.key)})
            )
        target = self.folder / f"{number:06d}-{mode}-{quote(label, safe='')}"
        target.write(rows, partition_by or self.partition_by)
        if self.after_write:
            self.after_write()
        return Commit(number, mode, label, target.path)


class Warehouse:
    """A folder of output tables. Uses a new scratch folder if ``out_dir`` is omitted."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.folder = output_folder(spark, out_dir)

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return the named table. ``schema`` and ``key`` are required only for upserts."""
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return StoredTable(
            self.folder / name, table_schema, key, partition_by=partition_by
        )

    def export(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to ``<folder>/<name>`` as plain Parquet and return a DataFrame over it.

        The files are written to a staging folder and moved into place when complete. Any previous
        export is moved to ``superseded/``.
        """
        target = self.folder / name
        version = f"{name}-{uuid4().hex}"
        staging_folder = self.folder / "staging" / version
        staging_folder.write(rows)
        if target.exists():
            target.move_to(self.folder / "superseded" / version)
        staging_folder.move_to(target)
        return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


class WorkingCopy(Tables):
    """A writable overlay on ``origin`` that stores the changes made by loads in ``out_dir``.

    Only changes are stored: appending tickets does not copy the ticket table, and ``origin`` is
    never modified. As a result, only the request log of ``origin`` may grow while the copy is in
    use. A working copy can be passed as the ``source`` of any job.
    """

    def __init__(self, origin: Tables, out_dir: str | None = None):
        super().__init__(origin.spark, lambda table: self.stored(table).read())
        self.origin = origin
        self.warehouse = Warehouse(origin.spark, out_dir)

    def stored(self, table: str) -> StoredTable:
        """Return the writable :class:`StoredTable` for a ticketing table."""
        folder = self.warehouse.folder / table
        refresh = partial(republish, self.spark, table)
        return StoredTable(
            folder, SCHEMAS[table], [id_column(table)], self.origin[table], refresh
        )
