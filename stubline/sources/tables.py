"""DataFrame access to the ticketing tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stubline.functions.text import matches_any
from stubline.operators.joins import union_all, with_flag
from stubline.session import map_concurrently
from stubline.sources.folders import Folder
from stubline.sources.schemas import (
    CODE_KINDS,
    FOREIGN_KEYS,
    SCHEMAS,
    id_column,
    find_schema_errors,
)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an extract or has the wrong type."""


class Tables:
    """A ticketing database: ``tables["ticket"]`` returns a DataFrame with the declared columns.

    ``read`` maps a table name to a DataFrame, so ``Tables(spark, spark.table)`` runs the jobs
    against catalog tables.
    """

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    def replacing(self, **rows: DataFrame) -> Tables:
        """Return a copy of this database with the given tables overridden, for what-if analysis."""
        return Tables(
            self.spark, lambda table: rows[table] if table in rows else self[table]
        )

    def codes(self, kind: str) -> DataFrame:
        """Return the lookup table for a code kind, such as ``fee_id, fee_name`` for ``fee``."""
        id_col, label_col = CODE_KINDS[kind]
        return (
            self["code_list"]
            .filter(col("code_kind") == kind)
            .select(col("code_id").alias(id_col), col("code_name").alias(label_col))
        )

    def labelled(self, kind: str, *labels: str) -> DataFrame:
        """Return the codes of ``kind`` matching any of ``labels``. A label may have several ids."""
        _, label_col = CODE_KINDS[kind]
        return self.codes(kind).filter(matches_any(label_col, *labels))

    def flag_label(
        self, rows: DataFrame, flag_col: str, kind: str, *labels: str
    ) -> DataFrame:
        """Add a non-null boolean ``flag_col`` marking rows whose code matches any of ``labels``."""
        id_col, _ = CODE_KINDS[kind]
        return with_flag(rows, self.labelled(kind, *labels), id_col, flag_col)

    def ids_in_use(self, table: str) -> DataFrame:
        """Return a table's ids and all foreign key values that reference it, including orphans.

        A new id above their maximum cannot collide with an orphaned foreign key.
        """
        id_col = id_column(table)
        child_tables = [
            child for child, columns in FOREIGN_KEYS.items() if id_col in columns
        ]
        return union_all(self[name].select(id_col) for name in [table, *child_tables])

    def check_schemas(self, *tables: str) -> None:
        """Raise :class:`SchemaMismatch` if a declared column is missing or has the wrong type."""
        schemas = map_concurrently(self.spark, self._found_schema, tables)
        errors = [
            error
            for pair in zip(tables, schemas)
            for error in find_schema_errors(*pair)
        ]
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def _found_schema(self, table: str) -> StructType:
        return self[table].schema


class Extracts(Tables):
    """Tables read from a folder that contains one ``<table>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        super().__init__(spark, cache(self._scan))
        self.folder = Folder(spark, str(folder))

    def location(self, table: str) -> Folder:
        """Return the location of a table's Parquet file or folder."""
        return self.folder / f"{table}.parquet"

    def _scan(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.location(table).path)

    def _found_schema(self, table: str) -> StructType:
        # Reading with the declared schema would silently fill a missing column with nulls.
        return (
            self.spark.read.option("mergeSchema", True)
            .parquet(self.location(table).path)
            .schema
        )


Source = str | PathLike | Tables
Job = Callable[[SparkSession, Source], DataFrame]


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` argument to a :class:`Tables` instance."""
    return source if isinstance(source, Tables) else Extracts(spark, source)
