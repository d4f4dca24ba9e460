"""Helpers for building small databases and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stubline.sources.schemas import SCHEMAS
from stubline.sources.tables import Extracts, Tables


def sample_folder(scale: str) -> str:
    """Return the sample database path for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table: str, rows: list) -> None:
    """Write ``table`` rows to Parquet. Each row is a dict or a tuple of leading column values."""
    column_names = SCHEMAS[table].names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table])), path)


def write_database(folder: Path, **tables: list) -> str:
    """Write a Parquet extract for every table to ``folder``; omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(
            folder / f"{table}.parquet" / "rows.parquet", table, tables.pop(table, [])
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each extract in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def _row_multiset(table: pa.Table) -> Counter:
    columns = (column.to_pylist() for column in table.columns)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*columns)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row) for row in selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``sql`` run by DuckDB on ``folder``."""
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(folder).sql(sql).arrow())
    assert [(f.name, f.type) for f in actual.schema] == [
        (
            f.name,
            actual.schema.field(f.name).type if pa.types.is_list(f.type) else f.type,
        )
        for f in expected.schema
    ]
    actual_rows = _row_multiset(actual)
    expected_rows = _row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (extra or missing), f"unexpected: {extra[:5]}, missing: {missing[:5]}"


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan for ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame spread over several partitions."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def reshuffled(spark: SparkSession, folder: str) -> Tables:
    """Return the tables in ``folder`` with a different row order and partitioning."""
    extracts = Extracts(spark, folder)
    return Tables(spark, lambda table: extracts[table].repartition(5))
