"""Referential integrity and uniqueness audits for the keys that loads and reports depend on."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from stubline.functions.aggregates import sum_if
from stubline.functions.text import match_key
from stubline.operators.joins import attach, union_all
from stubline.plans.lookups import LOOKUPS, LookupSpec
from stubline.session import map_concurrently
from stubline.sources.schemas import CODE_KINDS, FOREIGN_KEYS, SCHEMAS, id_column
from stubline.sources.scratch import materialize
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.warehouse import Warehouse

_KIND_BY_ID = {id_name: kind for kind, (id_name, _) in CODE_KINDS.items()}
_TABLE_BY_ID = {id_column(table): table for table in SCHEMAS}


def _parent_ids(tables: Tables, column: str) -> DataFrame:
    parent = (
        tables.codes(_KIND_BY_ID[column])
        if column in _KIND_BY_ID
        else tables[_TABLE_BY_ID[column]]
    )
    return parent.select(
        lit(column).alias("column_name"), col(column).alias("key_value")
    )


def _audit_foreign_keys(tables: Tables, warehouse: Warehouse, table: str) -> DataFrame:
    """Write one table's orphan rows to the warehouse and summarize each of its foreign keys."""
    fk_cols = FOREIGN_KEYS[table]
    join_keys = ["column_name", "key_value"]
    pairs = (
        struct(lit(c).alias("column_name"), col(c).alias("key_value")) for c in fk_cols
    )
    references = tables[table].select("*", inline(array(*pairs)))
    parents = union_all(_parent_ids(tables, c) for c in fk_cols).withColumn(
        "found", lit(True)
    )

    # Pre-aggregate key values before the join. Matched values then collapse into one row per
    # column, so the materialized result holds little more than the orphan ids.
    has_parent = col("found").isNotNull()
    key_counts = materialize(
        references.groupBy(join_keys)
        .count()
        .join(parents, join_keys, "left")
        .groupBy(
            "column_name",
            "found",
            when(~has_parent, col("key_value")).alias("key_value"),
        )
        .agg(F.sum("count").alias("rows"))
    )
    is_orphan = col("key_value").isNotNull()
    orphans = references.join(key_counts.filter(is_orphan), join_keys, "left_semi")
    warehouse.table(f"orphans/{table}").replace(orphans)

    def summarize_column(column: str) -> Column:
        matches_column = col("column_name") == column
        return struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            sum_if(matches_column, "rows").alias("num_rows"),
            sum_if(matches_column & ~has_parent & ~is_orphan, "rows").alias("num_null"),
            sum_if(matches_column & is_orphan, "rows").alias("num_orphan"),
            count_if(matches_column & is_orphan).alias("num_orphan_ids"),
        )

    return key_counts.select(inline(array(*map(summarize_column, fk_cols))))


def orphan_key_audit(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Count, per foreign key, the rows that reports silently drop due to null or orphan ids.

    Orphan rows are written to ``orphans/<table>``, once per violated foreign key, which is
    identified by ``column_name`` and ``key_value``.
    """
    audit = partial(
        _audit_foreign_keys, open_tables(spark, source), Warehouse(spark, out_dir)
    )
    return union_all(map_concurrently(spark, audit, FOREIGN_KEYS))


def _stringify_keys(tables: Tables, name: str, lookup: LookupSpec) -> DataFrame:
    """Cast a lookup's non-null keys to string arrays so all six lookups are audited in one pass."""
    key_parts = [col(column).cast("string") for column in lookup.key]
    return (
        lookup.stored(tables)
        .dropna(subset=list(lookup.key))
        .select(
            lit(name).alias("lookup_name"),
            col(lookup.id_name).alias("id"),
            array(*key_parts).alias("spelling"),
            array(*map(match_key, key_parts)).alias("key"),
        )
    )


def ambiguous_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the duplicate names and composite keys that lookups cannot resolve to a single row.

    ``num_spellings`` distinguishes exact duplicates from rows that differ only in case or trailing
    spaces. Ids are collected only for duplicate keys. ``all_ids`` is a single array, so the task
    that builds it needs eight bytes of memory per id.
    """
    tables = open_tables(spark, source)
    key_cols = ["lookup_name", "key"]
    all_keys = union_all(
        _stringify_keys(tables, name, lookup) for name, lookup in LOOKUPS.items()
    )
    duplicate_keys = (
        all_keys.groupBy(*key_cols, "spelling")
        .count()
        .groupBy(key_cols)
        .agg(F.sum("count").alias("num_rows"), count("*").alias("num_spellings"))
        .filter(col("num_rows") > 1)
    )
    return (
        attach(all_keys, duplicate_keys, key_cols)
        .groupBy(duplicate_keys.columns)
        .agg(
            F.min("id").alias("first_id"),
            sort_array(collect_list("id")).alias("all_ids"),
        )
        .select("lookup_name", "first_id", "num_rows", "all_ids", "num_spellings")
    )
