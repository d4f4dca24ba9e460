"""Corpus table reader and column expressions shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from stubline.sources.folders import Folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet((Folder(spark, str(base_dir)) / f"{table}.parquet").path)


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key() -> Column:
    """Build a non-null composite key from a document's id and a hash of its text."""
    digest = xxhash64(col("text").cast("string")).alias("digest")
    return struct(col("doc_id").cast("long").alias("doc_id"), digest).alias("key")


def distinct_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Deduplicate ``docs`` by ``key``, packing the original columns into a ``row`` struct."""
    # Materialized keys have nullable fields. Matching that type lets a join against them skip the
    # cast and reuse this shuffle.
    nullable_key = key.cast(docs.select(key).schema[0].dataType.simpleString())
    return docs.select(
        nullable_key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate an expression referenced in a lambda for each array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and a boolean ``label`` for up to ``max_rows`` documents, sampled by id hash.

    Null labels, null ids and ids with conflicting labels are excluded. If an id has several texts,
    the first in code point order is used. Only the sampled ids are broadcast.
    """
    is_positive = col(label_col).cast("int") == 1
    sampled_labels = (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(bool_and(is_positive).alias("label"), bool_or(is_positive).alias("any"))
        .filter(col("label") == col("any"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitized_text()).alias("text"))
        .select("text", "label")
    )
