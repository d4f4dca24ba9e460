"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus
tables. Every stage except the last returns rows of ``docs`` with the columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from stubline.llm.corpus import read_table
from stubline.llm.decontamination import drop_contaminated
from stubline.llm.mixing import assign_cyclic_weights, mix_sources
from stubline.llm.queries import SOURCE_WEIGHTS, write_and_index_tokens, toxicity_model
from stubline.llm.simhash import drop_near_duplicates
from stubline.llm.toxicity import drop_toxic
from stubline.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids to shard files and return an index of the written rows."""
    return write_and_index_tokens(docs, out_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` in order on the documents, materializing intermediate results as Parquet.

    Token files are written to ``<out_dir>/tokens``, by default under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (_, write_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, out_dir)
