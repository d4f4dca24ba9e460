"""Mix sources by target weight into shards that each approximate a random sample of the mix.

Each source's documents are shuffled and read, for multiple epochs if needed, until its target is
met. That stream is split into blocks with a fixed word count, giving the source an exact block
quota. :mod:`.splitting_tree` distributes the quotas across shards. Each shard receives a disjoint
set of permuted blocks and shuffles their documents locally.

All logic uses built-in Spark expressions and all randomness is hash-based, so reruns are
deterministic. Planning uses only ids and sizes, and each source is distributed over 4,096 buckets
regardless of its size.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    shiftright,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stubline.llm.corpus import (
    WORD_PATTERN,
    distinct_documents,
    document_key,
    sanitized_text,
)
from stubline.llm.splitting_tree import distribute_quotas
from stubline.operators.joins import attach_null_safe
from stubline.operators.ranking import with_row_number
from stubline.operators.running import with_prefix_sums
from stubline.sources.scratch import materialize

_BUCKET_BITS = 12

# Number of block pools distributed by the splitting tree. With more sources than pools, sources
# share a pool and their blocks are permuted together.
_NUM_POOLS = 256

# A prime larger than any quota, so that multiplying by it permutes a pool's blocks.
_STRIDE = (1 << 61) - 1


def _key() -> Column:
    return document_key().withField("source", col("source")).alias("key")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = lit([float(weight) for weight in weights])[
        (col("place") - 1) % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate ``target`` word counts by ``weight``, redistributing any excess over the epoch cap."""
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = capacity <= weight * scale
        remaining = share * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(capacity, weight * scale))
        scale = next_scale


def _summarize_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``weight`` and ``source_number``."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = attach_null_safe(source_sizes, source_weights, "source").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    return materialize(
        with_row_number(sources, [asc_nulls_last("source")], "source_number")
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's block ``quota``, its ``pool`` and its ``first_block`` within that pool."""
    pool_window = Window.partitionBy("pool").orderBy("source_number")
    return (
        sources.withColumn("quota", F.ceil(col("target") / block_words))
        .withColumn("pool", col("source_number") % _NUM_POOLS)
        .withColumn("first_block", F.sum("quota").over(pool_window) - col("quota"))
    )


def _assign_block_shards(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each ``pool``."""
    quotas = sources.groupBy("pool").agg(F.sum("quota").alias("quota"))
    strided_index = col("draw").cast("decimal(18)") * _STRIDE + xxhash64(
        lit(seed), "pool"
    )
    return (
        distribute_quotas(quotas, shard_blocks, seed)
        .join(broadcast(quotas), "pool")
        .select(
            "pool", pmod(strided_index, "quota").cast("long").alias("block"), "shard"
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Compute which ``shards`` receive a copy of each row of ``docs`` (``doc_id, text, source``).

    A fraction ``share`` of the total word count is allocated to sources by ``weights``
    (``source, weight``). Each ``target`` is capped at ``max_epochs`` times its ``source_size``, and
    the excess is redistributed to the other sources by weight. A source's sampled word count is
    within half a document of its target, and its documents' copy counts differ by at most one. Also
    returns each row's ``key``, ``doc_id``, ``source`` and ``size`` in words.

    Null text has size 0, and a null source is treated like any other. Sources with no positive
    weight or no words contribute nothing. Duplicate rows are treated as separate documents.
    """
    word_count = (
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize(docs.select(_key(), "source", word_count))
    targets = _with_targets(_summarize_sources(doc_sizes, weights), share, max_epochs)
    sources = materialize(_with_quotas(targets, block_words))

    sort_hash = xxhash64(lit(seed), "key")
    bucket = shiftright(sort_hash, 64 - _BUCKET_BITS)
    increments = {"place": lit(1), "offset": col("size")}
    doc_offsets = with_prefix_sums(
        doc_sizes, col("source"), bucket, [sort_hash, "key"], **increments
    )

    # A copy is sampled if its midpoint is below the target, and is assigned to the midpoint's block.
    midpoints = transform(
        sequence(lit(0), lit(ceil(max_epochs))),
        lambda epoch: epoch * col("source_size") + col("offset") + col("size") / 2,
    )
    sampled = F.filter(midpoints, lambda midpoint: midpoint < col("target"))
    blocks = transform(
        sampled, lambda midpoint: col("first_block") + floor(midpoint / block_words)
    )
    block_shards = materialize(_assign_block_shards(sources, shard_blocks, seed))
    return (
        attach_null_safe(doc_offsets, sources, "source")
        .withColumn("block", explode_outer(blocks))
        .join(block_shards, ["pool", "block"], "left")
        .groupBy("key", "place", "size", "source_size", "target")
        .agg(sort_array(collect_list("shard")).alias("shards"))
        .select(
            "key", "key.doc_id", "key.source", "size", "source_size", "target", "shards"
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    shard_column: str | None = None,
    seed: int = 42,
    **options,
) -> DataFrame:
    """Resample the rows of ``docs`` according to :func:`plan_mix` with the given ``options``.

    Each shard's rows are colocated in one partition, in random order. If ``shard_column`` is set,
    the shard id is added under that name so the output can be partitioned by it on write.
    """
    copies = plan_mix(docs, weights, seed=seed, **options).select(
        "key", posexplode("shards").alias("copy", "shard")
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_cols = [col("shard").alias(shard_column)] if shard_column else []
    return (
        distinct_documents(docs, _key())
        .join(materialize(copies), "key")
        .repartitionById(num_partitions, col("shard").cast("int"))
        .sortWithinPartitions("shard", xxhash64(lit(seed), "shard", "key", "copy"))
        .select("row.*", *shard_cols)
    )
