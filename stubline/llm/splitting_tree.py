"""Random allocation of exact block quotas to shards, without shuffling the blocks.

The root of the tree holds all quotas and covers all shards. Each node assigns the left half of its
shards exactly as many blocks as they hold, and a multivariate hypergeometric sample determines how
many come from each quota. The leaf counts are therefore distributed as if all blocks had been
shuffled and split into equal shards. Sampling is hash-based and uses only built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stubline.llm.corpus import let

_LEVELS_PER_STAGE = 8
_POOL_ALLOCATIONS_TYPE = "array<struct<pool: bigint, first: bigint, count: bigint>>"


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``draws`` draws.

    ``seed`` is a bigint. Uses single-pass weighted reservoir sampling over the possible values.
    Values over ten standard deviations from the mean are too unlikely for a 53-bit draw to resolve.
    """
    mean = zeroifnull(try_divide(successes.cast("double") * draws, population))
    max_deviation = 10 * sqrt(mean) + 40
    lower = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    upper = least(successes, draws, ceil(mean + max_deviation))

    def update_sample(state: Column, k: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64(seed, k), 11) / float(1 << 53)
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        next_odds = state.chance * pmf_ratio
        sample = when(uniform < state.chance, k).otherwise(state.kept)
        return _named_struct(kept=sample, chance=next_odds / (1 + next_odds))

    return aggregate(
        sequence(lower, upper),
        _named_struct(kept=lower, chance=lit(1.0)),
        update_sample,
    ).kept


def _split_node(n_blocks: int, n_shards: int, seed: int) -> Column:
    """Split the node covering shards ``[low, high)`` into its two children."""
    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)

    def count_blocks_before(shard: Column) -> Column:
        return shard * (n_blocks // n_shards) + least(shard, lit(n_blocks % n_shards))

    def allocate_pool(state: Column, allocation: Column) -> Column:
        pool_seed = xxhash64(lit(seed), low, high, allocation.pool)

        def split_allocation(left_count: Column) -> Column:
            remainder = allocation.withField("first", allocation.first + left_count)
            return _named_struct(
                undealt=state.undealt - allocation["count"],
                wanted=state.wanted - left_count,
                left=array_append(
                    state.left, allocation.withField("count", left_count)
                ),
                right=array_append(
                    state.right,
                    remainder.withField("count", allocation["count"] - left_count),
                ),
            )

        return let(
            sample_hypergeometric(
                allocation["count"], state.undealt, state.wanted, pool_seed
            ),
            split_allocation,
        )

    def build_node(start: Column, stop: Column, allocations: Column) -> Column:
        return _named_struct(
            low=start, high=stop, shares=F.filter(allocations, lambda a: a["count"] > 0)
        )

    initial_state = _named_struct(
        undealt=count_blocks_before(high) - count_blocks_before(low),
        wanted=count_blocks_before(middle) - count_blocks_before(low),
        left=array().cast(_POOL_ALLOCATIONS_TYPE),
        right=array().cast(_POOL_ALLOCATIONS_TYPE),
    )
    return aggregate(
        "shares",
        initial_state,
        allocate_pool,
        lambda state: array(
            build_node(low, middle, state.left), build_node(middle, high, state.right)
        ),
    )


def distribute_quotas(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Distribute each ``pool``'s ``quota`` across equal shards of at most ``shard_blocks`` blocks.

    Returns ``shard, pool, draw``, where ``draw`` ranges over ``[0, quota)`` for each pool. A tree
    node is a single row with three numbers per pool, so the number of pools must be small. Tree
    levels are distributed across the cluster.
    """
    n_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(-(-n_blocks // shard_blocks), 1)
    allocation = struct("pool", lit(0), "quota")
    nodes = quotas.filter(col("quota") > 0).select(
        lit(0).cast("long").alias("low"),
        lit(n_shards).cast("long").alias("high"),
        sort_array(collect_list(allocation))
        .cast(_POOL_ALLOCATIONS_TYPE)
        .alias("shares"),
    )
    children = _split_node(n_blocks, n_shards, seed)
    parallelism = quotas.sparkSession.sparkContext.defaultParallelism
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(inline(children)).filter(col("low") < col("high"))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(1 << level, parallelism), "low")
    draws = sequence("first", col("first") + col("count") - 1)
    return nodes.select(col("low").alias("shard"), inline("shares")).select(
        "shard", "pool", explode(draws).alias("draw")
    )
