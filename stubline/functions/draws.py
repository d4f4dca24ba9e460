"""Deterministic, hash-based random values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def uniform_draw(
    key: Column | str, max_value: Column | int, seed: int, stream: str
) -> Column:
    """Hash ``key`` to a uniformly distributed integer from 1 to ``max_value`` inclusive.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Draws with
    different ``stream`` names are independent.
    """
    return pmod(xxhash64(lit(seed), lit(stream), key), lit(max_value)) + 1
