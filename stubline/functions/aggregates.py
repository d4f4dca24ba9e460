"""Aggregate functions that are not built into Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))
