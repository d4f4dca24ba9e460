"""Text normalization for matching names and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, rtrim


def match_key(text: Column | str) -> Column:
    """Normalize ``text`` for comparison by lowercasing it and trimming trailing spaces.

    Leading spaces, tabs, accents and nulls are preserved.
    """
    return lower(rtrim(text))


def matches_any(text: Column | str, *labels: str) -> Column:
    """Check whether ``text`` equals any of ``labels`` after normalization; null for null text."""
    return match_key(text).isin([label.rstrip(" ").lower() for label in labels])
