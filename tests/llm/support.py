"""Small corpora for the tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
COLLIDING_COLUMNS = """key row fingerprint digest rank start end spans score size label words n_words kept
rule holder target shard offset place position tokens window count _block""".split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words, varied enough that word sequences do not repeat by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéghiklmnorstuß", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


# Nulls, blanks, special characters, duplicate rows, a duplicate id, extreme ids and very long texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "İstanbul ÉCOLE\xa0naïve 漢字 \U0001f600 \x00 end\n\n"),
    (905, random_text(905, 30)),
    (905, random_text(905, 30)),
    (906, random_text(906, 30)),
    (906, random_text(907, 30)),
    (None, random_text(908, 30)),
    (None, None),
    (-(2**63), random_text(909, 5)),
    (2**63 - 1, random_text(910, 5)),
    (911, random_text(911, 170_000)),
    (912, "z" * 200_000),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit(name) for name in [*COLLIDING_COLUMNS, "odd.name"]}
    )


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``doc_id, text`` and optionally ``source``, plus colliding columns."""
    return with_colliding_columns(
        make_df(spark, "doc_id long, text string, source string", rows).coalesce(3)
    )


def sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def ascii_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def tokenize_words(text: str) -> tuple[str, ...]:
    """Split text into lowercase alphanumeric tokens."""
    return tuple(re.findall(r"[^\W_]+", text.lower()))
