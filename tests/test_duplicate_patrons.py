"""Tests for duplicate detection cost and recall when patrons share a birth date and first name."""

import random
from datetime import date
from itertools import product

import pytest

from stubline.catalog import get_reference_sql
from stubline.plans.names import duplicate_patron_groups
from tests.support import assert_matches_sql, rows

pytestmark = pytest.mark.parallel

# All names below are synthetic test data.
BIRTH_DATE = date(1980, 1, 1)


def test_non_duplicates_sharing_a_blocking_key_are_not_materialized(
    spark, database, writes
):
    distinct_patrons = [
        (n, f"First {n // 5}", "abcde"[n % 5] * 8, BIRTH_DATE) for n in range(2000)
    ]
    source = database(
        patron=[*distinct_patrons, (5000, "first 0", "Aaaaaaab", BIRTH_DATE)]
    )
    recorded_writes = writes(spark)
    assert rows(duplicate_patron_groups(spark, source)) == [(0, 0, 2), (5000, 0, 2)]
    assert sum(write.rows for write in recorded_writes) < 100


def test_finds_duplicates_across_block_sizes_and_name_lengths(spark, database):
    rng = random.Random(13)
    short_names = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("aé🎪", repeat=size)
    ]
    blocks = [*product(short_names, repeat=2), ("x" * 300, "x" * 299 + "y", "x")]
    blocks += [
        ["".join(rng.choices("abcé🎪", k=4)) for _ in range(n)] for n in (63, 64, 65)
    ]
    names = [
        (f"First {n}", last_name)
        for n, block in enumerate(blocks)
        for last_name in block
    ]
    source = database(patron=[(n, *name, BIRTH_DATE) for n, name in enumerate(names)])
    duplicates_df = duplicate_patron_groups(spark, source)
    assert_matches_sql(
        duplicates_df, source, get_reference_sql(duplicate_patron_groups)
    )
