"""Tests for single-edit matching: correctness under hash collisions and cost on long strings."""

from pyspark.sql.functions import lit

from stubline.operators import edits
from tests.support import make_df, rows


def test_matches_are_correct_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(edits, "_gap_hashes", lambda _: (lit(0), lit(0)))
    probes_df = make_df(
        spark, "id long, text string", enumerate(["ana", "bob", "", "zzz"])
    )
    stored_df = make_df(
        spark, "id long, text string", enumerate(["anna", "an", "ada", "obb", "é"], 10)
    )
    matches_df = edits.one_edit_matches(probes_df, stored_df)
    assert rows(matches_df, "id", "matches", "lowest") == [(0, 3, 10), (2, 1, 14)]


def test_repeated_character_run_yields_one_signature(spark):
    texts_df = make_df(
        spark, "id long, text string", enumerate(["a" * 5000, "a" * 5001, "b" * 5000])
    )
    signatures_df = edits.shared_edit_signatures(texts_df, "text", across="id")
    assert rows(signatures_df, "id", "gap.left", "gap.right") == [
        (0, "", "a" * 5000),
        (1, "", "a" * 5000),
    ]
