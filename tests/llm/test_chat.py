"""Test that chat windows respect the token budget and round-trip every turn, on synthetic data."""

import random
from collections import Counter, defaultdict
from hashlib import md5, sha256

import pytest
from pyspark.sql.functions import explode, length

from stubline.llm.chat import (
    SECTION_TURNS,
    TEMPLATE_TOKENS,
    format_windows,
    extract_loss_texts,
    parse_new_turns,
)
from stubline.llm.corpus import read_table
from stubline.llm.queries import compute_conversation_checksums
from tests.llm.support import sample_rows, random_text, with_colliding_columns
from tests.support import make_df, rows

pytestmark = pytest.mark.parallel


def conversations(spark, turns):
    return with_colliding_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", turns)
    )


def reference_checksums(turns: list[tuple]) -> dict:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in turns:
        role, text = role or "", text or ""
        sort_key = (
            turn is None,
            turn or 0,
            role,
            len(text),
            md5(text.encode()).digest(),
        )
        turns_by_conv[conv_id].append((sort_key, role, text))
    checksums = {}
    for conv_id, conv_turns in turns_by_conv.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        checksums[conv_id] = (
            len(conv_turns),
            transcript_hash,
            len(loss_text),
            loss_hash,
        )
    return checksums


def test_formats_conversation_into_expected_windows(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns_df = conversations(
        spark, [(1, i, role, str(i)) for i, role in enumerate(roles)]
    )
    windows = format_windows(turns_df, budget=25, history_share=0.5).withColumn(
        "loss", extract_loss_texts()
    )
    rendered = [f"<turn>{role}<text>{i}</turn>\n" for i, role in enumerate(roles)]
    assert rows(windows, "first_turn", "n_repeated", "n_tokens", "text", "loss") == [
        (0, 0, 25, "".join(rendered[:5]), ["2", "4"]),
        (5, 3, 25, "".join([rendered[0], *rendered[3:]]), ["6"]),
    ]


@pytest.mark.parametrize(
    "budget, history_turns", [(1, 2), (40, 0), (60, 3), (10**6, 2)]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, budget, history_turns):
    rng = random.Random(budget)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<text>",
        "\\",
        "<",
        "turn>",
        "$1",
        "\n",
        " ok",
        "\U0001f600",
    ]
    roles = ["system", "user", "assistant", "assistant", None, "x<text>\\"]
    turns = [
        (
            conv_id,
            rng.choice([None, *range(-3, 30)]),
            rng.choice(roles),
            "".join(parts) or None,
        )
        for conv_id in [None, *range(30)]
        for parts in (
            rng.choices(fragments, k=rng.randrange(7))
            for _ in range(rng.randint(1, 12))
        )
    ]
    turns += [
        *turns[:5],
        (50, 0, "assistant", random_text(1, 100_000)),
        (51, 0, "system", "alone"),
    ]
    options = {"budget": budget, "history_turns": history_turns}
    actual = compute_conversation_checksums(
        conversations(spark, turns), **options
    ).collect()
    assert {row.conv_id: row[1:5] for row in actual} == reference_checksums(turns)


def test_long_conversation_respects_budget_and_repeats_system_turn(spark):
    rng = random.Random(3)
    texts = [
        "s" * 10,
        *("x" * rng.choice([1, 5, 20, 50, 80, 120]) for _ in range(3000)),
    ]
    roles = ["system", *["user", "assistant"] * 1500]
    turns_df = conversations(
        spark, [(1, 7 * i, *message) for i, message in enumerate(zip(roles, texts))]
    )
    windows = format_windows(turns_df, budget=100, tokens=length("text"))
    actual = (
        windows.withColumn("new", parse_new_turns()).orderBy("first_turn").collect()
    )
    assert [turn.text for window in actual for turn in window.new] == texts
    assert {window.n_repeated for window in actual[1:]} == {1, 2, 3}
    for window in actual[1:]:
        first_turn = window.first_turn
        window_texts = texts[
            first_turn - window.n_repeated + 1 : first_turn + len(window.new)
        ]
        assert window.text.startswith(f"<turn>system<text>{texts[0]}</turn>\n")
        assert window.n_tokens == sum(
            len(text) + TEMPLATE_TOKENS for text in [texts[0], *window_texts]
        )
        assert window.n_tokens <= 100 or window_texts == ["x" * 120]


def test_section_size_is_bounded_for_any_turn_numbering(spark):
    num_turns = 2 * SECTION_TURNS + 50
    numberings = {
        1: range(num_turns),
        2: range(10**12, 10**12 + 999 * num_turns, 999),
        3: [5] * num_turns,
        None: [None] * num_turns,
        **{10 + offset: range(SECTION_TURNS + offset) for offset in (-1, 0, 1)},
    }
    turns = [
        (
            conv_id,
            turn,
            ["assistant", "user"][i % 2] if i else "system",
            f"say {i % 3000}",
        )
        for conv_id, turn_numbers in numberings.items()
        for i, turn in enumerate(turn_numbers)
    ]
    turns_df = conversations(spark, turns)
    actual = compute_conversation_checksums(turns_df, budget=60).collect()
    assert {row.conv_id: row[1:5] for row in actual} == reference_checksums(turns)
    parsed_turns = format_windows(turns_df, budget=60).select(
        "conv_id", "section", explode(parse_new_turns())
    )
    assert (
        max(Counter(row[:2] for row in parsed_turns.collect()).values())
        < SECTION_TURNS + 10
    )


def test_sample_conversations_round_trip(spark, sample):
    turns = sample_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    actual = compute_conversation_checksums(
        read_table(spark, sample, "conversations")
    ).collect()
    assert {row.conv_id: row[1:5] for row in actual} == reference_checksums(turns)


def test_empty_table_and_invalid_options(spark):
    assert format_windows(conversations(spark, [])).collect() == []
    with pytest.raises(ValueError, match="history_share"):
        format_windows(conversations(spark, []), history_share=1)
