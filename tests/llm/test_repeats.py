"""Deduplication removes repeated lines, paragraphs and passages and preserves all other text."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, size

from stubline.llm.queries import deduplicated_texts
from stubline.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_words,
    sample_rows,
    random_text,
    tokenize_words,
)
from tests.support import rows as rows_of

pytestmark = pytest.mark.parallel


def remove_spans(text: str, spans) -> str:
    for span in reversed(spans):
        text = text[: span.start] + text[span.end :]
    return text


@pytest.mark.parametrize("unit, separator", [("line", "\n"), ("paragraph", "\n \n")])
def test_unit_deduplication_matches_sequential_reference(spark, unit, separator):
    rng = random.Random(1)
    units = [random_text(seed, seed % 5 + 1) for seed in range(40)]
    formatters = [str, str.capitalize, "  {}!".format]
    parts = [
        [rng.choice(formatters)(rng.choice(units)) for _ in range(6)] for _ in range(30)
    ]
    seen, expected = set(), []
    for doc_id, doc_parts in enumerate(parts):
        deduped_text = ""
        for part in [*(part + separator for part in doc_parts[:-1]), doc_parts[-1]]:
            deduped_text += part * (
                len(tokenize_words(part)) < 2 or tokenize_words(part) not in seen
            )
            seen.add(tokenize_words(part))
        expected.append((doc_id, deduped_text))
    docs = make_corpus(spark, reversed([*enumerate(map(separator.join, parts))]))
    deduped_df = remove_repeats(docs, unit=unit, min_words=2, passage_words=None)
    assert rows_of(deduped_df, "doc_id", "text") == expected


def test_removes_entire_fifty_word_passage_at_any_offset(spark):
    texts = {}
    for doc_id in range(120):
        words = (
            random_words(doc_id, doc_id % 7)
            + random_words(5000 + doc_id % 30, 50)
            + random_words(999 + doc_id, 9)
        )
        texts[doc_id] = "".join(
            w + " \n"[(i + doc_id) % 11 == 0] for i, w in enumerate(words)
        )
    for row in remove_repeats(make_corpus(spark, texts.items())).collect():
        text = texts[row.doc_id]
        assert row.text == remove_spans(text, row.removed)
        assert len(row.removed) == (row.doc_id >= 30)
        for span in row.removed:
            removed_words = tokenize_words(text[span.start : span.end])
            assert " ".join(removed_words) == random_text(5000 + row.doc_id % 30, 50)


def test_removes_long_duplicate_as_one_span_and_keeps_prefix_of_repeated_word_run(
    spark,
):
    passage = random_text(1, 600)
    docs = make_corpus(
        spark, [(1, f"first {passage}"), (2, f"second {passage}"), (3, "ha " * 5000)]
    )
    first, second, repetitive = remove_repeats(docs).orderBy("doc_id").collect()
    assert first.removed == [] and len(second.removed) == len(repetitive.removed) == 1
    assert second.text == "second "
    assert 26 <= len(repetitive.text.split()) <= 50


def test_deduplicates_short_line_blocks_and_passages_within_a_document(spark):
    short_lines = "".join(f"- {random_text(i, 6)}.\n" for i in range(12))
    passage = random_text(50, 60)
    docs = make_corpus(
        spark,
        [
            (1, short_lines),
            (2, short_lines),
            (3, f"a {passage} {passage} b {passage} c"),
        ],
    )
    actual = rows_of(remove_repeats(docs), "doc_id", "text")
    assert actual[:2] == [(1, short_lines), (2, "")]
    assert actual[2][1].split() == f"a {passage} b c".split()


def test_removes_passages_found_by_brute_force_in_sample_documents(spark, sample):
    removed = {
        row.doc_id: row.removed for row in deduplicated_texts(spark, sample).collect()
    }
    seen, n_repeated, n_missed = set(), 0, 0
    for doc_id, text in sorted(sample_rows(sample, "documents", "doc_id", "text")):
        words, starts = tokenize_words(text), [
            word.start() for word in re.finditer(r"[^\W_]+", text)
        ]
        repeat_offsets = set()
        for i in range(len(words) - 49):
            if hash(words[i : i + 50]) in seen:
                repeat_offsets.update(starts[i : i + 50])
        seen.update(hash(words[i : i + 50]) for i in range(len(words) - 49))
        n_repeated += len(repeat_offsets)
        n_missed += sum(
            not any(s.start <= offset < s.end for s in removed[doc_id])
            for offset in repeat_offsets
        )
    assert n_repeated > 10_000 and n_missed <= n_repeated / 1000


def test_lines_of_any_length_do_not_self_match(spark):
    texts = [
        "\n".join(random_text(100 * n + i, n % 40) + "." for i in range(40))
        for n in range(80)
    ]
    assert (
        remove_repeats(make_corpus(spark, enumerate(texts)))
        .filter(size("removed") > 0)
        .isEmpty()
    )


def test_rank_determines_retained_occurrence(spark):
    line = random_text(1, 25)
    docs = make_corpus(
        spark, [(None, line, "1"), (1, line, None), (2, line, "2"), (3, line, "1")]
    )
    deduped_df = remove_repeats(docs, rank=col("source").cast("int"))
    assert rows_of(deduped_df, "doc_id", "text") == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, line),
    ]


def test_removes_only_repeated_text_from_sample_documents(spark, sample):
    texts = dict(sample_rows(sample, "documents", "doc_id", "text"))

    def extract_ngrams(text: str) -> list[tuple]:
        words = tokenize_words(text)
        return [words[i : i + 20] for i in range(len(words) - 19)]

    counts = Counter(ngram for text in texts.values() for ngram in extract_ngrams(text))
    actual = deduplicated_texts(spark, sample).collect()
    assert (
        len(actual) == len(texts)
        and 50 < sum(bool(row.removed) for row in actual) < 300
    )
    for row in actual:
        text = texts[row.doc_id]
        assert row.text == remove_spans(text, row.removed)
        assert row.removed_chars == len(text) - len(row.text)
        assert all(
            counts[extract_ngrams(text[: span.end])[-1]] > 1 for span in row.removed
        )


def test_preserves_edge_case_rows(spark):
    actual = remove_repeats(make_corpus(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (i, text or "") for i, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "two words")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    actual = remove_repeats(make_corpus(spark, rows)).collect()
    assert [row.removed for row in actual] == [[]] * len(rows)
