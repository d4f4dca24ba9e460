"""Quality statistics match reference counts, and learned rules generalize to held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest

from stubline.llm.corpus import read_table
from stubline.llm.decision_list import Condition, learn_rules
from stubline.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules
from stubline.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_words,
    make_corpus,
    sample_rows,
    random_text,
)
from tests.support import make_df, rows

pytestmark = pytest.mark.parallel

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_on_repetitive_and_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "\n", " \n", "\U0001f600#\r\n"]
    synthetic_rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(150)]
    texts = [
        *synthetic_rows,
        *EDGE_CASE_ROWS,
        (1, "a " * 8),
        (2, "a " * 9),
        (3, "so on " * 50_000),
    ]
    actual = (
        evaluate_quality(make_corpus(spark, texts), [])
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        reference_counts(*row) for row in texts
    )


def test_verdicts_on_sample_documents(spark, sample):
    actual = quality_verdicts(spark, sample).collect()
    texts = sample_rows(sample, "documents", "doc_id", "text")
    assert sorted(row[:7] for row in actual) == sorted(
        reference_counts(*row) for row in texts
    )
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in actual)


def test_rules_generalize_to_held_out_documents(spark, sample):
    docs, labels = (
        read_table(spark, sample, table) for table in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 != 0"))
    evaluated_df = evaluate_quality(docs, rules).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    confusion_matrix = Counter(
        rows(evaluated_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_rule_learning_finds_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(2)
    x, y, z, noise = rng.random((4, 3000))
    targets = ((x > 0.7) & (y < 0.4) | (z > 0.9)) ^ (rng.random(3000) < 0.01)
    examples = list(zip(x, y, z, noise, targets))
    feature_names = ["x", "y", "z", "noise"]
    rules = learn_rules(examples, feature_names)
    rounded_rules = [
        sorted((c.statistic, c.above, round(c.threshold, 1)) for c in rule)
        for rule in rules
    ]
    assert sorted(rounded_rules) == [
        [("x", True, 0.7), ("y", False, 0.4)],
        [("z", True, 0.9)],
    ]
    assert learn_rules(examples[::-1], feature_names) == rules


def test_reports_first_matching_rule_and_drops_row(spark):
    rules = [
        (
            Condition("symbols_per_word", True, 0.5),
            Condition("capital_share", False, 0.1),
        ),
        (Condition("symbols_per_word", True, 0.2),),
    ]
    clean_text = random_text(1, 30)
    symbol_text = clean_text.replace(" ", "# ")
    docs = make_corpus(
        spark, [(1, clean_text), (2, symbol_text), (3, symbol_text.upper()), (4, None)]
    )
    assert rows(evaluate_quality(docs, rules), "doc_id", "kept", "rule") == [
        (1, True, None),
        (2, False, "symbols_per_word > 0.5 and capital_share <= 0.1"),
        (3, False, "symbols_per_word > 0.2"),
        (4, False, None),
    ]
    assert (
        drop_low_quality(docs, rules).collect() == docs.filter("doc_id = 1").collect()
    )


@pytest.mark.parametrize(
    "labels", [[], [(905, None), (None, 0), (906, 0), (906, 1)], [(905, 0)]]
)
def test_learns_no_rules_from_too_few_valid_labels(spark, labels):
    labels_df = make_df(spark, "doc_id long, quality int", labels)
    assert learn_quality_rules(make_corpus(spark, EDGE_CASE_ROWS[:-2]), labels_df) == []


def test_empty_table(spark):
    assert evaluate_quality(make_corpus(spark, []), []).collect() == []
