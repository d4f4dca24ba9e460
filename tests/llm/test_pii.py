"""Tests for the PII regex patterns, CRF and tagger. All personal data here is synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from stubline.llm.crf import PackedSequences, Crf
from stubline.llm.pii import find_personal_data, find_pattern_spans, train_tagger
from stubline.llm.queries import summarize_personal_data
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text
from tests.support import make_df

pytestmark = pytest.mark.parallel

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def plain_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub(r"[^0-9]", "", value)

    def passes_luhn(number: str) -> bool:
        doubled = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, p, is_valid in patterns
        for m in re.finditer(p, text)
        if is_valid(m[0])
    ]


def labelled(seed: int) -> tuple[str, list[dict]]:
    rng = random.Random(seed)
    name = random_text(seed + 1, 2).title()
    kind, honorific, template = rng.choice(
        [
            ("name", "Dr. ", name),
            ("national_id", "", "###-##-####"),
            ("phone", "", "(###) ###-####"),
            (None, "", name),
            (None, "", rng.choice(["####", "####-####", "#.#"])),
        ]
    )
    prefix = f"{random_text(seed, rng.randint(0, 6))} {honorific}"
    value = re.sub("#", lambda _: str(rng.randrange(10)), template)
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return (
        f"{prefix}{value}{rng.choice(['', ',', '.'])} {random_text(-seed, rng.randint(0, 6))}",
        spans,
    )


def examples(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("a b", [None, {"kind": None, "start": 0, "end": 1}]),
    ]
    return make_df(spark, EXAMPLE_SCHEMA, [*map(labelled, range(300)), *edge_cases])


def test_pattern_spans_match_reference():
    rng = random.Random(1)
    fragments = [
        *"..--  @+()a\n",
        "1",
        "007",
        "255",
        "256",
        "é",
        "x.y",
        "4111111111111111",
        "1.2.3",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(4000)]
    assert [find_pattern_spans(text) for text in texts] == (
        expected := [*map(plain_spans, texts)]
    )
    assert len({kind for spans in expected for kind, *_ in spans}) == 4


def test_long_character_runs_scan_in_linear_time():
    assert find_pattern_spans("a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1") == []


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 1, 5, 2, 5])
    sequences = PackedSequences(
        rng.integers(0, 3, lengths.sum()), lengths, [["a"], ["b"], ["a", "c"]]
    )
    model = Crf(
        {"a": 0, "b": 1, "c": 2}, rng.normal(size=(5, 3, 3)), rng.normal(size=(3, 3))
    )
    inverse_order = np.argsort(sequences.order)
    emissions = model.emissions(sequences)[inverse_order]
    marginals = model.marginals(sequences)[0][inverse_order]
    decoded = model.viterbi(sequences)
    for tokens in filter(len, np.split(np.arange(lengths.sum()), lengths.cumsum())):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        transitions = model.transitions[paths[:, :-1], paths[:, 1:]]
        weights = np.exp(emissions[tokens, paths].sum(axis=1) + transitions.sum(axis=1))
        assert decoded[tokens].tolist() == paths[weights.argmax()].tolist()
        assert np.allclose(
            marginals[tokens],
            [np.bincount(tags, weights) / weights.sum() for tags in paths.T],
        )


def test_tagger_accuracy_on_held_out_sentences(spark):
    held_out = {seed: labelled(seed) for seed in range(1000, 1300)}
    docs = make_corpus(spark, [(seed, text) for seed, (text, _) in held_out.items()])
    actual = find_personal_data(docs, train_tagger(examples(spark))).collect()
    is_correct = [
        [span[:3] for span in row.spans]
        == [tuple(span.values()) for span in held_out[row.doc_id][1]]
        for row in actual
    ]
    assert np.mean(is_correct) >= 0.97


def test_combines_and_redacts_tagger_and_pattern_spans(spark):
    text = "\U0001f600 ask Dr. Ada Quill, or +1 (555) 010-9999 now\n"
    text += "mail a@b.example, id 123-45-6789."
    docs = make_corpus(spark, [(1, text)])
    (row,) = find_personal_data(
        docs, train_tagger(examples(spark)), redact=True
    ).collect()
    assert [
        (span.kind, text[span.start : span.end], span.learned) for span in row.spans
    ] == [
        ("email", "a@b.example", False),
        ("phone", "+1 (555) 010-9999", False),
        ("name", "Ada Quill", True),
        ("national_id", "123-45-6789", True),
    ]
    assert (
        row.text
        == "\U0001f600 ask Dr. [NAME], or [PHONE] now\nmail [EMAIL], id [NATIONAL_ID]."
    )


def test_summarizes_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "at 10.0.0.1 or 4111 1111 1111 1111 and 123-45-6789 too"),
    ]
    pattern_spans = "ip:3:11,card:15:34"
    expected = [
        (doc_id, 0, 0, 0, 0, sha256().hexdigest(), "") for doc_id, _ in EDGE_CASE_ROWS
    ]
    expected.append(
        (
            1,
            0,
            1,
            1,
            0,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},national_id:39:50",
        )
    )
    actual = summarize_personal_data(
        make_corpus(spark, rows), examples(spark)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_tables(spark):
    untrained = train_tagger(make_df(spark, EXAMPLE_SCHEMA, []))
    assert find_personal_data(make_corpus(spark, []), untrained).collect() == []
    (row,) = find_personal_data(
        make_corpus(spark, [(1, "Dr. Ada a@b.example")]), untrained
    ).collect()
    assert [span.kind for span in row.spans] == ["email"]
