"""Test secret span detection and classification. All credentials are fake and grant no access."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from stubline.llm.credentials import scan_secrets
from stubline.llm.queries import secret_summary
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sample_rows

pytestmark = pytest.mark.parallel

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def scan(spark, rows):
    return scan_secrets(
        make_corpus(spark, rows), repository="doc_id", owner="source"
    ).collect()


def test_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"=: \"'\n\U0001f600é",
        "token",
        "Token=",
        "API_KEY: ",
        "AKIA",
        "Q7" * 4,
        "0af3" * 3,
    ]
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(400)]
    rows += [*EDGE_CASE_ROWS, *rows[:20], (None, rows[3][1])]
    rows += [(1, "a" * 10**5), (2, "token=abc123 " * 9000)]
    expected = Counter((doc_id, reference_spans(text)) for doc_id, text in rows)
    actual = Counter(
        (row.doc_id, tuple(s[:3] for s in row.secrets)) for row in scan(spark, rows)
    )
    assert actual == expected
    assert len({kind for _, spans in expected for kind, *_ in spans}) == 3


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    rows = [
        *((i, "token = tut0rialKey77", f"owner {i % 3}") for i in range(6)),
        *((i, "token = 0wnedByOne55x", "busy owner") for i in range(10, 40)),
        *[(50, "token = r3peatedRow9q", None)] * 9,
        (60, "password: changeme1", "owner 0"),
        (61, "password: aaaaaaa1", "owner 0"),
    ]
    actual = {row.doc_id: row.secrets[0] for row in scan(spark, rows)}
    assert [actual[doc_id][-3:] for doc_id in (0, 10, 50, 60, 61)] == [
        (6, 3, "example"),
        (30, 1, "live"),
        (1, 1, "live"),
        (1, 1, "placeholder"),
        (1, 1, "placeholder"),
    ]
    assert actual[0].digest == sha256(b"tut0rialKey77").hexdigest()


def test_additional_secret_kinds_are_reported_only_if_live(spark):
    body = "MadeUp0For1Tests2Only3Qz"
    secrets = {
        "vendor": f"ghp_{body}",
        "jwt": f"eyJ{body}.eyJ{body}.{body}",
        "url": f"://admin:{body}@",
        "private_key": f"PRIVATE KEY-----\n{body * 3}\n-----END",
    }
    rows = [(i, f"see {secret} here", "a") for i, secret in enumerate(secrets.values())]
    rows += [(i, f"ghp_{body[::-1]}", f"owner {i}") for i in range(10, 16)]
    texts = {doc_id: text for doc_id, text, _ in rows}
    actual = {
        s.kind: texts[r.doc_id][s.start : s.end]
        for r in scan(spark, rows)
        for s in r.secrets
    }
    assert actual == secrets


def test_sample_document_summary_matches_reference(spark, sample):
    texts = dict(sample_rows(sample, "documents", "doc_id", "text"))
    actual = secret_summary(spark, sample).collect()
    assert len(actual) == len(texts) and any(row.live_spans for row in actual)
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        assert row[1:6] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_empty_table(spark):
    assert scan(spark, []) == []
