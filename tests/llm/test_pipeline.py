"""Tests for each stage of the corpus pipeline. The insults and benchmark item here are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stubline.llm import queries
from stubline.llm.corpus import read_table
from stubline.sources.scratch import materialize
from tests.llm.support import random_text

pytestmark = pytest.mark.parallel

BENCHMARK_ITEM = random_text(5000, 30)
CLEAN_DOCS = {doc_id: random_text(doc_id, 60) for doc_id in range(60)} | {
    60: random_text(60, 3000),
    61: None,
}
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 60)} buffoon" for doc_id in range(100, 120)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: CLEAN_DOCS[60] + " more", 202: ""}
CONTAMINATED_DOCS = {300: f"{random_text(300, 50)} {BENCHMARK_ITEM}"}


def write_corpus(folder: str, texts: dict) -> str:
    long_type, string_type = pa.int64(), pa.string()
    labelled_ids = [doc_id for doc_id in texts if doc_id < 115]
    tables = {
        "documents": {
            "doc_id": pa.array(texts.keys(), long_type),
            "text": pa.array(texts.values(), string_type),
            "source": pa.array(
                [["a", "b", None][doc_id % 3] for doc_id in texts], string_type
            ),
            "key": pa.nulls(len(texts), long_type),
        },
        "labels": {
            "doc_id": pa.array(labelled_ids, long_type),
            "toxic": pa.array(
                [int(doc_id in TOXIC_DOCS) for doc_id in labelled_ids], long_type
            ),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    Path(folder).mkdir()
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    return folder


def test_each_stage_removes_only_expected_documents(spark, out):
    remaining = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    docs = read_table(spark, write_corpus(out, remaining), "documents")
    *filters, (_, mix), (_, encode) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filters, [TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS], strict=True
    ):
        docs = materialize(stage(spark, docs, out))
        remaining = {
            doc_id: text for doc_id, text in remaining.items() if doc_id not in removed
        }
        assert Counter(row[:2] for row in docs.collect()) == Counter(remaining.items())
    mixed = materialize(mix(spark, docs, out))
    assert mixed.columns == ["doc_id", "text", "source", "key"]
    copy_counts = Counter(row.doc_id for row in mixed.collect())
    assert copy_counts.keys() <= CLEAN_DOCS.keys() and copy_counts != Counter(
        CLEAN_DOCS.keys()
    )
    assert (
        Counter(row.doc_id for row in encode(spark, mixed, out).collect())
        == copy_counts
    )


def test_pipeline_handles_empty_corpus(spark, out):
    assert corpus_pipeline.run(spark, write_corpus(out, {})).collect() == []


@pytest.mark.parametrize("report", [queries.quality_verdicts, queries.toxicity_scores])
def test_scoring_uses_single_scan_without_shuffle(spark, sample, report):
    plan = report(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("FileScan") == 1
    assert plan.count("Python") == (report is queries.toxicity_scores)
