"""Decontamination detects verbatim and edited copies of benchmark items and ignores common phrases."""

import numpy as np
import pytest

from stubline.llm.alignment import find_best_alignments
from stubline.llm.batches import lengths_to_offsets
from stubline.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from stubline.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_words,
    sample_rows,
    random_text,
    with_colliding_columns,
    tokenize_words,
)
from tests.support import make_df, rows

pytestmark = pytest.mark.parallel


def benchmark(spark, items):
    return with_colliding_columns(make_df(spark, "item_id long, text string", items))


def reference_score(item, passage) -> int:
    best, prev_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal = prev_row[i] + (2 if word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[-1] - 1))
        best, prev_row = max(best, *row), row
    return best


def test_alignment_scores_match_smith_waterman_reference():
    rng = np.random.default_rng(1)
    items, passages = (
        [rng.integers(0, 4, n) for n in rng.integers(1, 40, 200)] for _ in range(2)
    )
    packed = [
        (np.concatenate(seqs), lengths_to_offsets([*map(len, seqs)]))
        for seqs in (items, passages)
    ]
    for item, passage, (score, start, end) in zip(
        items, passages, find_best_alignments(*packed).T
    ):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


def test_edited_copy_scores_match_full_document_alignment(spark):
    item = random_words(1, 40)
    copies = [
        item,
        [f"«{word.capitalize()}»," if word[0] != "ß" else word for word in item],
        [word if i % 5 else "other" for i, word in enumerate(item)],
        [word for i, word in enumerate(item) if i % 6],
        [f"{word} well" if i % 7 == 0 else word for i, word in enumerate(item)],
        item[20:] + item[:20],
        item[5:19],
    ]
    negatives = [item[:6], item[::-1], random_words(2, 40)]
    texts = [
        " ".join([*random_words(100 + i, 70 * i), *words, *random_words(200 + i, 30)])
        for i, words in enumerate(copies + negatives)
    ]
    leaks_df = find_leaks(
        make_corpus(spark, enumerate(texts)), benchmark(spark, [(8, " ".join(item))])
    )
    leaks = rows(
        leaks_df,
        "key.doc_id",
        "score",
        "item_id",
        "similarity",
        "start_word",
        "end_word",
    )
    scores = [
        reference_score(item, tokenize_words(text)) for text in texts[: len(copies)]
    ]
    assert [leak[:2] for leak in leaks] == list(enumerate(scores))
    assert leaks[1][2:] == (8, 1.0, 70, 110)


def test_ignores_common_phrases_but_detects_heavily_duplicated_items(spark):
    phrase = "which of the following"
    leaked = random_text(1, 30)
    items = benchmark(spark, [(1, f"{phrase} {random_text(2, 20)}"), (2, leaked)])
    texts = [
        f"{random_text(i + 9, 3)} {[phrase, leaked][i % 2]} {i}" for i in range(400)
    ]
    low_thresholds = {"min_similarity": 0, "min_words": 4}
    leaks_df = find_leaks(make_corpus(spark, enumerate(texts)), items, **low_thresholds)
    assert rows(leaks_df, "key.doc_id", "item_id") == [(i, 2) for i in range(1, 400, 2)]


def test_detects_excerpt_with_many_edited_copies(spark):
    # Synthetic data: every copy except the first has one word replaced with a unique word.
    item = random_words(1, 40)
    copies = [item[5:23] for _ in range(1500)]
    for i, words in enumerate(copies[1:]):
        words[i % 18] = f"edit{i}"
    docs = make_corpus(spark, enumerate(map(" ".join, copies)))
    leaks_df = find_leaks(docs, benchmark(spark, [(1, " ".join(item))]))
    scores = [reference_score(item, words) for words in copies]
    assert rows(leaks_df, "key.doc_id", "score") == list(enumerate(scores))


def test_flags_shared_phrases_only_in_sequences_rare_across_items(spark):
    # Synthetic data: three phrases each prefix 70 items, and one item combines two of the phrases.
    heading = random_words(1, 15)
    line = random_words(2, 13)
    prefixes = [line, *[heading, line[:9], line[5:]] * 70]
    items = [
        (i, " ".join(words + random_words(i + 9, 30)))
        for i, words in enumerate(prefixes)
    ]
    docs = make_corpus(
        spark, enumerate([" ".join(heading), " ".join(line), items[1][1]])
    )
    leaks_df = find_leaks(docs, benchmark(spark, items))
    assert rows(leaks_df, "key.doc_id", "item_id") == [(1, 0), (2, 1)]


def test_edge_case_rows_and_items(spark):
    suffix = " ".join(random_words(911, 170_000)[-20:])
    items = [(1, None), (2, ""), (3, "one"), (4, suffix), (None, random_text(908, 30))]
    items += [(5, random_text(905, 30))] * 2 + [(6, random_text(907, 30))]
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    benchmark_df = benchmark(spark, items)
    report = build_contamination_report(docs, benchmark_df).collect()
    assert len(report) == len(EDGE_CASE_ROWS)
    flagged = sorted(
        (str(r.doc_id), r.n_items, r.item_id) for r in report if r.contaminated
    )
    assert flagged == [
        *[("905", 1, 5)] * 2,
        ("906", 1, 6),
        ("911", 1, 4),
        ("None", 1, None),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (
        clean_df.columns == docs.columns and clean_df.count() == len(EDGE_CASE_ROWS) - 5
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    items = [
        " ".join(tokenize_words(text))
        for (text,) in sample_rows(sample, "benchmark", "text")
    ]
    texts = sample_rows(sample, "documents", "doc_id", "text")
    docs = [(doc_id, " ".join(tokenize_words(text))) for doc_id, text in texts]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(leaked for _, leaked in expected)
    assert rows(benchmark_leaks(spark, sample), "doc_id", "contaminated") == sorted(
        expected
    )


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_empty_tables(spark, n_docs, n_items):
    row = [(1, random_text(1, 30))]
    report = build_contamination_report(
        make_corpus(spark, row * n_docs), benchmark(spark, row * n_items)
    )
    assert rows(report, "contaminated") == [(False,)] * n_docs
