"""The toxicity classifier flags insults but not identity mentions. The insults here are synthetic."""

import random
from collections import Counter
from zlib import crc32

import pytest

from stubline.llm.queries import toxicity_scores
from stubline.llm.toxicity import generate_counterfactuals, drop_toxic, train_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sample_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import make_df, sample_folder

pytestmark = pytest.mark.parallel


def train(spark, examples: list[tuple], extra_labels=(), **options):
    docs = make_corpus(
        spark, [(i, text) for i, (text, _) in enumerate(examples)] + EDGE_CASE_ROWS[:-2]
    )
    labels = [*((i, label) for i, (_, label) in enumerate(examples)), *extra_labels]
    labels_df = with_colliding_columns(make_df(spark, "doc_id long, toxic int", labels))
    return train_toxicity(docs, labels_df, **options)


def scores(spark, model, *texts) -> list[float]:
    scored = make_corpus(spark, enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in sorted(scored.collect())]


def biased_examples() -> list[tuple]:
    """Return examples where one identity term appears in every toxic text and no non-toxic text."""
    rng = random.Random(1)
    insults = ["dunce", "buffoon", "nitwit", "oaf"]
    toxic = [
        (f"{random_text(i, 8)} the gay {rng.choice(insults)}", 1) for i in range(80)
    ]
    return toxic + [(f"{random_text(i, 8)} the cook", 0) for i in range(100, 400)]


def test_counterfactual_pairing_prevents_false_positive_on_identity_mention(spark):
    texts = ["she is a gay cook", "she is a tall cook", "the tall nitwit"]
    unpaired = scores(spark, train(spark, biased_examples(), pairing=0), *texts)
    assert unpaired[0] >= 0.7
    mention, neutral, insult = scores(spark, train(spark, biased_examples()), *texts)
    assert (
        mention == pytest.approx(neutral, abs=0.01) and mention < 0.1 and insult >= 0.7
    )


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    terms = [("cat", "dog", "pet"), ("red", "blue")]
    assert list(
        generate_counterfactuals("A catalogue. The red Cat, a dog!", terms)
    ) == [[" the red cat, a dog", " the blue dog, a pet", " the red pet, a cat"]]


def test_scores_full_text_and_preserves_edge_case_rows(spark):
    edge_case_labels = [
        (None, 1),
        (900, 0),
        (903, None),
        *[(905, 0)] * 2,
        (906, 0),
        (906, 1),
        (5000, 1),
    ]
    model = train(spark, biased_examples(), edge_case_labels)
    docs = make_corpus(
        spark, [*EDGE_CASE_ROWS, (1, "so it goes " * 200_000 + "NITWIT!")]
    )
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(EDGE_CASE_ROWS)
    null_score, empty_score = scores(spark, model, None, "")
    assert 0 < null_score == empty_score < 0.1


def test_accuracy_on_held_out_documents(spark):
    folder = sample_folder("sf0.1")
    labels = dict(sample_rows(folder, "labels", "doc_id", "toxic"))
    actual = toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in actual if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_empty_tables(spark):
    model = train_toxicity(
        make_corpus(spark, []), make_df(spark, "doc_id long, toxic int", [])
    )
    assert scores(spark, model, "anything", None) == [0.5, 0.5]
    assert scores(spark, model) == []
