import random

import numpy as np
import pyarrow as pa
import pytest

from geomart.llm import convolution
from geomart.llm.convolution import predict_logits, train_network
from geomart.llm.logistic import logit
from geomart.llm.toxicity import (
    find_best_threshold,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from geomart.session import create_small_df
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_row_counts

# Nonsense words used as placeholders for real insults.
INSULTS = ["zorblax", "quuxwit", "fnordle", "grummox"]


def make_labelled_rows(seed: int, count: int) -> list[tuple]:
    """Generate document rows, inserting insults into those whose ID is a multiple of four."""
    rng, rows = random.Random(seed), []
    for n in range(count):
        lang = rng.choice(list(SYLLABLES))
        words = random_text(rng, rng.randint(5, 60), lang).split()
        for _ in range(rng.randint(1, 3) * (n % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((n, " ".join(words), lang))
    return rows


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (902, 0),
        (904, 0),
        (5000, 1),
    ]
    docs_df = with_colliding_columns(
        make_documents_df(spark, make_labelled_rows(0, 600) + edge_case_rows())
    )
    return fit_toxicity(docs_df, make_labels_df(spark, labels), texts_per_label=300)


def test_classifies_unseen_documents_in_every_language(spark, model):
    scored_rows = score_toxicity(
        make_documents_df(spark, make_labelled_rows(1, 400)), model
    ).collect()
    assert (
        np.mean([row.rejected == (row.doc_id % 4 == 0) for row in scored_rows]) >= 0.98
    )
    assert set(model.thresholds) == set(SYLLABLES)
    assert all(row.threshold == model.thresholds[row.lang] for row in scored_rows)


def test_detects_insults_at_end_of_long_text_regardless_of_case_and_punctuation(
    spark, model
):
    text = random_text(random.Random(2), 100_000)
    docs_df = make_documents_df(spark, [(1, text), (2, f"{text} «ZORBLAX», fnordles!")])
    assert collect_row_counts(drop_toxic(docs_df, model), "doc_id") == {(1,): 1}


@pytest.mark.parametrize("words_at_once", [1, 3, 1000])
def test_scores_are_independent_of_batching(model, monkeypatch, words_at_once):
    texts = ["", "zorblax", "", "ka", "fnordle ka lo", "mi"]
    unbatched_logits = np.hstack(
        [predict_logits(model.networks, pa.array([text])) for text in texts]
    )
    monkeypatch.setattr(convolution, "_WORDS_AT_ONCE", words_at_once)
    assert predict_logits(model.networks, pa.array(texts)) == pytest.approx(
        unbatched_logits, abs=1e-4
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(3)
    labels = np.arange(800) % 2
    texts = pa.array(
        [
            f"{random_text(rng, 4)} {'up down' if label else 'down up'} {random_text(rng, 4)}"
            for label in labels
        ]
    )
    networks = [train_network(texts[:600], labels[:600], seed=[0])]
    assert (
        np.mean((predict_logits(networks, texts[600:])[0] > 0) == labels[600:]) >= 0.95
    )


def test_threshold_deviates_from_base_only_as_far_as_labels_require():
    logits = logit(np.array([0.01, 0.6, 0.99]))
    assert (
        find_best_threshold(
            logits, np.array([0, 50, 50]), np.array([50, 50, 50]), base=0.3
        )
        == 0.3
    )
    assert (
        0.6
        < find_best_threshold(
            logits, np.array([0, 0, 50]), np.array([50, 50, 50]), base=0.3
        )
        < 0.65
    )
    assert (
        find_best_threshold(
            logits, np.array([0, 0, 50]), np.array([50, 1, 50]), base=0.3
        )
        == 0.3
    )


def test_edge_case_rows_are_scored_and_kept_unchanged(spark, model):
    docs_df = with_colliding_columns(make_documents_df(spark, edge_case_rows()))
    scored_rows = score_toxicity(docs_df, model).collect()
    assert all(0 <= row.score < 0.3 for row in scored_rows)
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert {row.threshold for row in scored_rows if row.lang is None} == {0.3}
    assert collect_row_counts(
        drop_toxic(docs_df, model).drop("tags")
    ) == collect_row_counts(docs_df.drop("tags"))


def test_model_fitted_without_labels_rejects_nothing(spark):
    empty_model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []
    assert (
        drop_toxic(
            make_documents_df(spark, make_labelled_rows(4, 8)), empty_model
        ).count()
        == 8
    )
