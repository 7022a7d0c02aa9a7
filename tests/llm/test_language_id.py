import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geomart.llm.kneser_ney import (
    NGRAM_ORDER,
    count_ngrams,
    estimate_models,
    hash_ngrams,
    symbol_table,
)
from geomart.llm.language_id import fit_identifier, identify_languages
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_row_counts


def make_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, random_text(rng, rng.randint(5, 80), lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * count)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_identifier(
        with_colliding_columns(
            make_documents_df(spark, make_labelled_rows(0, 300) + edge_case_rows())
        ),
        rejection_rate=0.05,
    )


def char_ngrams(text: str) -> list[str]:
    padded = " " * (NGRAM_ORDER - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [
        padded[start : start + NGRAM_ORDER]
        for start in range(len(padded) - NGRAM_ORDER + 1)
    ]


def reference_kneser_ney_probability(counts: Counter, ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability of a string n-gram from the recursive definition."""
    if not ngram:
        return 1 / 4096
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one_even_when_pruned(spark):
    rows = make_labelled_rows(1, 6)
    counts = count_ngrams(
        make_documents_df(spark, rows).withColumn("unseen", F.col("doc_id") % 2 == 0)
    )
    full_models = estimate_models(counts)
    pruned_models = estimate_models(counts, most_grams=300)
    texts = ["", "Kalo, mi 12 NAPU! xyz schung", "k"]
    hashes = hash_ngrams(pa.array(texts), symbol_table()).values
    reference_counts = Counter(
        ngram for _, text, lang in rows if lang == "aa" for ngram in char_ngrams(text)
    )
    expected = [
        reference_kneser_ney_probability(reference_counts, ngram)
        for text in texts
        for ngram in char_ngrams(text)
    ]
    assert full_models["aa"].probabilities(hashes) == pytest.approx(expected)
    assert 0 < sum(len(model.grams) for model in pruned_models.values()) <= 300
    for model in (full_models["aa"], pruned_models["aa"]):
        totals = [
            model.probabilities(ngram_hash >> 12 << 12 | np.arange(4096)).sum()
            for ngram_hash in hashes
        ]
        assert totals == pytest.approx([1] * len(hashes))


def test_unseen_texts_are_identified_and_rejection_rate_is_near_target(
    spark, identifier
):
    predictions = identify_languages(
        make_documents_df(spark, make_labelled_rows(2, 200)), identifier
    ).collect()
    assert all(row.nearest == row.lang and 0.5 < row.score <= 1 for row in predictions)
    assert 0.005 < np.mean([row.rejected for row in predictions]) < 0.15
    assert all(
        row.language == ("und" if row.rejected else row.lang) for row in predictions
    )


def test_unknown_languages_are_rejected(spark, identifier):
    texts = [
        "the quick brown fox jumps over the lazy dog",
        "Съешь же ещё этих мягких булок",
        "今天的天气很好",
    ]
    predictions = identify_languages(
        make_documents_df(spark, enumerate(texts)), identifier
    ).collect()
    assert all(
        row.rejected and row.language == "und" and row.nearest in SYLLABLES
        for row in predictions
    )


def test_every_edge_case_row_gets_a_prediction(spark, identifier):
    docs_df = with_colliding_columns(
        make_documents_df(spark, [*edge_case_rows(), (906, "12 + 3 = 15 ́")])
    )
    predictions_df = identify_languages(docs_df, identifier)
    expected_undetermined = {
        (doc_id, 0.0, None, True): 1 for doc_id in (None, -5, 901, 902, 906)
    }
    assert (
        collect_row_counts(
            predictions_df.filter("nearest = 'und'"),
            "doc_id",
            "score",
            "cross_entropy",
            "rejected",
        )
        == expected_undetermined
    )
    assert collect_row_counts(
        predictions_df.filter("doc_id in (903, 904)"), "doc_id", "salt"
    ) == {(903, "own salt"): 1, (904, "own salt"): 2}


def test_fits_on_one_text_per_language_and_breaks_ties_by_name(spark):
    docs_df = make_documents_df(spark, [(1, "kalo mina", "zz"), (2, "kalo mina", "yy")])
    assert collect_row_counts(
        identify_languages(docs_df, fit_identifier(docs_df)), "nearest", "score"
    ) == {("yy", 0.5): 2}


def test_identifier_fitted_on_empty_input_predicts_undetermined(spark):
    empty_identifier = fit_identifier(make_documents_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, []), empty_identifier).collect()
        == []
    )
    assert collect_row_counts(
        identify_languages(make_documents_df(spark, [(1, "kalo")]), empty_identifier),
        "language",
        "score",
    ) == {("und", 0.0): 1}
