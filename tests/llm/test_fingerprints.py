import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geomart.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    estimate_jaccard,
    extract_lz78_phrases,
    with_fingerprints,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)


def jaccard(left: str, right: str) -> float:
    left_phrases = extract_lz78_phrases(left)
    right_phrases = extract_lz78_phrases(right)
    return (
        len(left_phrases & right_phrases) / len(left_phrases | right_phrases)
        if left_phrases or right_phrases
        else 1.0
    )


def test_lz78_phrases_are_shortest_unseen_prefixes():
    assert extract_lz78_phrases("abababaabba") == {"a", "b", "ab", "aba", "abb"}


@given(st.text("abé😀", max_size=60), st.text("abé😀", max_size=60))
def test_jaccard_estimate_is_exact_for_small_dictionaries(left, right):
    assert estimate_jaccard(fingerprint(left), fingerprint(right)) == pytest.approx(
        jaccard(left, right)
    )


def test_jaccard_estimate_is_within_tolerance_for_large_dictionaries():
    rng = random.Random(0)
    for _ in range(10):
        text, unrelated = random_text(rng, 2000), random_text(rng, 2000)
        edited = text[: len(text) * 3 // 4] + unrelated[: len(text) // 4]
        edited_score, unrelated_score = (
            estimate_jaccard(fingerprint(text), fingerprint(other))
            for other in (edited, unrelated)
        )
        assert (edited_score, unrelated_score) == pytest.approx(
            (jaccard(text, edited), jaccard(text, unrelated)), abs=0.15
        )
        assert edited_score > unrelated_score


def test_edge_case_rows_are_fingerprinted_on_full_text(spark):
    docs = with_colliding_columns(make_documents_df(spark, edge_case_rows() * 30))
    text_columns = {"fingerprint": "text", "other": F.lit("said twice more")}
    fingerprinted = with_fingerprints(
        docs.coalesce(1), text_columns, {"near": ("fingerprint", "other")}
    )
    rows = fingerprinted.withColumn(
        "again", fingerprint_similarity("fingerprint", "other")
    ).collect()
    expected = {row[1]: fingerprint(row[1] or "") for row in edge_case_rows()}
    assert (
        len(rows) == 300
        and expected[None] == ""
        and max(map(len, expected.values())) == 128 * 8
    )
    for row in rows:
        assert (row.fingerprint, row.salt) == (expected[row.text], "own salt")
        assert row.near == row.again == estimate_jaccard(row.fingerprint, row.other)


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
