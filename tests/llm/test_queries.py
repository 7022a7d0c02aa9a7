"""Test the queries on the sample tables against reference SQL where possible, otherwise brute force or held-out rows."""

import hashlib
import html
import math
import re
import zlib

import duckdb
import pandas as pd
import pytest

from geomart.llm import queries, sql
from geomart.sources.tables import table_path
from tests.llm.test_packing import assert_gapless
from tests.llm.test_pii import BASELINE_RULES, baseline_spans
from tests.support import assert_same_rows


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def left_join_result(
    result_df, input_pdf: pd.DataFrame, join_key: str = "doc_id"
) -> pd.DataFrame:
    return input_pdf.merge(
        result_df.toArrow().to_pandas(), "left", join_key, validate="1:1"
    )


def assign_folds(doc_ids: pd.Series, num_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copies, sql.EXACT_DUPLICATES),
        (queries.near_copy_groups, sql.NEAR_DUPLICATE_CLUSTERS),
        (queries.archived_pages, sql.ARCHIVED_PAGES),
    ],
    ids=["exact copies", "near copies", "archived pages"],
)
def test_query_matches_reference_sql(spark, city_dir, query, statement):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(table_path(city_dir, name)).create_view(name)
        assert_same_rows(
            query(spark, city_dir).toArrow(), connection.sql(statement).to_arrow_table()
        )


def test_identifies_language_of_held_out_documents(spark, city_dir):
    docs = left_join_result(
        queries.document_languages(spark, city_dir), table(city_dir, "documents")
    )
    assert (
        docs.held_out == (assign_folds(docs.doc_id, 5) == 0)
    ).all() and docs.score.between(0, 1).all()
    assert (docs.lang_pred == docs.lang)[docs.held_out].mean() >= 0.99


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_city_dir
):
    labels = left_join_result(
        queries.document_toxicity(spark, large_city_dir),
        table(large_city_dir, "labels"),
    )
    assert (labels.held_out == (assign_folds(labels.doc_id, 4) == 2)).all()
    assert (labels.predicted == (labels.score >= 0.3)).all()
    flagged_rate = labels[labels.held_out].groupby("toxic").predicted.mean()
    assert flagged_rate[1] >= 0.9 and flagged_rate[0] <= 0.02


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, city_dir, tmp_path):
    labels = table(city_dir, "labels")
    labels.loc[assign_folds(labels.doc_id, 4) == 2, "toxic"] = 1
    labels.to_parquet(table_path(str(tmp_path), "labels"))
    (tmp_path / "documents.parquet").symlink_to(table_path(city_dir, "documents"))
    assert_same_rows(
        *(
            queries.document_toxicity(spark, data_dir).toArrow()
            for data_dir in (city_dir, str(tmp_path))
        )
    )


def test_pii_counts_and_hash_match_baseline_spans(spark, city_dir):
    for doc in left_join_result(
        queries.personal_data_spans(spark, city_dir), table(city_dir, "documents")
    ).itertuples():
        expected_spans = [":".join(map(str, span)) for span in baseline_spans(doc.text)]
        assert (
            doc.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in doc.spans.split(",")
            if span.partition(":")[0] not in ("", "secret")
        ] == expected_spans
        assert all(
            getattr(doc, f"n_{kind}") == doc.spans.count(f"{kind}:")
            for kind in BASELINE_RULES
        )


def test_main_text_matches_article_element_on_every_page(spark, city_dir):
    for page in left_join_result(
        queries.page_main_texts(spark, city_dir), table(city_dir, "pages"), "page_id"
    ).itertuples():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert (page.text, page.n_chars) == (expected, len(expected))


def test_packed_sequence_count_is_within_one_of_lower_bound(spark, city_dir):
    pieces = queries.packed_sequences(spark, city_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(
        table(city_dir, "documents").doc_id
    )
    assert (
        assert_gapless(pieces, 2048)
        <= math.ceil(sum(piece.length for piece in pieces) / 2048) + 1
    )


def test_every_source_in_mix_is_close_to_its_target(spark, city_dir):
    mix_by_source = (
        queries.source_mix(spark, city_dir).toArrow().to_pandas().groupby("source")
    )
    assert mix_by_source.target.max().sum() == pytest.approx(
        mix_by_source["size"].sum().sum()
    )
    assert (
        (mix_by_source.taken.sum() - mix_by_source.target.max()).abs()
        <= mix_by_source["size"].max() / 2
    ).all()
