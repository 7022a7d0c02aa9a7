import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geomart.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import make_documents_df, edge_case_rows, with_colliding_columns
from tests.support import collect_row_counts, get_physical_plan

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize("most_filter_words", [1, 1000])
def test_random_and_edge_case_rows_match_brute_force_regardless_of_filter_saturation(
    spark, most_filter_words
):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("aA  \t\n\x0b\x0c\r ", k=rng.randrange(5))))
        for n in range(400)
    ] + edge_case_rows()
    marked = mark_exact_duplicates(
        with_colliding_columns(make_documents_df(spark, rows)),
        most_filter_words=most_filter_words,
    )
    assert collect_row_counts(marked, *COLUMNS) == brute_force(rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(marked))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda column, bits: F.length(column).cast("string"))
    marked = mark_exact_duplicates(
        make_documents_df(spark, [(1, "ab"), (2, "cd"), (3, "ab"), (4, "xyz")])
    )
    assert collect_row_counts(marked, "doc_id", "keep_id", "group_size") == Counter(
        [(1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 4, 1)]
    )


def test_skewed_duplicate_group_keeps_exactly_one_row(spark):
    text = F.when(F.col("id") % 2 == 1, "the same").otherwise(
        F.col("id").cast("string")
    )
    marked = mark_exact_duplicates(
        spark.range(0, 6000, 1, 8).select(
            F.col("id").alias("doc_id"), text.alias("text")
        )
    )
    duplicate_counts = collect_row_counts(
        marked.where("group_size > 1"), "keep_id", "group_size", "kept"
    )
    assert duplicate_counts == {(1, 3000, True): 1, (1, 3000, False): 2999}


def test_drop_exact_duplicates_preserves_schema_and_values(spark):
    docs = with_colliding_columns(
        make_documents_df(spark, [(2, "a  b"), (1, "a\nb"), (1, "a\nb"), (3, " a b")])
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_row_counts(deduplicated, "doc_id", "text", "kept") == Counter(
        [(1, "a\nb", "own kept"), (3, " a b", "own kept")]
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).collect() == []
