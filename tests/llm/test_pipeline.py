import random
from collections import Counter

import corpus_pipeline
from geomart.scratch import staged
from geomart.sources.tables import table_path
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
    split_words,
)
from tests.llm.test_packing import assert_gapless
from tests.llm.test_toxicity import make_labels_df, make_labelled_rows


def test_each_stage_transforms_previous_output_and_preserves_input_schema(
    spark, tmp_path
):
    rows = [
        (*row, "web" if row[0] % 3 else "books") for row in make_labelled_rows(5, 400)
    ]
    text = random_text(random.Random(6), 200)
    overlapping_rows = [
        (1000, text),
        (1001, text.replace(" ", "\n")),
        (1002, f"{text} ka"),
        (1003, text[:500]),
    ]
    docs_df = with_colliding_columns(
        make_documents_df(
            spark,
            rows + [(*row, "aa", "web") for row in overlapping_rows] + edge_case_rows(),
        )
    )
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))
    make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)]).write.parquet(
        table_path(str(tmp_path), "labels")
    )

    results = [docs_df.collect()]
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = staged(stage(spark, docs_df, str(tmp_path)))
        results.append(docs_df.collect())
    raw, non_toxic, exact_deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in result) for result in results
    )
    assert raw - non_toxic == Counter(range(0, 400, 4))
    assert non_toxic - exact_deduped == Counter([1001, None, 902, 904])
    assert exact_deduped - near_deduped == Counter([1002])
    assert (
        mixed.keys() < near_deduped.keys()
        and max(mixed[doc_id] / near_deduped[doc_id] for doc_id in mixed) == 3
    )
    web_words_before, web_words_after = (
        sum(len(split_words(row.text)) for row in result if row.source == "web")
        for result in results[3:5]
    )
    assert web_words_after > 1.2 * web_words_before
    assert Counter(piece.doc_id for piece in results[-1] if piece.piece == 0) == mixed
    assert_gapless(results[-1], 2048)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    make_labels_df(spark, []).write.parquet(table_path(str(tmp_path), "labels"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
