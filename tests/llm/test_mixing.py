import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from geomart.llm.mixing import mix_sources, pivotal_sample, plan_mix
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import collect_row_counts


def make_rows_per_source(
    doc_counts: dict[str | None, int], seed: int = 0
) -> list[tuple]:
    """Generate the given number of documents per source, each 1 to 30 words long."""
    rng = random.Random(seed)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (n, "word " * rng.randint(1, 30), "aa", source)
        for n, source in enumerate(sources)
    ]


def test_pivotal_sample_preserves_total_size_and_probabilities_with_at_most_one_fractional_item():
    probabilities = [0.1, 0.5, 0.9, 0.3, 0.6]
    sizes = [50, 3, 20, 7, 7]
    rng = np.random.default_rng(0)
    samples = np.array(
        [pivotal_sample(probabilities, sizes, rng.random(5)) for _ in range(20_000)]
    )
    assert samples @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert (((samples > 0) & (samples < 1)).sum(axis=1) <= 1).all()
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    sizes = {"B": 10, "a": 70, "é": 620, None: 300}
    rows = [
        (n, "w " * size, "aa", source) for n, (source, size) in enumerate(sizes.items())
    ]
    targets = dict(
        plan_mix(make_documents_df(spark, rows), (5, 2, 1))
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"B": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    )


def test_weight_mapping_excludes_unlisted_sources(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a b", "aa", "web"), (2, "c d", "aa", None), (3, "e f", "aa", "spam")],
    )
    assert collect_row_counts(mix_sources(docs_df, {"web": 2, None: 1}), "doc_id") == {
        (1,): 2,
        (2,): 1,
    }


@pytest.mark.parametrize("fan_in", [5, 256])
def test_every_source_is_within_half_a_document_of_its_target(spark, fan_in):
    rows = make_rows_per_source({"a": 20, "b": 60, "hot": 400, None: 30})
    plan = plan_mix(make_documents_df(spark, rows), (5, 2, 1), fan_in=fan_in).collect()
    assert sorted(row.doc_id for row in plan) == list(range(len(rows)))
    sampled_words = defaultdict(int)
    for row in plan:
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
        sampled_words[row.source, row.target] += row.copies * row.size
    assert all(
        abs(word_count - target) <= 15
        for (_, target), word_count in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(len(split_words(row[1])) for row in rows)
    )


def test_plan_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = make_documents_df(spark, make_rows_per_source({"a": 100, "b": 200}))
    baseline, repartitioned, reseeded = (
        collect_row_counts(
            plan_mix(df, (1, 1), seed=seed, fan_in=16), "doc_id", "copies"
        )
        for df, seed in [(docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_heavily_duplicated_rows_are_sampled_at_target_rate(spark):
    docs_df = make_documents_df(spark, [(1, "a b", "aa", "web")] * 3000)
    assert mix_sources(docs_df, [1], share=0.4).count() == 1200


def test_plan_covers_edge_cases_and_mix_returns_planned_rows_unchanged(spark):
    rows = make_rows_per_source({"web": 30}) + edge_case_rows()
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    plan = plan_mix(docs_df, (5, 2, 1)).collect()
    mixed_df = mix_sources(docs_df, (5, 2, 1))
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(row.copies == 0 for row in plan if row.size == 0)
    expected = Counter(
        (row.doc_id, "own copies") for row in plan for _ in range(row.copies)
    )
    assert collect_row_counts(mixed_df, "doc_id", "copies") == expected
    assert mixed_df.dtypes == docs_df.dtypes


def test_blank_or_empty_input_returns_empty_mix(spark):
    assert collect_row_counts(
        plan_mix(make_documents_df(spark, [(1, " ")]), [1]), "target", "copies"
    ) == {(0.0, 0): 1}
    assert mix_sources(make_documents_df(spark, []), [1]).collect() == []
