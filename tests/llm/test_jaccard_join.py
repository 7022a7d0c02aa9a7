import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from geomart.llm.components import find_connected_components
from geomart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from geomart.llm.shingles import build_frequency_ordered_sets
from geomart.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
    split_words,
)
from tests.support import collect_row_counts


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reachable(start: int, adjacency: list[list[int]]) -> set[int]:
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(adjacency[stack.pop()]) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def brute_force(rows, width: int, percent: int) -> Counter:
    shingle_sets = [shingles(row[1], width) for row in rows]

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return bool(a) and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    adjacency = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    expected = Counter()
    for i, row in enumerate(rows):
        ids = [rows[j][0] for j in reachable(i, adjacency) if rows[j][0] is not None]
        expected[
            row[0], len(shingle_sets[i]), min(ids, default=None), len(adjacency[i])
        ] += 1
    return expected


def make_near_duplicate_rows(seed: int) -> list[tuple]:
    """Generate rows with chains of small edits, a large near-duplicate cluster, exact duplicates and a shared passage."""
    rng = random.Random(seed)

    def mutate(text: str) -> str:
        words = text.split()
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = (
            random_text(rng, rng.randrange(1, 3)).upper().split()
        )
        return " ".join(words)

    passage = random_text(rng, 30)
    base_text = random_text(rng, 70)
    texts = [
        random_text(rng, rng.randrange(1, 120)) + f" {passage}" * (n % 2)
        for n in range(50)
    ]
    for _ in range(150):
        texts.append(mutate(rng.choice(texts)))
    texts += (
        [mutate(base_text) for _ in range(60)]
        + [texts[3]] * 20
        + [texts[4].upper().replace(" ", "\n ")]
    )
    texts += [
        f"{base_text} {' '.join(f'own{n}x{k}' for k in range(n % 15))}"
        for n in range(45)
    ]
    texts += [
        f"{texts[5][::-1]} {' '.join(f'own{n}y{k}' for k in range(5))}"
        for n in range(4)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [
        (3, 90, {}),
        (5, 80, {"shard_bytes": 10_000, "shingles_per_block": 2000}),
        (1, 50, {}),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, width, percent, sizes):
    rows = make_near_duplicate_rows(percent) + edge_case_rows()
    clusters_df = cluster_near_duplicates(
        with_colliding_columns(make_documents_df(spark, rows)),
        width,
        percent / 100,
        **sizes,
    )
    assert collect_row_counts(
        clusters_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force(rows, width, percent)


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "A B C D E F G H I"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, [*rows, (5, "é"), (6, "É")]), width=1, threshold=0.9
    )
    assert dict(clusters_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
    }


def test_prefix_filter_excludes_texts_sharing_only_a_passage(spark):
    rng = random.Random(4)
    passage = random_text(rng, 60)
    docs_df = make_documents_df(
        spark, [(n, f"{random_text(rng, 40)} {passage}") for n in range(100)]
    )
    assert (
        build_frequency_ordered_sets(docs_df, 5, Fraction(4, 5))
        .filter("prefix is not null")
        .count()
        == 0
    )


def test_texts_differing_only_in_unique_words_link_only_when_threshold_is_met(spark):
    rows = [(n, f"a b c d e f g h i own{n}") for n in range(3)]
    rows += [(n, f"j k l m n o p q r s t u v w x y z 0 own{n}") for n in range(3, 5003)]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), width=1, threshold=0.9
    )
    assert collect_row_counts(clusters_df, "component_id", "n_links") == {
        (0, 0): 1,
        (1, 0): 1,
        (2, 0): 1,
        (3, 4999): 5000,
    }


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(5), 100)
    rows = [
        (None, text),
        (7, f"{text} more"),
        (3, text),
        (3, text),
        (8, ""),
        (9, ""),
        (10, "alone"),
    ]
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_row_counts(deduplicated_df, "doc_id", "kept") == Counter(
        (doc_id, "own kept") for doc_id in (3, 8, 9, 10)
    )
    assert deduplicated_df.dtypes == docs_df.dtypes


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_long_paths_and_star_graphs_resolve_to_min_node_id(spark):
    shuffled = random.Random(6).sample(range(100, 160), 60)
    paths = [list(range(60)), shuffled, *([299, leaf] for leaf in range(200, 260))]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    labels = dict(
        find_connected_components(
            create_small_df(spark, edges, "child long, parent long")
        ).collect()
    )
    assert labels == {
        node: node // 100 * 100 for edge in edges for node in edge if node % 100
    }
