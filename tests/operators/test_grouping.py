"""Tests for connected components, k-means and co-occurrence counts."""

import random
from itertools import pairwise

import numpy as np
import pytest

from geomart.operators.components import EDGES_PER_TASK, connected_components
from geomart.operators.kmeans import cluster_points, update_centroids
from geomart.operators.pairs import count_cooccurrences
from geomart.session import create_small_df
from tests.support import collect_row_counts

POINT_SCHEMA = "vector array<double>, weight long"


@pytest.mark.parametrize(
    "edges_per_task", [EDGES_PER_TASK, 20], ids=["at once", "contracted"]
)
def test_long_path_and_large_star_each_form_one_component(spark, edges_per_task):
    nodes = random.Random(0).sample(range(100_000), 900)
    path = nodes[:500]
    star = nodes[500:800]
    pairs = list(zip(nodes[800::2], nodes[801::2]))
    edges = [*pairwise(path), *((star[0], leaf) for leaf in star), *pairs, *pairs]
    labels = connected_components(
        create_small_df(spark, edges, "a long, b long"), edges_per_task
    ).collect()
    actual = {
        frozenset(node for node, label in labels if label == component)
        for _, component in labels
    }
    assert len(labels) == len(nodes)
    assert actual == set(map(frozenset, [path, star, *pairs]))


def test_centroids_move_to_weighted_means_and_ties_go_to_lowest_index(spark):
    points_df = create_small_df(
        spark, [([0.0], 3), ([2.0], 1), ([5.0], 2)], POINT_SCHEMA
    )
    centroids, weights = update_centroids(points_df, np.array([[1.0], [3.0], [100.0]]))
    assert centroids.tolist() == [[0.5], [5.0], [100.0]]
    assert weights.tolist() == [4, 2, 0]


def test_cluster_count_does_not_exceed_distinct_points(spark):
    rows = [(1, "y", 1.0), (2, "y", 1.0), (3, "x", 1.0)]
    entries_df = create_small_df(
        spark, rows, "point int, dimension string, value double"
    )
    first, second, third = sorted(cluster_points(entries_df, 6).collect())
    assert first.cluster == second.cluster == 1 - third.cluster
    assert first.distance == second.distance == third.distance == 0


def test_counts_cooccurrences_with_per_item_totals(spark):
    itemsets_df = create_small_df(
        spark,
        [([1, 2, 3], 2), ([1, 2], 5), ([3], 1), ([], 9)],
        "members array<int>, count long",
    )
    actual = collect_row_counts(
        count_cooccurrences(itemsets_df), "a", "b", "together", "with_a", "with_b"
    )
    assert actual == {(1, 2, 7, 7, 7): 1, (1, 3, 2, 7, 3): 1, (2, 3, 2, 7, 3): 1}
