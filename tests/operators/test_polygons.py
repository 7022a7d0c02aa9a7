"""Test spatial joins against brute-force results, using random shapes with integer vertices."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from geomart.functions.earth import METRES_PER_DEGREE
from geomart.operators.box_join import join_boxes
from geomart.operators.joins import BROADCAST_LIMIT_BYTES
from geomart.operators.kernels import compute_overlap_fractions
from geomart.operators.nearest import with_nearest_shape
from geomart.operators.overlay import overlay
from geomart.operators.polygon_index import PolygonIndex
from geomart.session import create_small_df
from tests.geometry import estimate_overlap_shares
from tests.support import (
    collect_row_counts,
    multipolygon,
    polygon,
    rectangle,
    create_shapes_df,
)

POINT_SCHEMA = "point_id int, longitude double, latitude double"
BOTH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [BROADCAST_LIMIT_BYTES, -1], ids=["broadcast", "shuffled"]
)


def random_ring(rng, x, y, size):
    """Return a random closed ring that may self-intersect."""
    ring = [
        [x + rng.randint(0, size), y + rng.randint(0, size)]
        for _ in range(rng.randint(3, 9))
    ]
    return [*ring, ring[0]]


def star_ring(rng, x, y, radius, num_vertices):
    """Return a concave ring with many short edges."""
    radii = [
        radius * (1 + 0.3 * math.sin(7 * n * math.tau / num_vertices))
        + rng.randint(0, 1)
        for n in range(num_vertices)
    ]
    angles = (n * math.tau / num_vertices for n in range(num_vertices))
    ring = [
        [x + round(r * math.cos(angle)), y + round(r * math.sin(angle))]
        for r, angle in zip(radii, angles)
    ]
    return [*ring, ring[0]]


def classify_point(rings, x, y):
    crossings = 0
    for (x1, y1), (x2, y2) in (edge for ring in rings for edge in pairwise(ring)):
        if min(y1, y2) <= y <= max(y1, y2):
            if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(
                x1, x2
            ):
                return "border"
            crossings += (y1 > y) != (y2 > y) and x < x1 + Fraction(
                (x2 - x1) * (y - y1)
            ) / (y2 - y1)
    return "inside" if crossings % 2 else "outside"


@pytest.fixture(scope="module")
def scene():
    """Return shapes of widely varying size, points (many on boundaries), and each point's position relative to each shape."""
    rng = random.Random(0)
    shapes = [
        [
            [random_ring(rng, *corner, 6) for _ in range(rng.randint(1, 2))]
            for _ in range(rng.randint(1, 2))
        ]
        for corner in ((rng.randint(-30, 25), rng.randint(-30, 25)) for _ in range(40))
    ]
    shapes += [
        [[star_ring(rng, 0, 0, 24, 300), star_ring(rng, 2, 0, 6, 40)]],
        shapes[0],
        [[rectangle(-9000, 3, 9000, 9000)]],
    ]
    points = [(rng.randint(-64, 64) / 2, rng.randint(-64, 64) / 2) for _ in range(2000)]
    positions = [
        [{classify_point(rings, x, y) for rings in shape} for shape in shapes]
        for x, y in points
    ]
    return shapes, points + [points[0]] * 1000, positions + [positions[0]] * 1000


def index_and_points(spark, scene, limit):
    shapes, points, _ = scene
    shapes_df = create_shapes_df(
        spark, [*(multipolygon(*shape) for shape in shapes), None, "{}"]
    )
    index = PolygonIndex.build(shapes_df, ["shape_id"], limit)
    assert index.is_small == (limit > 0) and len(index.grids) > 1
    invalid_points = [(-1, None, 1.0), (-2, 1.0, None), (-3, 1e300, -1e300)]
    return index, create_small_df(
        spark,
        [
            *((point_id, *point) for point_id, point in enumerate(points)),
            *invalid_points,
        ],
        POINT_SCHEMA,
    )


def expected_shapes_by_point(position, scene):
    matches = {
        point_id: [
            shape_id for shape_id, positions in enumerate(row) if position in positions
        ]
        for point_id, row in enumerate(scene[2])
    }
    assert sum(map(bool, matches.values())) > 100
    return matches | {-1: [], -2: [], -3: []}


@BOTH_JOIN_STRATEGIES
def test_left_join_returns_row_per_containing_shape_and_keeps_unmatched_points(
    spark, scene, limit
):
    index, points_df = index_and_points(spark, scene, limit)
    expected = Counter(
        (point_id, shape_id)
        for point_id, shape_ids in expected_shapes_by_point("inside", scene).items()
        for shape_id in shape_ids or [None]
    )
    assert (
        collect_row_counts(index.left_join(points_df), "point_id", "shape_id")
        == expected
    )


@BOTH_JOIN_STRATEGIES
@pytest.mark.parametrize("position", ["inside", "border"])
def test_tag_lists_shapes_in_order_without_duplicating_rows(
    spark, scene, limit, position
):
    index, points_df = index_and_points(spark, scene, limit)
    tagged_df = index.tag(points_df, "found", on_border=position == "border").select(
        "point_id", "found.shape_id"
    )
    assert sorted(tagged_df.collect()) == sorted(
        expected_shapes_by_point(position, scene).items()
    )


@BOTH_JOIN_STRATEGIES
def test_layer_without_valid_shapes_matches_no_points(spark, limit):
    index = PolygonIndex.build(create_shapes_df(spark, [None]), ["shape_id"], limit)
    assert collect_row_counts(
        index.left_join(create_small_df(spark, [(1, 0.0, 0.0)], POINT_SCHEMA))
    ) == {(1, 0.0, 0.0, None): 1}


def test_intersecting_boxes_of_any_size_join_exactly_once(spark):
    rng = random.Random(1)

    def generate_boxes():
        corners = ((rng.randint(-50, 50), rng.randint(-50, 50)) for _ in range(150))
        return [
            (x, y, x + rng.choice([0, 0.01, 1, 4, 700]), y + rng.choice([0, 1, 4, 16]))
            for x, y in corners
        ]

    def create_boxes_df(boxes, name):
        box_type = "struct<west:double,south:double,east:double,north:double>"
        return create_small_df(
            spark, enumerate(boxes), f"{name}_id int, {name} {box_type}"
        )

    left, right = generate_boxes(), generate_boxes()
    expected = Counter(
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    )
    assert (
        collect_row_counts(
            join_boxes(
                create_boxes_df(left, "a"), "a", create_boxes_df(right, "b"), "b"
            ),
            "a_id",
            "b_id",
        )
        == expected
    )


def test_overlay_returns_exact_fractions_and_excludes_touching_shapes(spark):
    zones = [
        polygon(rectangle(0, 0, 10, 10), rectangle(4, 4, 6, 6)),
        polygon([[10, 0], [20, 0], [10, 10], [10, 0]]),
    ]
    parcel_bounds = [
        (1, 1, 2, 2),
        (9, 0, 13, 1),
        (4, 4, 6, 6),
        (3, 3, 7, 7),
        (-5, 0, 0, 5),
        (-10, -10, 30, 30),
        (14, 4, 16, 6),
    ]
    parcels_df = create_shapes_df(
        spark, [*(polygon(rectangle(*box)) for box in parcel_bounds), None], "parcel"
    )
    actual = overlay(
        parcels_df, ["parcel"], create_shapes_df(spark, zones), ["shape_id"]
    ).collect()
    expected = {
        (0, 0): 1,
        (1, 0): 0.25,
        (1, 1): 0.75,
        (3, 0): 0.75,
        (5, 0): 0.06,
        (5, 1): 1 / 32,
        (6, 1): 0.5,
    }
    assert {
        (parcel, shape): fraction for parcel, shape, fraction in actual
    } == pytest.approx(expected)


def test_unpaired_edge_does_not_affect_next_pair_in_batch():
    def make_vertical_edges(pair_no, polygon_no, *xs):
        return [[pair_no, polygon_no, x, 0, x, 1, -np.inf, np.inf] for x in xs]

    edges = (
        make_vertical_edges(0, 0, 0, 4)
        + make_vertical_edges(0, -1, 9)
        + make_vertical_edges(1, 0, 0, 4)
        + make_vertical_edges(1, -1, 3, 9)
    )
    assert compute_overlap_fractions(np.array(edges), 2).tolist() == [0, 0.25]


def test_overlay_matches_point_sampling_estimate(spark):
    rng = random.Random(2)
    zones = [
        [[star_ring(rng, 0, 0, 24, 300), star_ring(rng, 2, 0, 6, 40)]],
        [[random_ring(rng, -30, -30, 60)] for _ in range(2)],
    ]
    parcels = [
        [[star_ring(rng, rng.randint(-30, 30), rng.randint(-30, 30), 4, 9)]]
        for _ in range(40)
    ]
    layers = (
        create_shapes_df(spark, [multipolygon(*shape) for shape in shapes], key)
        for shapes, key in ((parcels, "parcel"), (zones, "zone"))
    )
    actual = np.zeros((len(parcels), len(zones)))
    for parcel, zone, fraction in overlay(
        next(layers), ["parcel"], next(layers), ["zone"]
    ).collect():
        actual[parcel, zone] = fraction
    assert actual == pytest.approx(
        np.array(
            [estimate_overlap_shares(parcel_shape, zones) for parcel_shape in parcels]
        ),
        abs=0.005,
    )


def test_nearest_shape_uses_edge_distance_and_breaks_ties_by_lowest_id(spark):
    metres_per_degree = METRES_PER_DEGREE
    hole = rectangle(0.2, 60.2, 0.4, 60.4)
    shapes_df = create_shapes_df(
        spark,
        [polygon(rectangle(1, 60, 2, 61)), polygon(rectangle(0, 60, 1, 61), hole)],
    )
    expected = {
        (1.0, 60.5): (0, 0),
        (0.5, 60 - 499 / metres_per_degree): (1, 499),
        (0.5, 60 - 501 / metres_per_degree): (None, None),
        (-800 / metres_per_degree, 60.0): (1, 400),
        (0.3, 60.2 + 50 / metres_per_degree): (1, 50),
        (180.0, 90.0): (None, None),
    }
    points_df = create_small_df(spark, expected, "longitude double, latitude double")
    actual = with_nearest_shape(
        points_df, shapes_df, ["shape_id"], metres=500, tie_metres=0.001
    ).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        point: pytest.approx(nearest, abs=1e-6) for point, nearest in expected.items()
    }
