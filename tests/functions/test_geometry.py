import math

import pytest
from pyspark.sql import functions as F

from geomart.functions.earth import EARTH_RADIUS_M, to_cartesian, within_metres
from geomart.functions.geometry import area, contains, to_wkt
from geomart.operators.shapes import with_geometry_validity
from tests.support import (
    evaluate_column,
    multipolygon,
    polygon,
    rectangle,
    create_shapes_df,
)

SQUARE = rectangle(0, 0, 4, 4)
HOLE = rectangle(1, 1, 2, 2)


def evaluate_on_shapes(spark, column, *geometries):
    return [
        value
        for (value,) in create_shapes_df(spark, geometries).select(column).collect()
    ]


def circle(num_vertices):
    ring = [
        [math.cos(n * math.tau / num_vertices), math.sin(n * math.tau / num_vertices)]
        for n in range(num_vertices)
    ]
    return [*ring, ring[0]]


def test_contains_excludes_edges_vertices_and_holes_in_either_winding_order(spark):
    inside = [(3, 3), (0.5, 1), (0.5, 2)]
    outside = [
        (0, 2),
        (4, 2),
        (2, 0),
        (2, 4),
        (0, 0),
        (4, 4),
        (1.5, 1.5),
        (1, 1.5),
        (2, 2),
        (-1, 0),
        (5, 2),
    ]
    is_inside = F.array(
        *(
            contains("polygons", F.lit(float(x)), F.lit(float(y)))
            for x, y in inside + outside
        )
    )
    expected = [True] * len(inside) + [False] * len(outside)
    assert evaluate_on_shapes(
        spark, is_inside, polygon(SQUARE, HOLE), polygon(SQUARE[::-1], HOLE)
    ) == [expected, expected]


def test_decimal_coordinate_on_shared_diagonal_edge_is_in_neither_polygon(spark):
    low, high = [-141.3, 44.1], [-141.0, 44.7]
    triangles = polygon([low, high, [-141.3, 44.7], low]), polygon(
        [low, high, [-141.0, 44.1], low]
    )
    assert evaluate_on_shapes(
        spark, contains("polygons", F.lit(-141.2), F.lit(44.3)), *triangles
    ) == [False, False]
    assert evaluate_on_shapes(
        spark, contains("polygons", F.lit(-141.2), F.lit(44.30000000001)), *triangles
    ) == [True, False]


def test_to_wkt_uses_shortest_plain_decimal_notation(spark):
    edge_case_polygon = polygon(
        [[-142.0, 1e-7], [1e21, -0.0], [0.1, 44.123456789012], [-142, 1e-7]]
    )
    wkts = evaluate_on_shapes(
        spark,
        to_wkt("geometry_type", "polygons"),
        edge_case_polygon,
        multipolygon([SQUARE, HOLE], [HOLE]),
        "",
    )
    assert wkts == [
        "POLYGON ((-142 0.0000001, 1000000000000000000000 0, 0.1 44.123456789012, -142 0.0000001))",
        "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1)), ((1 1, 2 1, 2 2, 1 2, 1 1)))",
        None,
    ]


def test_area_subtracts_holes_and_sums_multipolygon_parts(spark):
    shapes = polygon(SQUARE[::-1], HOLE), multipolygon(
        [SQUARE], [rectangle(5, 5, 6, 8)]
    )
    assert evaluate_on_shapes(spark, area("polygons"), *shapes) == [15, 19]


def test_geometry_validation_reports_first_error(spark):
    self_intersecting = circle(400)
    self_intersecting[30], self_intersecting[250] = (
        self_intersecting[250],
        self_intersecting[30],
    )
    cases = {
        None: "missing",
        polygon(SQUARE)[:-1]: "unreadable",
        '{"type": "polygon", "coordinates": []}': "wrong_type",
        polygon([[0, 0], [1, None], [1, 1], [0, 0]]): "wrong_type",
        polygon([[0, 0], [1, "east"], [1, 1], [0, 0]]): "wrong_type",
        multipolygon([SQUARE], []): "short_ring",
        polygon(SQUARE[:3]): "short_ring",
        polygon(SQUARE, HOLE[:-1]): "open_ring",
        polygon([[0, 0], [4, 0], [4, 4], [2, 0], [0, 4], [0, 0]]): "self_crossing",
        polygon(self_intersecting): "self_crossing",
        polygon(circle(400)): "ok",
        polygon([[0, 0], [0, 0], [4, 0, 7], [4, 4], [4, 4], [0, 4], [0, 0]]): "ok",
        polygon([[1, 1]] * 4): "ok",
    }
    rows = (
        with_geometry_validity(create_shapes_df(spark, cases))
        .select("verdict")
        .collect()
    )
    assert [row.verdict for row in rows] == list(cases.values())


@pytest.mark.parametrize(
    "a, b", [((179.9995, 0), (-179.9995, 0)), ((0, 89.9995), (180, 89.9995))]
)
def test_within_metres_handles_antimeridian_and_pole(spark, a, b):
    metres = EARTH_RADIUS_M * math.radians(0.001)
    points = [to_cartesian(F.lit(x), F.lit(y)) for x, y in (a, b)]
    is_within = F.array(
        within_metres(*points, metres + 0.001), within_metres(*points, metres - 0.001)
    )
    assert evaluate_column(spark, is_within, [None]) == [[True, False]]
