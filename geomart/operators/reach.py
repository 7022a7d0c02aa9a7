"""Radius search that covers the points near each query location with a few nodes from a tree of cubes.

Where points are dense, most matches lie in cubes entirely within the radius, and one such cube represents all of its
points. Only cubes that intersect the radius boundary are subdivided, and point distances are computed only in leaf
cubes with few points. A query with k matching points therefore needs O(sqrt(k)) nodes instead of k points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import explode_range, named_struct, sum_columns
from geomart.functions.earth import chord_length, to_cartesian, within_metres
from geomart.operators.align import union_all
from geomart.scratch import checkpointed

# Columns that identify a cube in a 3D grid, keyed by axis.
CUBE_COLUMNS = {"x": "_cube_x", "y": "_cube_y", "z": "_cube_z"}

# Width of a level 0 cube in search radii. Each subsequent level is a quarter as wide.
_RADII_PER_CUBE = 4
_MAX_LEVELS = 10
_POINTS_PER_LEAF = 16
_POINT_LEVEL = -1


def explode_to_nearby_cubes(
    df: DataFrame, point_column: str, metres: float, cube_size: float
) -> DataFrame:
    """Explode each row into one row per cube that may contain points within ``metres`` of its Cartesian point."""
    for axis, name in CUBE_COLUMNS.items():
        coordinate = F.col(f"{point_column}.{axis}")
        df = df.withColumn(
            name,
            explode_range(
                F.floor((coordinate - metres) / cube_size),
                F.floor((coordinate + metres) / cube_size),
            ),
        )
    return df


def _node_key(level: int, *coordinates: Column) -> Column:
    return named_struct(
        level=F.lit(level),
        **{
            axis: value.cast("double") for axis, value in zip(CUBE_COLUMNS, coordinates)
        },
    )


def point_node(level: int = _POINT_LEVEL) -> Column:
    """Return the node key for the row's exact ``x`` and ``y``."""
    return _node_key(level, F.col("x"), F.col("y"), F.lit(0))


def _cube_node(point: Column, metres: float, level: int) -> Column:
    cube_size = _RADII_PER_CUBE * metres / 4**level
    return _node_key(
        level, *(F.floor(point[axis] / cube_size) for axis in CUBE_COLUMNS)
    )


def explode_point_nodes(metres: float, levels: int) -> Column:
    """Explode to the nodes containing a row's ``x`` and ``y``: its point node and its cube at each level."""
    cubes = (
        _cube_node(to_cartesian("x", "y"), metres, level) for level in range(levels)
    )
    return F.explode(F.array(point_node(), *cubes))


def _explode_to_root_cubes(queries: DataFrame, metres: float) -> DataFrame:
    with_position = queries.withColumn("_place", to_cartesian("x", "y"))
    cubes = explode_to_nearby_cubes(
        with_position, "_place", metres, _RADII_PER_CUBE * metres
    )
    return cubes.select(
        *with_position.columns,
        _node_key(0, *map(F.col, CUBE_COLUMNS.values())).alias("_node"),
    )


def join_within_radius(
    queries: DataFrame, points: DataFrame, keys: Sequence[str], metres: float
) -> DataFrame:
    """Join ``points`` to the ``queries`` within ``metres`` that share their ``keys``, keeping the query's ``x`` and ``y``."""
    points = points.withColumn("_scene", to_cartesian("x", "y")).drop("x", "y")
    points = points.withColumn("_node", _cube_node(F.col("_scene"), metres, 0))
    pairs = _explode_to_root_cubes(queries, metres).join(points, ["_node", *keys])
    return pairs.filter(within_metres("_place", "_scene", metres)).drop(
        "_place", "_scene", "_node"
    )


def _summarize_cubes(
    points: DataFrame, keys: Sequence[str], metres: float, level: int
) -> DataFrame:
    """Return each non-empty cube at a level with its ``_parent``, point count (``_scenes``) and the points' bounding box."""
    node, parent = (
        _cube_node(F.col("_scene"), metres, node_level)
        for node_level in (level, max(level - 1, 0))
    )
    min_corner, max_corner = (
        named_struct(**{axis: agg_fn(f"_scene.{axis}") for axis in CUBE_COLUMNS})
        for agg_fn in (F.min, F.max)
    )
    by_cube = points.groupBy(*keys, parent.alias("_parent"), node.alias("_node"))
    return by_cube.agg(
        F.count("*").alias("_scenes"),
        min_corner.alias("_low"),
        max_corner.alias("_high"),
    )


def _is_box_within_radius(metres: float, wholly: bool) -> Column:
    def axis_distance(axis: str) -> Column:
        below = F.col(f"_low.{axis}") - F.col(f"_place.{axis}")
        above = F.col(f"_place.{axis}") - F.col(f"_high.{axis}")
        return F.least(below, above) if wholly else F.greatest(below, above, F.lit(0.0))

    return (
        sum_columns(axis_distance(axis) * axis_distance(axis) for axis in CUBE_COLUMNS)
        <= chord_length(metres) ** 2
    )


def find_covering_nodes(
    queries: DataFrame, points: DataFrame, keys: Sequence[str], metres: float
) -> tuple[DataFrame, int]:
    """Return one row per query and covering ``_node``, along with the number of cube levels used.

    Both inputs need ``x``, ``y`` and the ``keys``, and ``queries`` must be distinct. Among points with a query's keys,
    each one within ``metres`` lies in exactly one of the query's nodes, and the rest lie in none.
    """
    points = checkpointed(
        points.select(*keys, "x", "y")
        .distinct()
        .withColumn("_scene", to_cartesian("x", "y"))
    )
    frontier, results = _explode_to_root_cubes(queries, metres), []
    for level in range(_MAX_LEVELS):
        cubes = _summarize_cubes(points, keys, metres, level)
        candidates = frontier.withColumnRenamed("_node", "_parent").join(
            cubes, ["_parent", *keys]
        )
        is_leaf = (F.col("_scenes") <= _POINTS_PER_LEAF) | F.lit(
            level == _MAX_LEVELS - 1
        )
        node_status = (
            F.when(_is_box_within_radius(metres, wholly=True), "inside")
            .when(is_leaf, "leaf")
            .otherwise("open")
        )
        candidates = checkpointed(
            candidates.filter(_is_box_within_radius(metres, wholly=False)).select(
                *frontier.columns, node_status.alias("_fate")
            )
        )
        contained, leaves, frontier = (
            candidates.filter(candidates["_fate"] == status).drop("_fate")
            for status in ("inside", "leaf", "open")
        )

        leaf_node = _cube_node(F.col("_scene"), metres, level).alias("_node")
        leaf_points = leaves.join(
            points.select(*keys, leaf_node, "_scene", point_node().alias("_point")),
            ["_node", *keys],
        )
        leaf_points = leaf_points.filter(within_metres("_place", "_scene", metres))
        results += [contained, leaf_points.withColumn("_node", F.col("_point"))]
        if frontier.isEmpty():
            break
    return (
        checkpointed(union_all(df.select(*queries.columns, "_node") for df in results)),
        level + 1,
    )
