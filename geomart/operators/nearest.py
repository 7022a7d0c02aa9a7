"""Nearest-neighbor join from points to shapes, within a maximum distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.earth import METRES_PER_DEGREE, coordinate_to_double
from geomart.functions.geometry import Box, Edge, polygon_edges
from geomart.operators.box_join import join_points_to_boxes
from geomart.operators.joins import skew_join
from geomart.scratch import checkpointed, staged

_POINT_COLUMNS = ["_x", "_y"]


def _edges_with_search_box(
    shapes: DataFrame, attributes: Sequence[str], metres: float
) -> DataFrame:
    """Return each edge with a box covering all points within ``metres`` of it, clipped to valid coordinates."""
    box = Edge.of("edge").box
    lat_buffer = 1.001 * metres / METRES_PER_DEGREE
    lon_buffer = lat_buffer / F.cos(
        F.radians(F.least(F.greatest(-box.south, box.north) + lat_buffer, F.lit(90)))
    )
    search_box = Box(
        west=F.greatest(box.west - lon_buffer, F.lit(-180)),
        south=F.greatest(box.south - lat_buffer, F.lit(-90)),
        east=F.least(box.east + lon_buffer, F.lit(180)),
        north=F.least(box.north + lat_buffer, F.lit(90)),
    )
    edges = polygon_edges(F.flatten("polygons"))
    return (
        shapes.select(
            F.struct(*attributes).alias("_shape"), F.explode(edges).alias("edge")
        )
        .filter((search_box.width >= 0) & (search_box.height >= 0))
        .withColumn("reach", search_box.as_struct())
    )


def with_nearest_shape(
    df: DataFrame,
    shapes: DataFrame,
    attributes: Sequence[str],
    metres: float,
    tie_metres: float,
) -> DataFrame:
    """Add ``distance_m`` and the attributes of the shape whose boundary is nearest to each row's point.

    Distances are measured on the tangent plane at the point. Shapes within ``tie_metres`` of the minimum
    distance are tied, and the one with the lowest attributes is chosen. If no shape is within ``metres``, the
    added columns are null. Distances are computed once per distinct point, and only to nearby edges.
    """
    edges = staged(_edges_with_search_box(shapes, attributes, metres + tie_metres))
    points = checkpointed(
        df.withColumns(
            {
                "_x": coordinate_to_double("longitude"),
                "_y": coordinate_to_double("latitude"),
            }
        )
    )
    x = F.col("_x")
    y = F.col("_y")
    min_distance = F.col("distance_m")
    distance = (
        Edge.of("edge").distance_to(x, y, x_scale=F.cos(F.radians(y)))
        * METRES_PER_DEGREE
    )
    nearest = (
        join_points_to_boxes(
            points.select(*_POINT_COLUMNS).distinct(), x, y, edges, "reach"
        )
        .groupBy(*_POINT_COLUMNS, "_shape")
        .agg(F.min(distance).alias("distance"))
        .withColumn(
            "distance_m", F.min("distance").over(Window.partitionBy(*_POINT_COLUMNS))
        )
        .filter(
            (min_distance <= metres) & (F.col("distance") <= min_distance + tie_metres)
        )
        .groupBy(*_POINT_COLUMNS, "distance_m")
        .agg(F.min("_shape").alias("_shape"))
    )
    return skew_join(points, nearest, _POINT_COLUMNS).select(
        *df.columns, "_shape.*", "distance_m"
    )
