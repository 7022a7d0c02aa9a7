"""Spatial join of intersecting bounding boxes of any size, implemented as an equi-join on grid cells.

Each box is assigned the grid level at which it covers at most 3x3 cells. Two boxes are joined at the coarser
of their two levels, so both very large and very small boxes are replicated only a few times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import explode_range
from geomart.functions.geometry import Box

# Cells at level n are 4 ** n wide.
_FINEST_LEVEL = -16
_CELL_COLUMNS = ["_level", "_column", "_row"]


def _grid_level(box: Box) -> Column:
    return F.greatest(
        F.ceil(F.log(4.0, F.greatest(box.width, box.height) / 2)), F.lit(_FINEST_LEVEL)
    ).cast("int")


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(4.0, "_level"))


def _collect_grid_levels(df: DataFrame, box: Box) -> list[int]:
    """Collect the distinct grid levels in use. The range of a double limits these to a few hundred."""
    return [level for (level,) in df.select(_grid_level(box)).distinct().collect()] or [
        _FINEST_LEVEL
    ]


def _explode_to_cells(
    df: DataFrame, box: Box, level_col: str, other_levels: Sequence[int]
) -> DataFrame:
    join_levels = F.array(
        *(F.greatest(level_col, F.lit(level)) for level in other_levels)
    )
    return (
        df.withColumn(level_col, _grid_level(box))
        .withColumn("_level", F.explode(F.array_distinct(join_levels)))
        .withColumn(
            "_column", explode_range(_cell_index(box.west), _cell_index(box.east))
        )
        .withColumn(
            "_row", explode_range(_cell_index(box.south), _cell_index(box.north))
        )
    )


def _join(
    left: DataFrame,
    left_box: Box,
    left_levels: Sequence[int],
    right: DataFrame,
    right_box: Box,
) -> DataFrame:
    # Boxes can share several cells. Deduplicate by keeping the cell with the south-west corner of their intersection.
    is_reference_cell = (
        (F.col("_level") == F.greatest("_left_level", "_right_level"))
        & (F.col("_column") == _cell_index(F.greatest(left_box.west, right_box.west)))
        & (F.col("_row") == _cell_index(F.greatest(left_box.south, right_box.south)))
    )
    return (
        _explode_to_cells(
            left, left_box, "_left_level", _collect_grid_levels(right, right_box)
        )
        .join(
            _explode_to_cells(right, right_box, "_right_level", left_levels),
            _CELL_COLUMNS,
        )
        .filter(left_box.meets(right_box) & is_reference_cell)
        .drop(*_CELL_COLUMNS, "_left_level", "_right_level")
    )


def join_boxes(
    left: DataFrame, left_box_col: str, right: DataFrame, right_box_col: str
) -> DataFrame:
    """Join rows whose boxes intersect or touch, returning each pair once. Both inputs are read twice."""
    left_box = Box.of(left_box_col)
    return _join(
        left,
        left_box,
        _collect_grid_levels(left, left_box),
        right,
        Box.of(right_box_col),
    )


def join_points_to_boxes(
    points: DataFrame, x: Column, y: Column, boxes: DataFrame, box_col: str
) -> DataFrame:
    """Join each point to every box that contains it, boundary included. ``boxes`` is read twice."""
    return _join(points, Box(x, y, x, y), [_FINEST_LEVEL], boxes, Box.of(box_col))
