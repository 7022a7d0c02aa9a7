"""Split polygons into square grid cells so that a point-in-polygon test only needs the point's own cell.

The test uses ray casting: a point is inside a polygon if an eastward ray crosses the boundary an odd number of
times. Edges entirely east of the point's cell form chains, and the crossing parity of a chain depends only on
the y coordinates of its two endpoints. Each endpoint belongs to an edge that exits the cell's column to the
east. A cell therefore stores its own few edges, the y coordinates of their ``exits``, and the number of exits
``below`` it. Edges are never clipped, so splitting introduces no rounding error.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from geomart.functions.columns import (
    ColumnOrName,
    array_sum,
    as_column,
    collection_literal,
    explode_range,
    is_true,
    named_struct,
    sum_columns,
)
from geomart.functions.geometry import Edge, bounding_box, polygon_edges, ray_crossings

CELL_COLUMNS = ["_column", "_row", "_grid"]

# Target cell width in average edge lengths. Cells are widened if the polygons would exceed the cells-per-edge limit.
_CELL_WIDTH_IN_EDGES = 2
_CELLS_PER_EDGE = 4
_MIN_CELL_SIZE = 1e-9

# A size class gets its own grid if shared cells would exceed its ideal cell size by this factor, unless it has so
# few edges that they could all fit in one cell.
_MAX_OVERSIZE_FACTOR = 8
_MAX_SIMPLE_POLYGON_EDGES = 256

# Broadcast size of an edge with its exit, and of a polygon piece excluding its edges and attributes.
_EDGE_BYTES = 56
_PIECE_BYTES = 192


@dataclass(frozen=True)
class Grid:
    """A grid for polygons up to a given size class, with an upper bound on its index size in bytes."""

    largest_class: int
    cell_size: float
    most_bytes: float


def cell_index(coordinate: ColumnOrName, cell_size: Column | float) -> Column:
    """Return the index of the grid column or row that contains a coordinate."""
    return F.floor(as_column(coordinate) / cell_size)


def explode_polygons(shapes: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per ``shape`` (a struct of the attributes) and ``part``, with ``edges``, ``width`` and ``height``."""
    bbox = bounding_box("rings")
    return (
        shapes.select(
            F.struct(*attributes).alias("shape"),
            F.posexplode("polygons").alias("part", "rings"),
        )
        .withColumns(
            {
                "edges": polygon_edges("rings"),
                "width": bbox.width,
                "height": bbox.height,
            }
        )
        .drop("rings")
    )


def _size_class() -> Column:
    return F.ceil(F.log2(F.greatest("width", "height", F.lit(_MIN_CELL_SIZE))))


def _collect_size_class_stats(polygons: DataFrame) -> list[Row]:
    """Collect polygon and edge bounding box totals per power-of-two size class (at most a thousand rows)."""
    width, height = F.col("width"), F.col("height")
    edge_widths = F.transform("edges", lambda edge: F.abs(edge["x2"] - edge["x1"]))
    edge_heights = F.transform("edges", lambda edge: edge["y2"] - edge["y1"])
    totals = polygons.groupBy(_size_class().alias("size_class")).agg(
        F.count("*").alias("polygons"),
        F.sum(width + height).alias("polygon_sides"),
        F.sum(width * height).alias("polygon_area"),
        F.sum(F.size("edges")).alias("edges"),
        F.sum(array_sum(F.concat(edge_widths, edge_heights))).alias("edge_sides"),
        F.sum(
            array_sum(F.zip_with(edge_widths, edge_heights, lambda dx, dy: dx * dy))
        ).alias("edge_area"),
        F.max(F.octet_length(F.to_json("shape"))).alias("attribute_bytes"),
    )
    return sorted(totals.collect())


def _cell_size(class_stats: Sequence[Row]) -> float:
    edge_count = sum(c.edges for c in class_stats)
    size_by_length = (
        _CELL_WIDTH_IN_EDGES * sum(c.edge_sides for c in class_stats) / edge_count
    )
    size_by_area = math.sqrt(
        sum(c.polygon_area + c.edge_area for c in class_stats)
        / (_CELLS_PER_EDGE * edge_count)
    )
    return max(size_by_length, size_by_area, _MIN_CELL_SIZE)


def _can_share_grid(class_stats: Sequence[Row]) -> bool:
    return all(
        c.edges <= _MAX_SIMPLE_POLYGON_EDGES
        or _cell_size(class_stats) <= _MAX_OVERSIZE_FACTOR * _cell_size([c])
        for c in class_stats
    )


def _build_grid(class_stats: Sequence[Row]) -> Grid:
    size = _cell_size(class_stats)

    def max_cells(box_count: int, sides: float, area: float) -> float:
        """Bound the cell count: each box overlaps at most (width / size + 2) * (height / size + 2) cells."""
        return area / size / size + 2 * sides / size + 4 * box_count

    max_bytes = sum(
        max_cells(c.polygons, c.polygon_sides, c.polygon_area)
        * (_PIECE_BYTES + c.attribute_bytes)
        + max_cells(c.edges, c.edge_sides, c.edge_area) * _EDGE_BYTES
        for c in class_stats
    )
    return Grid(class_stats[-1].size_class, size, max_bytes)


def choose_grids(polygons: DataFrame) -> list[Grid]:
    """Return the fewest grids, finest first, that keep cells small and the cell count linear in the edge count."""
    tiers: list[list[Row]] = []
    for stats in _collect_size_class_stats(polygons):
        if tiers and _can_share_grid([*tiers[-1], stats]):
            tiers[-1].append(stats)
        else:
            tiers.append([stats])
    return [_build_grid(tier) for tier in tiers] or [Grid(0, 1.0, 0)]


def _edges_by_cell(
    polygons: DataFrame, grids: Sequence[Grid], spread_by: Sequence[str]
) -> DataFrame:
    """Collect ``edges`` and ``exits`` per polygon and boundary cell, and count the exiting edges that end in its row."""
    size_class = _size_class()
    column_1, row_1, column_2, row_2 = (
        cell_index(field, F.col("cell_size")) for field in Edge._fields
    )
    exit_y = F.when(column_1 > F.col("_column"), F.col("y1")).when(
        column_2 > F.col("_column"), F.col("y2")
    )
    return (
        polygons.withColumn(
            "_grid",
            sum_columns(
                (size_class > grid.largest_class).cast("int") for grid in grids
            ),
        )
        .withColumn(
            "cell_size",
            collection_literal([grid.cell_size for grid in grids], "array<double>")[
                F.col("_grid")
            ],
        )
        .select("shape", "part", "_grid", "cell_size", F.inline("edges"))
        .withColumn("_column", explode_range(column_1, column_2))
        .repartition("_column", *spread_by)
        .select("*", exit_y.alias("exit"), explode_range(row_1, row_2).alias("_row"))
        .groupBy(*CELL_COLUMNS, "shape", "part")
        .agg(
            F.collect_list(F.struct(*Edge._fields)).alias("edges"),
            F.collect_list("exit").alias("exits"),
            F.count_if(F.isnotnull("exit") & (row_2 == F.col("_row"))).alias("ending"),
        )
    )


def split_polygons_by_cell(
    polygons: DataFrame, grids: Sequence[Grid], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per polygon and overlapping cell, with the ``shape`` and its ``border`` in that cell.

    ``border`` is ``struct<edges, exits, below>``, or null if the cell is entirely inside the polygon. Shuffles once,
    by grid column and ``spread_by``.
    """
    column_window = Window.partitionBy("_column", "_grid", "shape", "part").orderBy(
        "_row"
    )
    row = F.col("_row")
    cumulative_exits = F.col("passed")
    row_offset = F.col("step")
    interior_cells_above = F.when(
        cumulative_exits % 2 == 1, F.col("next_row") - row - 1
    ).otherwise(0)
    border = named_struct(
        edges="edges", exits="exits", below=cumulative_exits - F.col("ending")
    )
    return (
        _edges_by_cell(polygons, grids, spread_by)
        .withColumns(
            {
                "passed": F.sum("ending").over(column_window),
                "next_row": F.lead("_row").over(column_window),
            }
        )
        .withColumn("step", explode_range(0, interior_cells_above))
        .select(
            "_column",
            (row + row_offset).alias("_row"),
            "_grid",
            "shape",
            F.when(row_offset == 0, border).alias("border"),
        )
    )


def is_within(border: Column, x: Column, y: Column) -> Column:
    """Return whether a point in the cell is strictly inside the polygon, given the cell's ``border``."""
    exit_count = border["below"] + F.size(
        F.filter(border["exits"], lambda exit_y: exit_y <= y)
    )
    return is_true((ray_crossings(border["edges"], x, y) + exit_count) % 2 == 1)


def is_on(border: Column, x: Column, y: Column) -> Column:
    """Return whether a point in the cell lies on the polygon's boundary, given the cell's ``border``."""
    return F.isnull(ray_crossings(border["edges"], x, y))
