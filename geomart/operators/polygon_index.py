"""Point-in-polygon join implemented as an equi-join on grid cells.

Most cells lie entirely inside their polygons, so the join alone resolves their points. Points in boundary cells
are tested only against the few edges in that cell, regardless of the polygon's total edge count.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import named_struct
from geomart.functions.earth import coordinate_to_double
from geomart.operators import polygon_cells
from geomart.operators.joins import BROADCAST_LIMIT_BYTES, skew_join
from geomart.operators.polygon_cells import CELL_COLUMNS, Grid, cell_index
from geomart.scratch import checkpointed

_POINT_COLUMNS = ["_x", "_y"]


def _group_pieces_by_cell(pieces: DataFrame) -> DataFrame:
    """Collect, per cell, the sorted shapes that fully cover it (``_whole``) and the partial overlaps (``_parts``)."""
    covers_cell = F.isnull("border")
    return pieces.groupBy(*CELL_COLUMNS).agg(
        F.sort_array(F.collect_set(F.when(covers_cell, F.col("shape")))).alias(
            "_whole"
        ),
        F.collect_list(F.when(~covers_cell, F.struct("shape", "border"))).alias(
            "_parts"
        ),
    )


def _with_point(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.withColumns(
        {"_x": coordinate_to_double(x), "_y": coordinate_to_double(y)}
    )


def _contains_point(border: Column, on_border: bool) -> Column:
    predicate = polygon_cells.is_on if on_border else polygon_cells.is_within
    return predicate(border, F.col("_x"), F.col("_y"))


def _sorted_union(some: Column, others: Column) -> Column:
    return F.sort_array(F.array_union(some, others))


@dataclass(frozen=True)
class PolygonIndex:
    """A spatial index over a polygon layer for point-in-polygon joins.

    An index guaranteed to fit within ``broadcast_limit`` is broadcast with one row per cell, so the points are
    not shuffled. A larger index has one row per cell and polygon. It is joined with the distinct points, and
    the matches are joined back to the input with a salted join.
    """

    cells: DataFrame
    grids: Sequence[Grid]
    is_small: bool

    @classmethod
    def build(
        cls,
        shapes: DataFrame,
        attributes: Sequence[str],
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ) -> "PolygonIndex":
        """Index the output of ``parse_geometry``. The ``attributes`` must uniquely identify each row."""
        polygons = checkpointed(polygon_cells.explode_polygons(shapes, attributes))
        grids = polygon_cells.choose_grids(polygons)
        if sum(grid.most_bytes for grid in grids) <= broadcast_limit:
            return cls(
                _group_pieces_by_cell(
                    polygon_cells.split_polygons_by_cell(polygons, grids)
                ),
                grids,
                is_small=True,
            )
        return cls(
            polygon_cells.split_polygons_by_cell(polygons, grids, spread_by=["shape"]),
            grids,
            is_small=False,
        )

    def checkpointed(self) -> "PolygonIndex":
        """Return a checkpointed copy of the index, to avoid recomputing it across multiple joins."""
        return replace(self, cells=checkpointed(self.cells))

    def tag(
        self,
        df: DataFrame,
        into: str,
        x: str = "longitude",
        y: str = "latitude",
        on_border: bool = False,
    ) -> DataFrame:
        """Add column ``into`` with a sorted array of the shapes (attribute structs) that contain each row's point.

        With ``on_border``, match the shapes whose boundary the point lies on instead.
        """
        points = _with_point(df, x, y)
        if self.is_small or df.isStreaming:
            return self._tag_in_place(points, into, on_border).drop(*_POINT_COLUMNS)
        points = checkpointed(points)
        matches = (
            self._matches(points, on_border)
            .groupBy(*_POINT_COLUMNS)
            .agg(F.sort_array(F.collect_set("_shape")).alias(into))
        )
        return (
            skew_join(points, matches, _POINT_COLUMNS)
            .withColumn(into, F.coalesce(into, F.array()))
            .drop(*_POINT_COLUMNS)
        )

    def left_join(
        self, df: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        """Return one row per point and containing shape, with the shape's attributes (null for unmatched points)."""
        if self.is_small or df.isStreaming:
            return (
                self.tag(df, "_shapes", x, y)
                .select("*", F.inline_outer("_shapes"))
                .drop("_shapes")
            )
        points = checkpointed(_with_point(df, x, y))
        matches = self._matches(points, on_border=False).distinct()
        return (
            skew_join(points, matches, _POINT_COLUMNS)
            .select("*", "_shape.*")
            .drop(*_POINT_COLUMNS, "_shape")
        )

    def _cell_of_point(self, grid_index: int) -> dict[str, Column]:
        cell_size = self.grids[grid_index].cell_size
        return {
            "_column": cell_index("_x", cell_size),
            "_row": cell_index("_y", cell_size),
            "_grid": F.lit(grid_index),
        }

    def _tag_in_place(self, points: DataFrame, into: str, on_border: bool) -> DataFrame:
        """Look up each point's cell in every grid. There is one row per cell, so the joins never fan out."""
        cells = (
            F.broadcast(self.cells)
            if self.is_small
            else _group_pieces_by_cell(self.cells)
        )
        matches_per_grid, temp_columns = [], []
        for grid_index in range(len(self.grids)):
            whole_column = f"_whole_{grid_index}"
            parts_column = f"_parts_{grid_index}"
            points = (
                points.withColumns(self._cell_of_point(grid_index))
                .join(
                    cells.withColumnsRenamed(
                        {"_whole": whole_column, "_parts": parts_column}
                    ),
                    CELL_COLUMNS,
                    "left",
                )
                .drop(*CELL_COLUMNS)
            )
            interior_matches = (
                F.array() if on_border else F.coalesce(whole_column, F.array())
            )
            boundary_matches = F.filter(
                parts_column, lambda part: _contains_point(part["border"], on_border)
            )["shape"]
            matches_per_grid.append(
                F.when(
                    F.size(parts_column) > 0,
                    _sorted_union(interior_matches, boundary_matches),
                ).otherwise(interior_matches)
            )
            temp_columns += [whole_column, parts_column]
        return points.withColumn(into, reduce(_sorted_union, matches_per_grid)).drop(
            *temp_columns
        )

    def _matches(self, points: DataFrame, on_border: bool) -> DataFrame:
        """Pair each distinct point with the ``_shape`` of every polygon piece that matches it."""
        cell_keys = F.array(
            *(
                named_struct(**self._cell_of_point(grid_index))
                for grid_index in range(len(self.grids))
            )
        )
        is_match = F.when(F.isnull("border"), not on_border).otherwise(
            _contains_point(F.col("border"), on_border)
        )
        return (
            points.select(*_POINT_COLUMNS)
            .distinct()
            .select("*", F.inline(cell_keys))
            .join(self.cells.hint("merge"), CELL_COLUMNS)
            .filter(is_match)
            .select(*_POINT_COLUMNS, F.col("shape").alias("_shape"))
        )
