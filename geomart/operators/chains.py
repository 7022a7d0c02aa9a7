"""Single-linkage clustering of rows into chains, using distance and time thresholds."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.clock import duration_to_micros, time_bucket
from geomart.functions.columns import floor_div, named_struct, sum_columns
from geomart.functions.earth import chord_length, to_cartesian, within_metres
from geomart.operators.components import connected_components
from geomart.operators.joins import skew_join, with_group_aggregates
from geomart.operators.reach import CUBE_COLUMNS, explode_to_nearby_cubes
from geomart.scratch import checkpointed

_CELLS_PER_CUBE = 8


def _node_id(cell_col: str) -> Column:
    return F.col(cell_col).cast("string")


def _with_cell(df: DataFrame, side: float, max_gap: timedelta) -> DataFrame:
    """Add each row's Cartesian position as ``_place`` and its spatiotemporal grid cell as ``_cell``."""
    cell_indices = {
        axis: F.floor(F.col(f"_place.{axis}") / side) for axis in CUBE_COLUMNS
    }
    cartesian_df = df.withColumn("_place", to_cartesian("x", "y"))
    return cartesian_df.withColumn(
        "_cell", named_struct(slot=time_bucket("micros", max_gap), **cell_indices)
    )


def _is_cell_in_range(point: str, cell: str, side: float, metres: float) -> Column:
    centre_offsets = (
        F.abs(F.col(f"{point}.{axis}") - (F.col(f"{cell}.{axis}") + 0.5) * side)
        for axis in CUBE_COLUMNS
    )
    return (
        sum_columns(
            F.greatest(offset - side / 2, F.lit(0.0)) ** 2 for offset in centre_offsets
        )
        <= metres**2
    )


def _linked_cell_pairs(
    df: DataFrame, metres: float, max_gap: timedelta, side: float
) -> DataFrame:
    """Return the pairs of cells connected by at least one pair of linked rows.

    Each position is joined to the non-empty preceding cells within range, of which there is a bounded number.
    A semi join then stops at the first row in each such cell that is close enough.
    """
    positions = checkpointed(
        df.groupBy("_cell", "_place").agg(
            F.min("micros").alias("first"), F.max("micros").alias("last")
        )
    )
    cube_indices = (
        floor_div(f"other.{axis}", _CELLS_PER_CUBE).alias(name)
        for axis, name in CUBE_COLUMNS.items()
    )
    occupied = (
        positions.select(F.col("_cell").alias("other"))
        .distinct()
        .select("other", "other.slot", *cube_indices)
    )
    candidates = (
        explode_to_nearby_cubes(positions, "_place", metres, side * _CELLS_PER_CUBE)
        .withColumn("slot", F.explode(F.array(F.col("_cell.slot") - 1, "_cell.slot")))
        .join(occupied, ["slot", *CUBE_COLUMNS.values()])
        .filter(
            (F.col("other") < F.col("_cell"))
            & _is_cell_in_range("_place", "other", side, metres)
        )
    )
    neighbors = positions.select(F.struct("_cell", "_place", "last").alias("partner"))
    join_conditions = [
        F.col("other") == F.col("partner._cell"),
        F.col("first") - F.col("partner.last") <= duration_to_micros(max_gap),
        within_metres("_place", "partner._place", metres),
    ]
    linked = candidates.join(neighbors, join_conditions, "left_semi")
    return linked.select(
        _node_id("_cell").alias("a"), _node_id("other").alias("b")
    ).distinct()


def with_chain_aggregates(
    df: DataFrame, metres: float, max_gap: timedelta, **aggregates: Column
) -> DataFrame:
    """Add the named ``aggregates``, computed over each row's chain. ``df`` needs ``x``, ``y`` and ``micros``.

    Two rows are linked if they are at most ``metres`` and ``max_gap`` apart. A chain is a connected component
    of linked rows.

    Grid cells are small enough that all rows within a cell are linked. The graph is built on cells rather than
    rows, so many rows at one location collapse into a single node and generate no pairs.
    """
    side = 0.999 * chord_length(metres) / math.sqrt(3)
    gridded = _with_cell(checkpointed(df), side, max_gap)
    components = connected_components(
        _linked_cell_pairs(gridded, metres, max_gap, side)
    )
    labelled = skew_join(
        gridded.select(*df.columns, _node_id("_cell").alias("node")),
        components,
        ["node"],
    )
    chained = checkpointed(
        labelled.select(*df.columns, F.coalesce("component", "node").alias("_chain"))
    )
    return with_group_aggregates(chained, ["_chain"], **aggregates).drop("_chain")
