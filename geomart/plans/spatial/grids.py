"""Heat maps and hot spots on a regular grid, independent of neighborhood boundaries."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.columns import (
    ColumnOrName,
    explode_range,
    floor_div,
    stack,
    sum_if,
)
from geomart.functions.earth import grid_cell
from geomart.operators.components import with_component
from geomart.operators.joins import with_group_aggregates
from geomart.plans.mart.flat import read_incidents
from geomart.scratch import checkpointed

ZOOM_LEVELS = (50, 200, 800)


def count_by_cell(
    incidents: DataFrame, cells_per_degree: int, *keys: ColumnOrName
) -> DataFrame:
    """Count the located ``incidents`` by grid cell and ``keys``."""
    x = grid_cell("longitude", cells_per_degree)
    y = grid_cell("latitude", cells_per_degree)
    grouped = incidents.filter(F.col("located")).groupBy(
        *keys, x.alias("cell_x"), y.alias("cell_y")
    )
    return grouped.agg(F.count("*").alias("incidents"))


def explode_to_neighbors(cells: DataFrame, radius: Column | int) -> DataFrame:
    """Replicate each row to every cell in the surrounding square, including its own, with offsets ``dx`` and ``dy``."""
    return (
        cells.withColumn("dx", explode_range(-radius, radius))
        .withColumn("dy", explode_range(-radius, radius))
        .withColumns(
            {
                "cell_x": F.col("cell_x") + F.col("dx"),
                "cell_y": F.col("cell_y") + F.col("dy"),
            }
        )
    )


def chebyshev_distance() -> Column:
    """Return the Chebyshev distance of an ``explode_to_neighbors`` row from its source cell."""
    return F.greatest(F.abs("dx"), F.abs("dy"))


def heat_map(
    incidents: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Return raw and smoothed (3x3 binomial kernel) counts per cell at each zoom level, given in cells per degree.

    Incidents are aggregated once, on a base grid that subdivides every level, and then rolled up.
    """
    base_resolution = math.lcm(*zoom_levels)
    cell_keys = ["incident_type", "cells_per_degree", "cell_x", "cell_y"]
    counts = (
        count_by_cell(incidents, base_resolution, "incident_type")
        .select(
            "*",
            stack(
                ["cells_per_degree", "step"],
                *((level, base_resolution // level) for level in zoom_levels)
            ),
        )
        .withColumns(
            {name: floor_div(name, F.col("step")) for name in ("cell_x", "cell_y")}
        )
        .groupBy(*cell_keys)
        .agg(F.sum("incidents").alias("count"))
    )
    weighted_count = F.col("count") * (2 - F.abs("dx")) * (2 - F.abs("dy"))
    return (
        explode_to_neighbors(counts, 1)
        .groupBy(*cell_keys)
        .agg(
            sum_if(chebyshev_distance() == 0, "count").alias("incidents"),
            (F.sum(weighted_count) / 16).alias("heat"),
        )
    )


def hot_spots(incidents: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Find the cells with at least twice the mean count and group adjacent ones into connected regions."""

    def node_id(dx: int, dy: int) -> Column:
        return F.concat_ws(" ", F.col("cell_x") + dx, F.col("cell_y") + dy)

    counts = checkpointed(count_by_cell(incidents, cells_per_degree))
    num_cells, total_incidents = counts.agg(F.count("*"), F.sum("incidents")).first()
    threshold = math.ceil(Fraction(2 * total_incidents, num_cells)) if num_cells else 0
    dense_cells = counts.filter(F.col("incidents") >= threshold).withColumn(
        "node", node_id(0, 0)
    )
    forward_neighbors = F.array(
        node_id(0, 1), node_id(1, -1), node_id(1, 0), node_id(1, 1)
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(forward_neighbors).alias("b")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("b")), "b", "left_semi"
    )
    return with_group_aggregates(
        with_component(dense_cells, edges),
        ["component"],
        region_x=F.min("cell_x"),
        region_y=F.min_by("cell_y", F.struct("cell_x", "cell_y")),
        region_cells=F.count("*"),
        region_incidents=F.sum("incidents"),
    ).drop("node", "component")


def grid_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed heat map for each feed at three zoom levels."""
    return heat_map(read_incidents(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense grid cells of both feeds combined and assign each to a hot spot region."""
    return hot_spots(read_incidents(spark, data_dir))
