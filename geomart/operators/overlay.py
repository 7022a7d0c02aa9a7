"""Polygon overlay: apportion the shapes of one layer to those of another by area of overlap."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import array_sum, explode_range
from geomart.functions.geometry import (
    Box,
    Edge,
    area,
    bounding_box,
    contains_point,
    polygon_edges,
)
from geomart.operators.align import union_all
from geomart.operators.box_join import join_boxes
from geomart.operators.costly import where_present, with_costly_columns
from geomart.operators.joins import join_null_safe
from geomart.operators.kernels import compute_overlap_fractions
from geomart.operators.polygon_cells import cell_index, explode_polygons
from geomart.scratch import checkpointed, staged
from geomart.session import run_in_parallel

# Floating-point error can make shapes that only touch appear to overlap by up to this fraction of their area.
_OVERLAP_TOLERANCE = 1e-6
_PAIRS_PER_BATCH = 1000


def _split_into_strips(shapes: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Split each polygon into horizontal strips of twice its mean edge height, collecting the edges in each strip."""
    row, height = F.col("row"), F.col("height")
    mean_edge_height = array_sum(
        F.transform("edges", lambda edge: edge["y2"] - edge["y1"])
    ) / F.size("edges")
    box = Box(
        F.col("west"), (row - 0.001) * height, F.col("east"), (row + 1.001) * height
    )
    return (
        explode_polygons(shapes, attributes)
        .withColumn("height", F.greatest(mean_edge_height * 2, F.lit(1e-9)))
        .select("shape", "part", "height", F.inline_outer("edges"))
        .withColumn(
            "row", explode_range(cell_index("y1", height), cell_index("y2", height))
        )
        .groupBy("row", "shape", "part", "height")
        .agg(
            F.collect_list(F.struct(*Edge._fields)).alias("edges"),
            F.min(F.least("x1", "x2")).alias("west"),
            F.max(F.greatest("x1", "x2")).alias("east"),
        )
        .select(
            "shape",
            F.struct("part", "row", "height", "edges").alias("strip"),
            box.as_struct().alias("strip_box"),
        )
    )


def _flatten_edges(
    edges: Column, polygon_idx: Column, y_min: Column, y_max: Column
) -> Column:
    """Flatten edges into one array in the layout ``compute_overlap_fractions`` expects, without the pair index."""
    return F.flatten(
        F.transform(
            edges,
            lambda edge: F.array(
                polygon_idx.cast("double"), *Edge.of(edge), y_min, y_max
            ),
        )
    )


def _with_overlap_fraction(pairs: DataFrame) -> DataFrame:
    """Add ``share``, the fraction of the area of ``polygons`` covered by ``strips``."""

    @F.arrow_udf("double")
    def overlap_udf(edge_arrays: pa.Array) -> pa.Array:
        fractions = [np.empty(0)]
        for start in range(0, len(edge_arrays), _PAIRS_PER_BATCH):
            batch = edge_arrays.slice(start, _PAIRS_PER_BATCH)
            pair_idx = np.repeat(
                np.arange(len(batch)), batch.value_lengths().to_numpy() // 7
            )
            edges = np.column_stack(
                [pair_idx, batch.flatten().to_numpy().reshape(-1, 7)]
            )
            fractions.append(compute_overlap_fractions(edges, len(batch)))
        return pa.array(np.concatenate(fractions))

    def flatten_polygon(rings: Column, polygon_idx: Column) -> Column:
        return _flatten_edges(
            polygon_edges(rings), polygon_idx, F.lit(float("-inf")), F.lit(float("inf"))
        )

    def flatten_strip(strip: Column) -> Column:
        row, height = strip["row"], strip["height"]
        return _flatten_edges(
            strip["edges"], -1 - strip["part"], row * height, (row + 1) * height
        )

    edges = F.flatten(
        F.concat(
            F.transform("polygons", flatten_polygon),
            F.transform("strips", flatten_strip),
        )
    )
    return where_present(
        with_costly_columns(pairs, edges=edges).withColumn(
            "share", overlap_udf("edges")
        ),
        "share",
    )


def overlay(
    subjects: DataFrame,
    attributes: Sequence[str],
    cover: DataFrame,
    cover_attributes: Sequence[str],
) -> DataFrame:
    """Pair each subject with every ``cover`` shape it overlaps, adding the fraction of its area inside as ``share``.

    Subjects with null ``polygons`` are skipped. The rest are joined only to the cover strips that intersect their
    bounding box. If no edge in those strips is near the box, which is typical for small subjects, one point-in-polygon
    test decides between full and no overlap, and only IDs and flags are shuffled. Edges are collected only for the
    remaining pairs, whose exact overlap is computed in batches.
    """
    geometry_columns = {
        "box": bounding_box(F.flatten("polygons")).as_struct(),
        "is_flat": area("polygons") <= 0,
    }
    boxed = (
        subjects.filter(F.isnotnull("polygons"))
        .select(*attributes, "polygons")
        .withColumns(geometry_columns)
    )
    boxed, strips = run_in_parallel(
        subjects.sparkSession,
        staged,
        [boxed, _split_into_strips(cover, cover_attributes)],
    )
    box, edges = Box.of("box"), F.col("strip.edges")
    is_corner_strip = F.col("strip.row") == cell_index(box.south, F.col("strip.height"))
    is_near_boundary = F.bool_or(
        F.exists(edges, lambda edge: Edge.of(edge).box.meets(box))
    )
    is_inside = F.bool_or(is_corner_strip & contains_point(edges, box.west, box.south))
    status = F.when(
        is_near_boundary | is_inside & F.bool_or("is_flat"), "measure"
    ).when(is_inside, "inside")
    pair_keys = [*attributes, "shape"]
    pairs = (
        join_boxes(boxed.drop("polygons"), "box", strips, "strip_box")
        .groupBy(*pair_keys)
        .agg(status.alias("fate"))
    )
    pairs = checkpointed(pairs.filter(F.isnotnull("fate")))

    unresolved = join_null_safe(
        pairs.filter(F.col("fate") == "measure"), boxed, attributes
    )
    measured = _with_overlap_fraction(
        join_boxes(
            checkpointed(unresolved.withColumnRenamed("shape", "wanted")),
            "box",
            strips,
            "strip_box",
        )
        .filter(F.col("shape") == F.col("wanted"))
        .groupBy(*pair_keys)
        .agg(
            F.first("polygons").alias("polygons"),
            F.collect_list("strip").alias("strips"),
        )
    )
    contained = pairs.filter(F.col("fate") == "inside").withColumn("share", F.lit(1.0))
    overlaps = union_all(
        df.select(*attributes, "shape.*", "share") for df in (contained, measured)
    )
    return overlaps.filter(F.col("share") > _OVERLAP_TOLERANCE)
