"""K-means (Lloyd's algorithm): a single iteration for low-dimensional points, and full clustering of sparse points."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import zero_if_null, named_struct, sum_if
from geomart.operators.joins import lookup_join
from geomart.operators.kernels import nearest_centroid
from geomart.scratch import checkpointed

# Squared distances that differ by less than this are treated as equal, to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-13


def update_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each point to its nearest centroid and return the updated centroids and their total weights.

    ``points`` needs a ``vector`` of doubles and a ``weight``. A centroid with no points is left unchanged. Each task
    reduces its points to one partial sum per centroid.
    """
    shape = (len(centroids), centroids.shape[1] + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, shape[1] - 1)
            weights = batch["weight"].to_numpy()[:, None]
            np.add.at(
                sums,
                nearest_centroid(vectors, centroids),
                np.hstack([vectors * weights, weights]),
            )
        yield pa.record_batch({"slot": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = points.select("vector", "weight").mapInArrow(
        compute_partial_sums, "slot long, part double"
    )
    totals = np.zeros(shape)
    for flat_idx, total in partial_sums.groupBy("slot").sum("part").collect():
        totals.flat[flat_idx] = total
    sums, weights = totals[:, :-1], totals[:, -1:]
    return (
        np.divide(sums, weights, out=centroids.copy(), where=weights > 0),
        weights.ravel(),
    )


def _with_squared_distances(
    entries: DataFrame, assignments: DataFrame, count: int
) -> DataFrame:
    """Add ``squares`` to ``assignments``: an array of squared distances to each centroid, null for empty clusters."""
    value = F.col("value")
    sizes = dict(assignments.dropna().groupBy("cluster").count().collect())
    means = (
        sum_if(F.col("cluster") == n, value / size).alias(f"mean_{n}")
        for n, size in sizes.items()
    )
    centroids = checkpointed(
        entries.join(assignments, "point").groupBy("dimension").agg(*means)
    )
    sq_norms = dict(
        zip(
            sizes,
            centroids.agg(*(F.sum(F.col(f"mean_{n}") ** 2) for n in sizes)).first(),
        )
    )
    sq_distances = {
        n: F.sum(value * (value - 2 * F.col(f"mean_{n}"))) + sq_norm
        for n, sq_norm in sq_norms.items()
    }
    by_point = lookup_join(entries, centroids, ["dimension"]).groupBy("point")
    distances_df = by_point.agg(
        F.array(*(sq_distances.get(n, F.lit(None)) for n in range(count))).alias(
            "squares"
        )
    )
    return checkpointed(distances_df.join(assignments, "point"))


def _sample_next_centroid(points: DataFrame, seed: int) -> object:
    """Sample a point for k-means++, weighted by ``chance`` and using a hash in place of a random number.

    Returns None if no point has a weight above the rounding tolerance.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "point"), 11) + 1) / 2**53
    sampling_key = named_struct(luck=F.log(uniform) / F.col("chance"), point="point")
    return (
        points.filter(F.col("chance") > _ROUNDING_TOLERANCE)
        .agg(F.max(sampling_key)["point"])
        .first()[0]
    )


def cluster_points(entries: DataFrame, count: int) -> DataFrame:
    """Run k-means and return each ``point`` with its nearest ``cluster`` and its ``distance`` to that centroid.

    Points are given in long format as rows of ``point``, ``dimension`` and ``value``. Centroids are also kept in a
    DataFrame, so any number of dimensions is supported. The result has ``count`` clusters, or one per distinct point
    if there are fewer. A point is reassigned only if that lowers the sum of squares by more than the rounding
    tolerance, so no assignment can repeat and the loop is guaranteed to terminate.
    """
    entries = checkpointed(entries)
    cluster = F.col("cluster")
    min_sq_dist = F.array_min("squares")
    initial_columns = {
        "cluster": F.lit(None).cast("int"),
        "squares": F.array(F.lit(1.0)),
    }
    points = checkpointed(
        entries.select("point").distinct().withColumns(initial_columns)
    )
    seed = 0
    sq_dist = F.get("squares", cluster)
    should_reassign = cluster.isNull() | (sq_dist > min_sq_dist + _ROUNDING_TOLERANCE)
    while True:
        used_clusters, num_to_reassign = points.agg(
            F.collect_set(cluster), F.count_if(should_reassign)
        ).first()
        empty_cluster = min(set(range(count)) - set(used_clusters), default=None)
        sampled_point = (
            None
            if empty_cluster is None
            else _sample_next_centroid(
                points.withColumn("chance", F.coalesce(sq_dist, min_sq_dist)), seed
            )
        )
        if sampled_point is not None:
            new_cluster = F.when(F.col("point") == sampled_point, empty_cluster)
            seed = seed + 1
        elif num_to_reassign:
            new_cluster = F.when(
                should_reassign,
                F.array_position("squares", min_sq_dist).cast("int") - 1,
            )
        else:
            return points.select(
                "point",
                cluster,
                F.sqrt(
                    zero_if_null(F.when(sq_dist > _ROUNDING_TOLERANCE, sq_dist))
                ).alias("distance"),
            )
        points = _with_squared_distances(
            entries,
            points.select("point", new_cluster.otherwise(cluster).alias("cluster")),
            count,
        )
