"""K-means jobs for standby post placement and neighborhood clustering."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FIRE
from geomart.functions.earth import coordinate_to_double
from geomart.operators.kmeans import cluster_points, update_centroids
from geomart.plans.mart.flat import incident_flat, is_from_feed, read_flat_incidents
from geomart.scratch import checkpointed
from geomart.session import create_small_df

# The length of a degree of longitude in degrees of latitude, at the city's latitude.
LONGITUDE_SCALE = 0.7

_POST_SCHEMA = "start_district string, longitude double, latitude double, calls bigint"


def fit_post_locations(
    incidents: DataFrame,
    max_iterations: int = 10,
    longitude_scale: float = LONGITUDE_SCALE,
) -> DataFrame:
    """Place standby posts by running k-means on fire calls, initialized at each district's mean call location.

    Calls at the same location are pre-aggregated into one weighted point. The driver collects one row per district.
    """
    weight = F.col("weight")
    points = checkpointed(
        incidents.filter(is_from_feed(FIRE) & F.isnotnull("feature_id"))
        .groupBy(
            "district",
            (coordinate_to_double("longitude") * longitude_scale).alias("x"),
            coordinate_to_double("latitude").alias("y"),
        )
        .agg(F.count("*").alias("weight"))
    )
    weighted_mean = F.array(
        *(F.sum(F.col(axis) * weight) / F.sum(weight) for axis in "xy")
    )
    by_district = points.filter(F.isnotnull("district")).groupBy("district")
    seeds = sorted(
        by_district.agg(
            weighted_mean.alias("post"), F.sum(weight).alias("calls")
        ).collect()
    )

    vectors = points.select(F.array("x", "y").alias("vector"), weight)
    centroids, call_counts = np.array([seed.post for seed in seeds]), [
        seed.calls for seed in seeds
    ]
    for _ in range(max_iterations if seeds else 0):
        previous_centroids = centroids
        centroids, call_counts = update_centroids(vectors, centroids)
        if np.array_equal(centroids, previous_centroids):
            break
    rows = [
        (seed.district, x / longitude_scale, y, int(n))
        for seed, (x, y), n in zip(seeds, centroids, call_counts)
    ]
    return create_small_df(incidents.sparkSession, rows, _POST_SCHEMA)


def cluster_profiles(incidents: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster neighborhoods by their distribution of call types and offense groups."""
    neighborhood_keys = ["district", "neighborhood"]
    point_id = F.to_json(F.struct(*neighborhood_keys)).alias("point")
    dimension = F.concat_ws(" ", "incident_type", "category")
    counts = (
        incidents.dropna(subset=["feature_id", "category"])
        .groupBy(*neighborhood_keys, dimension.alias("dimension"))
        .count()
    )
    counts = checkpointed(counts.select("*", point_id))
    totals = counts.groupBy("point", *neighborhood_keys).agg(
        F.sum("count").alias("incidents")
    )
    share = (F.col("count") / F.col("incidents")).alias("value")
    assignments = cluster_points(
        counts.join(totals, "point").select("point", "dimension", share), num_clusters
    )
    return totals.join(assignments, "point").select(
        *neighborhood_keys,
        "incidents",
        F.col("cluster").alias("cluster_id"),
        "distance"
    )


def response_post_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standby post location per district after up to ten k-means iterations on the fire calls."""
    return fit_post_locations(read_flat_incidents(spark, data_dir, [FIRE]))


def neighborhood_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign neighborhoods to six clusters by incident mix, with each one's distance to its centroid."""
    return cluster_profiles(incident_flat(spark, data_dir))
