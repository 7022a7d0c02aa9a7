"""Incident-based analysis of the neighborhood map: overlaps, densities, key collisions and police beats."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.functions.columns import all_of
from geomart.functions.earth import area_square_kilometres
from geomart.functions.keys import legacy_neighborhood_id
from geomart.operators.joins import with_totals
from geomart.operators.pairs import count_cooccurrences
from geomart.operators.polygon_index import PolygonIndex
from geomart.plans.mart.cleaning import crime_feed_clean
from geomart.plans.mart.flat import counts_by_feed, read_incidents
from geomart.plans.mart.neighborhoods import (
    FEATURE_COLUMNS,
    build_map_index,
    read_map,
    read_map_index,
    with_neighborhood,
)
from geomart.scratch import checkpointed

_NAME_COLUMNS = ["district", "neighborhood"]


def find_overlapping_features(incidents: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return the pairs of features that have at least one incident in common."""
    tagged = index.tag(incidents.select("longitude", "latitude"), "members")
    a, b = F.col("a"), F.col("b")
    return count_cooccurrences(checkpointed(tagged.groupBy("members").count())).select(
        a["feature_id"].alias("feature_a"),
        b["feature_id"].alias("feature_b"),
        F.col("together").alias("shared_incidents"),
        F.col("with_a").alias("incidents_a"),
        F.col("with_b").alias("incidents_b"),
        all_of(a[name].eqNullSafe(b[name]) for name in _NAME_COLUMNS).alias(
            "same_names"
        ),
    )


def incident_density(incidents: DataFrame, features: DataFrame) -> DataFrame:
    """Return the area, incident counts and incident density of each feature with a well-formed geometry.

    An incident that falls in several features is counted in each.
    """
    points = incidents.select("incident_type", "longitude", "latitude")
    counts = (
        build_map_index(features)
        .left_join(points)
        .groupBy("feature_id")
        .agg(*counts_by_feed())
    )
    total = F.col("fire_incidents") + F.col("crime_incidents")
    area = F.col("area_km2")
    return (
        features.filter(F.isnotnull("polygons"))
        .select(*FEATURE_COLUMNS, area_square_kilometres("polygons").alias("area_km2"))
        .join(counts, "feature_id", "left")
        .fillna(0, ["fire_incidents", "crime_incidents"])
        .withColumn("incidents_per_km2", F.when(area > 0, total / area))
    )


def legacy_key_collisions(incidents: DataFrame, features: DataFrame) -> DataFrame:
    """Return each (district, neighborhood) pair's legacy 32-bit id and how many pairs and incidents share that id."""
    tagged = with_neighborhood(
        incidents.select("longitude", "latitude"), build_map_index(features)
    )
    id_window = Window.partitionBy("legacy_id")
    return (
        features.select(*FEATURE_COLUMNS)
        .join(tagged.groupBy("feature_id").count(), "feature_id", "left")
        .fillna(0, ["count"])
        .groupBy(
            *_NAME_COLUMNS,
            F.concat(*_NAME_COLUMNS).alias("joined_name"),
            legacy_neighborhood_id(*_NAME_COLUMNS).alias("legacy_id"),
        )
        .agg(F.count("*").alias("features"), F.sum("count").alias("incidents"))
        .withColumn("sharing_pairs", F.count("*").over(id_window))
        .withColumn("merged_incidents", F.sum("incidents").over(id_window))
    )


def beat_crosswalk(reports: DataFrame, index: PolygonIndex) -> DataFrame:
    """Count cleaned crime reports by beat and neighborhood, with each pair's share of the beat and the neighborhood."""
    counts = (
        with_neighborhood(
            reports.filter(F.isnotnull("beat")).select("beat", "longitude", "latitude"),
            index,
        )
        .filter(F.isnotnull("feature_id"))
        .groupBy("beat", *_NAME_COLUMNS)
        .agg(F.count("*").alias("reports"))
    )
    count = F.col("reports")
    beat_window = Window.partitionBy("beat")
    return with_totals(counts, "reports", of_neighborhood=_NAME_COLUMNS).select(
        *counts.columns,
        (count / F.sum(count).over(beat_window)).alias("share_of_beat"),
        (count / F.col("of_neighborhood")).alias("share_of_neighborhood"),
        (
            F.row_number().over(beat_window.orderBy(count.desc(), *_NAME_COLUMNS)) == 1
        ).alias("is_main"),
    )


def neighborhood_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the overlapping map features that cause the mart to double-count incidents."""
    return find_overlapping_features(
        read_incidents(spark, data_dir), read_map_index(spark, data_dir)
    )


def neighborhood_incident_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidents per square kilometre for each neighborhood."""
    return incident_density(read_incidents(spark, data_dir), read_map(spark, data_dir))


def neighborhood_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which neighborhoods and incidents would be merged by the legacy id, a hash of the concatenated names."""
    return legacy_key_collisions(
        read_incidents(spark, data_dir), read_map(spark, data_dir)
    )


def beat_neighborhood_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map police beats to neighborhoods using crime report locations, since beats have no boundary data."""
    return beat_crosswalk(
        crime_feed_clean(spark, data_dir), read_map_index(spark, data_dir)
    )
