"""Diagnose and correct incident coordinates that are missing, invalid or outside every neighborhood."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.columns import first_matching_label, zero_if_null
from geomart.functions.parsing import regexp_extract_or_null
from geomart.operators.joins import skew_join
from geomart.operators.nearest import with_nearest_shape
from geomart.operators.polygon_index import PolygonIndex
from geomart.plans.mart.cleaning import fire_feed_clean
from geomart.plans.mart.flat import INCIDENT_KEY, read_incidents
from geomart.plans.mart.neighborhoods import (
    FEATURE_COLUMNS,
    build_map_index,
    read_map,
    read_map_index,
    with_neighborhood,
)
from geomart.schemas import COORDINATE
from geomart.scratch import checkpointed

FALLBACK_METRES = 500

_MILLIMETRE_IN_METRES = 0.001
_DEGREES_PATTERN = r"(-?\d{1,3}(?:\.\d{1,20})?)"
_WKT_POINT_PATTERN = rf"^POINT \({_DEGREES_PATTERN} {_DEGREES_PATTERN}\)\z"


def check_location_text(calls: DataFrame) -> DataFrame:
    """Validate each call's coordinates against its ``report_location`` WKT point.

    The WKT point replaces coordinates that are missing, (0, 0) or swapped.
    """
    x, y, longitude, latitude = map(F.col, ["x", "y", "longitude", "latitude"])
    verdict_conditions = {
        "no_text": x.isNull(),
        "agrees": (x == longitude) & (y == latitude),
        "recovered": longitude.isNull()
        | latitude.isNull()
        | ((longitude == 0) & (latitude == 0)),
        "swapped": (x == latitude) & (y == longitude),
    }
    use_wkt_point = F.col("verdict").isin("recovered", "swapped")
    return (
        calls.withColumn(
            "x",
            regexp_extract_or_null("report_location", _WKT_POINT_PATTERN, 1).cast(
                COORDINATE
            ),
        )
        .withColumn(
            "y",
            regexp_extract_or_null("report_location", _WKT_POINT_PATTERN, 2).cast(
                COORDINATE
            ),
        )
        .withColumn(
            "verdict", first_matching_label(verdict_conditions, otherwise="differs")
        )
        .select(
            "incident_number",
            "verdict",
            F.when(use_wkt_point, x).otherwise(longitude).alias("best_longitude"),
            F.when(use_wkt_point, y).otherwise(latitude).alias("best_latitude"),
        )
    )


def explain_untagged(incidents: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return the incidents that match no map feature, each labeled with a ``reason``."""
    points = incidents.select(*INCIDENT_KEY, "longitude", "latitude")
    reason_conditions = {
        "no_coordinates": F.isnull("longitude") | F.isnull("latitude"),
        "zero_point": (F.col("longitude") == 0) & (F.col("latitude") == 0),
        "on_border": F.size("bordered") > 0,
        "swapped": F.size("mirrored") > 0,
    }
    return (
        index.tag(points, "inside")
        .filter(F.size("inside") == 0)
        .transform(index.tag, "bordered", on_border=True)
        .transform(index.tag, "mirrored", x="latitude", y="longitude")
        .select(
            *points.columns,
            first_matching_label(reason_conditions, otherwise="outside").alias(
                "reason"
            ),
        )
    )


def nearest_features(
    incidents: DataFrame, features: DataFrame, max_distance_m: float = FALLBACK_METRES
) -> DataFrame:
    """Return located incidents that match no parsed map feature, with the nearest one within ``max_distance_m``."""
    points = incidents.filter(F.col("located")).select(
        *INCIDENT_KEY, "longitude", "latitude"
    )
    unmatched = (
        build_map_index(features)
        .tag(points, "inside")
        .filter(F.size("inside") == 0)
        .drop("inside")
    )
    distance = F.when(F.col("distance_m") < _MILLIMETRE_IN_METRES, 0.0).otherwise(
        F.col("distance_m")
    )
    nearest = with_nearest_shape(
        unmatched,
        features,
        FEATURE_COLUMNS,
        max_distance_m,
        tie_metres=_MILLIMETRE_IN_METRES,
    )
    return nearest.select(*INCIDENT_KEY, *FEATURE_COLUMNS, distance.alias("distance_m"))


def impute_coordinates_from_address(
    incidents: DataFrame, index: PolygonIndex
) -> DataFrame:
    """Impute unlocated incidents with the most frequent point for their feed and address, then tag the neighborhood."""
    join_keys = ["address_key", "incident_type"]
    is_located = F.col("located")
    incidents = checkpointed(
        incidents.select(
            *INCIDENT_KEY, "address_key", "longitude", "latitude", is_located
        )
    )
    most_common_first = F.struct(-F.col("count"), "longitude", "latitude", "count")
    most_common_points = (
        incidents.filter(is_located & F.isnotnull("address_key"))
        .groupBy(*join_keys, "longitude", "latitude")
        .count()
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("donors"), F.min(most_common_first).alias("usual"))
    )
    unlocated = incidents.filter(~is_located).select(*INCIDENT_KEY, "address_key")
    imputed = skew_join(unlocated, most_common_points, join_keys).select(
        *INCIDENT_KEY,
        "usual.longitude",
        "usual.latitude",
        zero_if_null("donors").alias("donors"),
        zero_if_null("usual.count").alias("agreeing_donors"),
    )
    return with_neighborhood(imputed, index).drop("feature_count", "feature_id")


def report_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fire call's coordinates against its location text and return the best available coordinates."""
    return check_location_text(fire_feed_clean(spark, data_dir))


def untagged_incident_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each untagged incident did not match a neighborhood."""
    return explain_untagged(
        read_incidents(spark, data_dir), read_map_index(spark, data_dir)
    )


def nearest_neighborhood_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighborhood for incidents on a boundary or just outside the mapped area."""
    return nearest_features(read_incidents(spark, data_dir), read_map(spark, data_dir))


def address_coordinate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute coordinates and a neighborhood for unlocated incidents from other incidents at the same address."""
    return impute_coordinates_from_address(
        read_incidents(spark, data_dir), read_map_index(spark, data_dir)
    )
