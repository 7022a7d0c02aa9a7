"""Jobs on the two polygon layers: the neighborhood map and the land parcels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.earth import area_square_kilometres
from geomart.operators.align import union_all
from geomart.operators.joins import join_null_safe
from geomart.operators.overlay import overlay
from geomart.operators.polygon_index import PolygonIndex
from geomart.operators.shapes import parse_geometry, with_geometry_validity
from geomart.plans.mart.flat import INCIDENT_KEY, counts_by_feed, read_incidents
from geomart.plans.mart.neighborhoods import FEATURE_COLUMNS, read_map
from geomart.scratch import checkpointed
from geomart.sources.tables import read_table

PARCEL_COLUMNS = ["parcel_id", "land_use"]

_LAYER_ID_COLUMNS = {"neighborhoods": "feature_id", "parcels": "parcel_id"}


def read_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the land parcels and parse their geometry."""
    return parse_geometry(read_table(spark, data_dir, "parcels"))


def filter_valid_shapes(shapes: DataFrame) -> DataFrame:
    """Keep the shapes that are well-formed and have no self-intersecting rings."""
    return with_geometry_validity(shapes).filter(F.col("verdict") == "ok")


def rates_by_land_use(incidents: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return the valid parcel count, area, incident counts and incident rate for each land use.

    Parcels with identical geometry are deduplicated for the area and incident counts. Where parcels partially overlap,
    the shared area and its incidents both count once per parcel, so the rate is not inflated. Each distinct point is
    looked up only once.
    """
    by_geometry = filter_valid_shapes(parcels).groupBy("land_use", "polygons")
    distinct_parcels = checkpointed(
        by_geometry.agg(
            F.min("parcel_id").alias("parcel_id"), F.count("*").alias("parcels")
        )
    )
    count_columns = ["fire_incidents", "crime_incidents"]
    counts = (
        PolygonIndex.build(distinct_parcels, PARCEL_COLUMNS)
        .left_join(incidents.groupBy("longitude", "latitude").agg(*counts_by_feed()))
        .filter(F.isnotnull("parcel_id"))
        .groupBy("land_use")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    area = F.sum(area_square_kilometres("polygons")).alias("area_km2")
    land_use_totals = distinct_parcels.groupBy("land_use").agg(
        F.sum("parcels").alias("parcels"), area
    )
    rate = F.when(
        F.col("area_km2") > 0,
        (F.col("fire_incidents") + F.col("crime_incidents")) / F.col("area_km2"),
    )
    return (
        join_null_safe(land_use_totals, counts, ["land_use"], "left")
        .fillna(0, count_columns)
        .withColumn("incidents_per_km2", rate)
    )


def shape_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every geometry in both layers, for review before they are used in spatial joins."""
    shapes = union_all(
        read_table(spark, data_dir, layer).select(
            F.lit(layer).alias("layer"), F.col(key).alias("shape_id"), "geometry"
        )
        for layer, key in _LAYER_ID_COLUMNS.items()
    )
    return with_geometry_validity(parse_geometry(shapes)).select(
        "layer", "shape_id", "verdict", "positions"
    )


def point_in_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to every land parcel that contains it, keeping unmatched incidents."""
    points = read_incidents(spark, data_dir).select(
        *INCIDENT_KEY, "longitude", "latitude"
    )
    parcel_index = PolygonIndex.build(read_parcels(spark, data_dir), PARCEL_COLUMNS)
    return parcel_index.left_join(points).select(*INCIDENT_KEY, *PARCEL_COLUMNS)


def parcel_neighborhood_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each valid parcel's area that lies in each valid neighborhood."""
    parcels = filter_valid_shapes(read_parcels(spark, data_dir))
    features = filter_valid_shapes(read_map(spark, data_dir))
    shares = overlay(parcels, PARCEL_COLUMNS, features, FEATURE_COLUMNS)
    return shares.select(
        "parcel_id", "feature_id", "land_use", "district", "neighborhood", "share"
    )


def land_use_incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidents per square kilometre by land use, for targeting inspections and patrols."""
    return rates_by_land_use(
        read_incidents(spark, data_dir), read_parcels(spark, data_dir)
    )
