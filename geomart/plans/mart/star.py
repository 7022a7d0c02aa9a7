"""Build the star schema tables as DataFrames.

The fact table is derived without joins. Date, type and neighborhood dimension keys are computed from
their values, and detail row ids are reserved together with the incident ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import CRIME, FIRE, Feed
from geomart.functions import keys
from geomart.functions.clock import calendar_fields
from geomart.functions.columns import zero_if_null
from geomart.functions.geometry import to_wkt
from geomart.operators.align import add_missing_columns, conform_to_schema, union_all
from geomart.operators.polygon_index import PolygonIndex
from geomart.operators.surrogate_ids import reserve_ids, deduplicate_into_buckets
from geomart.plans.mart.cleaning import standardize, deduplication_order
from geomart.plans.mart.flat import is_from_feed, read_incidents
from geomart.plans.mart.neighborhoods import (
    FEATURE_COLUMNS,
    build_map_index,
    read_map,
    read_map_index,
)
from geomart.schemas import DIMENSION_IDS, FACT_TABLE, INCIDENT, STAR_SCHEMA
from geomart.scratch import staged
from geomart.session import run_in_parallel
from geomart.sources.tables import FeedRows, read_feeds

Star = dict[str, DataFrame]


def _clean_and_tag_feed(
    feed: Feed, raw_df: DataFrame, index: PolygonIndex
) -> DataFrame:
    return (
        standardize(
            feed,
            deduplicate_into_buckets(
                raw_df, [feed.key], deduplication_order(feed, raw_df)
            ),
        )
        .transform(index.tag, "features")
        .withColumn("incident_rows", F.greatest(F.size("features"), F.lit(1)))
        .transform(
            reserve_ids,
            [feed.key],
            "first_id",
            count=F.col("incident_rows"),
            series=feed.type_id,
        )
        .transform(add_missing_columns, INCIDENT)
        .select(*INCIDENT.names, "features", "first_id", "incident_rows")
    )


def build_tagged_incidents(feeds: FeedRows, index: PolygonIndex) -> DataFrame:
    """Clean and union the raw feeds, returning one row per incident and containing map feature.

    The rows of an incident have the consecutive ids ``first_id`` to ``first_id + incident_rows - 1``.
    """
    return (
        union_all(
            run_in_parallel(
                index.cells.sparkSession,
                lambda feed: _clean_and_tag_feed(feed, feeds[feed], index),
                feeds,
            )
        )
        .select("*", F.posexplode_outer("features").alias("nth", "feature"))
        .withColumn("incident_id", F.col("first_id") + zero_if_null("nth"))
        .select(
            "incident_id", *INCIDENT.names, "feature.*", "first_id", "incident_rows"
        )
    )


def build_type_dimension(incidents: DataFrame) -> DataFrame:
    """Return one row per distinct incident type."""
    types = incidents.select("incident_type").distinct()
    return types.select(
        keys.incident_type_id("incident_type").alias("incident_type_id"),
        "incident_type",
    )


def build_neighborhood_dimension(features: DataFrame) -> DataFrame:
    """Return one row per distinct district, neighborhood and geometry in a parsed map."""
    return features.select(
        keys.neighborhood_id("district", "neighborhood").alias("neighborhood_id"),
        "district",
        "neighborhood",
        to_wkt("geometry_type", "polygons").alias("geometry"),
    ).distinct()


def build_date_dimension(incidents: DataFrame) -> DataFrame:
    """Return one row per distinct incident timestamp, including null. Partitions are sorted for better compression."""
    timestamps = (
        incidents.select("datetime").distinct().sortWithinPartitions("datetime")
    )
    return timestamps.select(
        keys.date_id("datetime").alias("date_id"), "datetime"
    ).withColumns(calendar_fields("datetime"))


def build_detail_dimension(incidents: DataFrame, feed: Feed) -> DataFrame:
    """Build a feed's detail dimension, with one row per incident row, keyed by its ``incident_id``."""
    return conform_to_schema(
        incidents.withColumnRenamed("incident_id", DIMENSION_IDS[feed.details]),
        STAR_SCHEMA[feed.details],
    )


def with_dimension_ids(
    incidents: DataFrame, detail_id: Column, has_neighborhood: Column
) -> DataFrame:
    """Add the fact table's five foreign keys. ``detail_id`` references the detail dimension of the row's feed."""
    return incidents.withColumns(
        {
            "neighborhood_id": F.when(
                has_neighborhood, keys.neighborhood_id("district", "neighborhood")
            ),
            "date_id": keys.date_id("datetime"),
            "incident_type_id": keys.incident_type_id("incident_type"),
            "crime_detail_id": F.when(is_from_feed(CRIME), detail_id),
            "fire_detail_id": F.when(is_from_feed(FIRE), detail_id),
        }
    )


def fact_rows(incidents: DataFrame) -> DataFrame:
    """Return each incident row with its foreign keys, once per detail row with the same natural key.

    An incident inside k features has k rows and k detail rows, so it fans out to k * k fact rows. A null natural
    key gives a null detail id, and a null district or neighborhood name gives a null neighborhood id.
    """
    first_id = F.col("first_id")
    has_natural_key = F.isnotnull(FIRE.key) | F.isnotnull(CRIME.key)
    detail_ids = F.when(
        has_natural_key, F.sequence(first_id, first_id + F.col("incident_rows") - 1)
    )
    exploded_df = incidents.withColumn("detail_id", F.explode_outer(detail_ids))
    has_neighborhood = F.isnotnull("district") & F.isnotnull("neighborhood")
    return with_dimension_ids(exploded_df, F.col("detail_id"), has_neighborhood)


def derive_star(
    feeds: FeedRows, features: DataFrame, own_feed_only: bool = False
) -> Star:
    """Build the six tables from the raw feeds and a parsed map. The feeds are cleaned and tagged once, eagerly.

    Each detail dimension has an all-null row for every row of the other feed; ``own_feed_only`` omits those.
    """
    incidents = staged(
        build_tagged_incidents(feeds, build_map_index(features)).drop("feature_id"),
        "zstd",
    )

    def build_details(feed: Feed) -> DataFrame:
        return build_detail_dimension(
            incidents.filter(is_from_feed(feed)) if own_feed_only else incidents, feed
        )

    return {
        "dim_incident_type": build_type_dimension(incidents),
        "dim_neighborhood": build_neighborhood_dimension(features),
        "dim_date": build_date_dimension(incidents),
        "dim_crime_details": build_details(CRIME),
        "dim_fire_details": build_details(FIRE),
        FACT_TABLE: conform_to_schema(fact_rows(incidents), STAR_SCHEMA[FACT_TABLE]),
    }


def _read_tagged_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tagged_incidents(
        read_feeds(spark, data_dir), read_map_index(spark, data_dir)
    )


def all_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both cleaned feeds in a common schema, with one row per incident and containing map feature."""
    return _read_tagged_incidents(spark, data_dir).select(
        "incident_id", *INCIDENT.names, *FEATURE_COLUMNS
    )


def dim_incident_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incident type dimension from the types present in the feeds."""
    feeds = read_feeds(spark, data_dir).items()
    return build_type_dimension(
        union_all(
            df.select(F.lit(feed.name).alias("incident_type")) for feed, df in feeds
        )
    )


def dim_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neighborhood dimension, with name-based ids and WKT geometries."""
    return build_neighborhood_dimension(read_map(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per distinct incident timestamp."""
    return build_date_dimension(read_incidents(spark, data_dir))


def dim_crime_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crime detail dimension, with one row per tagged incident row."""
    return build_detail_dimension(_read_tagged_incidents(spark, data_dir), CRIME)


def dim_fire_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fire detail dimension, with one row per tagged incident row."""
    return build_detail_dimension(_read_tagged_incidents(spark, data_dir), FIRE)


def fact_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the fact table. Its foreign keys match the dimensions even if those are built in separate runs."""
    return conform_to_schema(
        fact_rows(_read_tagged_incidents(spark, data_dir)), STAR_SCHEMA[FACT_TABLE]
    )
