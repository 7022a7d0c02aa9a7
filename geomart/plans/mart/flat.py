"""A narrow table with one row per incident across both feeds, so that reports do not double count."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FEEDS, Feed
from geomart.functions.addresses import address_key
from geomart.functions.earth import has_valid_coordinates
from geomart.operators.align import union_all
from geomart.operators.dedupe import keep_latest
from geomart.plans.mart.cleaning import standardize
from geomart.plans.mart.neighborhoods import read_map_index, with_neighborhood
from geomart.schemas import DELIVERY_METADATA
from geomart.sources.tables import FeedRows, read_feeds

INCIDENT_KEY = ["incident_type", "incident_key"]


def is_from_feed(feed: Feed) -> Column:
    """Return whether an incident belongs to ``feed``."""
    return F.col("incident_type") == feed.name


def counts_by_feed() -> list[Column]:
    """Return the aggregate expressions ``fire_incidents`` and ``crime_incidents``."""
    return [
        F.count_if(is_from_feed(feed)).alias(f"{feed.name}_incidents") for feed in FEEDS
    ]


def union_incident_records(feeds: FeedRows) -> DataFrame:
    """Standardize and union all rows of the feeds, keeping their common columns. Supports streaming DataFrames."""
    return union_all(
        standardize(feed, df)
        .withColumnsRenamed({feed.key: "incident_key", feed.category: "category"})
        .select(
            *INCIDENT_KEY,
            *DELIVERY_METADATA.names,
            "category",
            "datetime",
            "address",
            "longitude",
            "latitude",
        )
        for feed, df in feeds.items()
    )


def current_incidents(feeds: FeedRows) -> DataFrame:
    """Return the latest record for each incident, with its ``address_key`` and a ``located`` flag."""
    return keep_latest(union_incident_records(feeds), INCIDENT_KEY).select(
        *INCIDENT_KEY,
        "category",
        "datetime",
        "address",
        address_key("address").alias("address_key"),
        "longitude",
        "latitude",
        has_valid_coordinates().alias("located"),
    )


def read_incidents(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Read the current incidents, for jobs that do not need the neighborhood map."""
    return current_incidents(read_feeds(spark, data_dir, feeds))


def read_flat_incidents(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Read the current incidents and tag each with at most one neighborhood."""
    return with_neighborhood(
        read_incidents(spark, data_dir, feeds), read_map_index(spark, data_dir)
    )


def incident_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incident across both feeds, with a single neighborhood even where features overlap."""
    return read_flat_incidents(spark, data_dir)
