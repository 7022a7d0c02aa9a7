"""Deduplicate, repair and parse raw feed rows into one typed row per incident."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import CRIME, FIRE, Feed
from geomart.functions.parsing import is_number
from geomart.operators.align import parse_columns, rename_columns
from geomart.operators.dedupe import (
    descending_order,
    deduplicate_by_key,
    latest_first_order,
)
from geomart.operators.repair import rotate_columns_left
from geomart.schemas import CRIME_FEED, DELIVERY_METADATA, RAW_TABLES
from geomart.sources.tables import read_table

# In a shifted crime row, the end time is in the first of these columns and the other values are one column to the right.
SHIFTED_COLUMNS = CRIME_FEED.names[CRIME_FEED.names.index("report_datetime") :]


def is_shifted() -> Column:
    """Return whether a crime row is shifted: its last column is numeric, so the value can only be the latitude."""
    return is_number("offense_end_datetime")


def repair_crime_rows(rows: DataFrame) -> DataFrame:
    """Move the values of shifted rows back to the correct columns and add a ``repaired`` flag."""
    return rotate_columns_left(
        rows.withColumn("repaired", is_shifted()), SHIFTED_COLUMNS, F.col("repaired")
    )


def standardize(feed: Feed, rows: DataFrame) -> DataFrame:
    """Repair a feed's rows, parse and rename its columns, and add ``incident_type``. Supports streaming DataFrames."""
    if feed is CRIME:
        rows = repair_crime_rows(rows).drop("repaired")
    typed_df = rename_columns(parse_columns(rows, feed.schema), feed.renames)
    return typed_df.withColumn("incident_type", F.lit(feed.name))


def to_raw_schema(feed: Feed, extract_df: DataFrame) -> DataFrame:
    """Conform an extract's feed columns to the raw table schema: typed for fire, strings for crime."""
    return parse_columns(extract_df.select(*feed.schema.names), RAW_TABLES[feed.table])


def deduplication_order(feed: Feed, rows: DataFrame) -> list[Column]:
    """Return the sort order that selects which row to keep for each key.

    The latest record is kept, regardless of arrival time. Without ``record_id``, sort by all feed columns descending.
    """
    return (
        latest_first_order()
        if "record_id" in rows.columns
        else descending_order(feed.schema.names)
    )


def clean_feed(feed: Feed, rows: DataFrame) -> DataFrame:
    """Deduplicate and standardize a feed, returning one row per incident."""
    return standardize(
        feed,
        deduplicate_by_key(rows, [feed.key], deduplication_order(feed, rows)).drop(
            *DELIVERY_METADATA.names
        ),
    )


def crime_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw crime row, still unparsed, with shifted values moved back to the correct columns."""
    return repair_crime_rows(read_table(spark, data_dir, CRIME.table)).drop("landed_at")


def fire_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each fire call."""
    return clean_feed(FIRE, read_table(spark, data_dir, FIRE.table))


def crime_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each crime report, repaired and typed. Unparseable values become null."""
    return clean_feed(CRIME, read_table(spark, data_dir, CRIME.table))
