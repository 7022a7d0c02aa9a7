"""Streaming ingestion of landed CSV files, neighborhood-tagged records from both feeds, and current crime reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geomart.feeds import CRIME, FEEDS, FIRE
from geomart.functions.clock import Period
from geomart.operators.polygon_index import PolygonIndex
from geomart.plans.mart.cleaning import standardize
from geomart.plans.mart.flat import union_incident_records
from geomart.plans.mart.neighborhoods import (
    FEATURE_COLUMNS,
    read_map_index,
    with_neighborhood,
)
from geomart.schemas import TEXT, table
from geomart.sinks.releases import Draft
from geomart.sources.csv_files import read_by_position
from geomart.sources.landing import extract_glob
from geomart.sources.tables import read_feeds, read_table
from geomart.streaming.replay import REPLAY_PERIOD, replay_feeds, replay_files
from geomart.streaming.runner import (
    Queries,
    file_stream,
    start_append_stream,
    start_foreach_batch,
    state_sized_for,
    stream_feeds,
)
from geomart.streaming.upserts import (
    LANDING_TIME_COLUMNS,
    Upsert,
    aggregate_changed_keys,
)

LOADED_CALLS = "loaded_calls"
TAGGED_RECORDS = "tagged_records"
CURRENT_REPORTS = "current_reports"

RECORD_KEY = ["incident_type", "record_id"]

_TAGGED_VALUE_COLUMNS = [
    "incident_key",
    "category",
    "datetime",
    "longitude",
    "latitude",
    *FEATURE_COLUMNS,
    "landed_at",
]
_REPORT_VALUE_COLUMNS = [
    "offense_id",
    "offense",
    "datetime",
    "report_datetime",
    "beat",
    "address",
    "longitude",
    "latitude",
]


def start_file_loading(
    spark: SparkSession, landing: str, root: str, interval: str | None = None
) -> Queries:
    """Append the typed rows of each landed fire extract exactly once. Other files are ignored."""
    stream = read_by_position(
        file_stream(spark), extract_glob(FIRE, landing), FIRE.schema
    )
    return [start_append_stream(stream, root, LOADED_CALLS, interval)]


def read_loaded_calls(spark: SparkSession, root: str) -> DataFrame:
    """Read the table written by ``start_file_loading``."""
    return spark.read.schema(
        StructType([*table(file_name=TEXT), *FIRE.schema])
    ).parquet(f"{root}/{LOADED_CALLS}")


def start_tagging(
    spark: SparkSession,
    landing: str,
    root: str,
    index: PolygonIndex,
    interval: str | None = None,
) -> Queries:
    """Append the records of both feeds, repaired, typed, deduplicated and tagged with their neighborhood.

    The state store holds the ID of every record seen. There is no watermark, so late records are never dropped.
    """
    records = (
        union_incident_records(stream_feeds(spark, landing, FEEDS))
        .drop("address")
        .dropDuplicates(RECORD_KEY)
    )
    tagged = with_neighborhood(records, index).select(
        *RECORD_KEY, *_TAGGED_VALUE_COLUMNS
    )
    with state_sized_for(spark, landing):
        return [start_append_stream(tagged, root, TAGGED_RECORDS, interval)]


def read_tagged_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the table written by ``start_tagging``."""
    return spark.read.parquet(f"{root}/{TAGGED_RECORDS}")


def start_crime_upsert(
    spark: SparkSession,
    landing: str,
    root: str,
    interval: str | None = None,
    period: Period = "day",
) -> Queries:
    """Upsert one row per crime report, keeping the record with the highest ``record_id``."""

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        updates = batch.select(CRIME.key, "newest.*", *LANDING_TIME_COLUMNS)
        Upsert(draft, CURRENT_REPORTS, updates, [CRIME.key], period).write(updates)

    records = standardize(CRIME, stream_feeds(spark, landing, [CRIME])[CRIME])
    latest_record = F.max_by(F.struct("record_id", *_REPORT_VALUE_COLUMNS), "record_id")
    with state_sized_for(spark, landing):
        return [
            start_foreach_batch(
                aggregate_changed_keys(records, [CRIME.key], newest=latest_record),
                root,
                upsert_batch,
                interval,
            )
        ]


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files as a stream and return load statistics for each fire extract."""
    root = replay_files(read_table(spark, data_dir, "csv_lines"), start_file_loading)
    return (
        read_loaded_calls(spark, root)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("incident_number").alias("calls"),
            F.count_if(F.isnull("datetime")).alias("undated"),
            F.count_if(F.isnull("longitude") | F.isnull("latitude")).alias("unplaced"),
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
        )
    )


def stream_incident_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds as streams and return every distinct record with its neighborhood."""
    job = partial(start_tagging, index=read_map_index(spark, data_dir).checkpointed())
    return read_tagged_records(
        spark, replay_feeds(read_feeds(spark, data_dir), job).root
    ).drop("landed_at")


def stream_crime_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the crime feed as a stream and return the current state of every report."""
    job = partial(start_crime_upsert, period=REPLAY_PERIOD)
    return replay_feeds(read_feeds(spark, data_dir, [CRIME]), job).read(CURRENT_REPORTS)
