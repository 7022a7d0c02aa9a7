"""Read the raw Parquet tables."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FEEDS, Feed
from geomart.functions.clock import timestamp_ntz_literal
from geomart.operators.align import require_columns
from geomart.schemas import RAW_TABLES

FeedRows = dict[Feed, DataFrame]

# Replay jobs backfill everything that landed before the first cutoff in one load, then load month by month.
LOAD_CUTOFFS = (date(2024, 11, 1), date(2024, 12, 1))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_validated_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw table from any path, raising an error if a declared column is missing."""
    columns = RAW_TABLES[name].names
    return require_columns(
        spark.read.parquet(path), columns, f"{name} at {path}"
    ).select(*columns)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> FeedRows:
    """Read the raw table of each feed."""
    return {feed: read_table(spark, data_dir, feed.table) for feed in feeds}


def landed_before(cut: date) -> Column:
    """Return a predicate for rows that landed before the start of the cutoff date ``cut``."""
    return F.col("landed_at") < timestamp_ntz_literal(cut)


def split_into_loads(
    feed_dfs: FeedRows, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> list[FeedRows]:
    """Split rows by landing time: before the first cutoff, between consecutive cutoffs, and from the last one on."""
    before_cutoffs = [F.lit(False), *map(landed_before, cutoffs), F.lit(True)]
    load_filters = [
        ~before_start & before_end
        for before_start, before_end in pairwise(before_cutoffs)
    ]
    return [
        {feed: df.filter(load_filter) for feed, df in feed_dfs.items()}
        for load_filter in load_filters
    ]
