"""Convert logged API pages into one CSV extract per feed and monthly run.

Under the target directory, ``FEED/run_date=DATE`` holds the extract and ``FEED_pulls/run_date=DATE`` the outcome of
every pull. Extracts have exactly the feed's columns in schema order, so the file-based build can read them as is.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geomart.feeds import CRIME, FIRE, Feed, get_feed
from geomart.functions.columns import sum_if
from geomart.functions.keys import hash_key
from geomart.schemas import DATE, to_string_schema, table
from geomart.scratch import checkpointed, create_scratch_dir, staged
from geomart.session import run_in_parallel, create_small_df
from geomart.sinks.tables import LOSSLESS_CSV_OPTIONS
from geomart.sources.pages import (
    COMPLETE,
    extract_complete_records,
    pull_outcomes,
    resolve_pagination,
)
from geomart.sources.tables import read_table

log = logging.getLogger(__name__)

# Multiline CSV is not splittable, so each file must be small enough for one task.
_RECORDS_PER_FILE = 1_000_000


class ExtractRun(NamedTuple):
    """Pull and record counts for one feed in one monthly run."""

    pulls: int
    failed_pulls: int
    records: int


def _overwrite_run_partitions(
    df: DataFrame, path: str, file_format: str, **options: object
) -> None:
    df.write.save(
        path,
        file_format,
        "overwrite",
        "run_date",
        partitionOverwriteMode="dynamic",
        **options,
    )


def _summarize_runs(outcomes_df: DataFrame) -> dict[date, ExtractRun]:
    is_complete = F.col("outcome") == COMPLETE
    summary_df = outcomes_df.groupBy("run_date").agg(
        F.count("*"), F.count_if(~is_complete), sum_if(is_complete, "records")
    )
    return {
        run_date: ExtractRun(*counts)
        for run_date, *counts in sorted(summary_df.collect())
    }


def _compute_checksums(records_df: DataFrame, feed: Feed) -> dict[date, tuple]:
    """Return an order-independent checksum per run: the record count and the sum of the record hashes."""
    checksums_df = records_df.groupBy("run_date").agg(
        F.count("*"), F.sum(hash_key(*feed.schema.names).cast("decimal(38,0)"))
    )
    return {
        run_date: (count, hash_sum)
        for run_date, count, hash_sum in checksums_df.collect()
    }


def _write_and_verify_extracts(
    pages_df: DataFrame, feed: Feed, target_dir: str
) -> tuple[dict[date, ExtractRun], DataFrame]:
    """Write and verify the extracts; return the run summaries and the records, tagged with their source pull."""
    spark = pages_df.sparkSession
    feed_dir = f"{target_dir}/{feed.name}"
    pages_df = pages_df.filter(F.col("feed") == feed.name)
    pagination_df = staged(resolve_pagination(pages_df))
    outcomes_df = pull_outcomes(pagination_df)
    records_df = checkpointed(extract_complete_records(pages_df, pagination_df, feed))
    options = LOSSLESS_CSV_OPTIONS | {"maxRecordsPerFile": _RECORDS_PER_FILE}
    steps = [
        lambda: _summarize_runs(outcomes_df),
        lambda: _compute_checksums(records_df, feed),
        lambda: _overwrite_run_partitions(
            records_df.drop("slice_id"), feed_dir, "csv", **options
        ),
        lambda: _overwrite_run_partitions(outcomes_df, f"{feed_dir}_pulls", "parquet"),
    ]
    runs, expected_checksums, *_ = run_in_parallel(spark, lambda step: step(), steps)
    for run_date, run in runs.items():
        if run.failed_pulls:
            log.warning(
                "%s of %s pulls failed on %s; see %s_pulls",
                run.failed_pulls,
                run.pulls,
                run_date,
                feed_dir,
            )
        if not run.records:
            header_only_df = create_small_df(spark, [], to_string_schema(feed.schema))
            header_only_df.write.save(
                f"{feed_dir}/run_date={run_date}",
                "csv",
                "overwrite",
                **LOSSLESS_CSV_OPTIONS,
            )
    if (
        _compute_checksums(
            read_extracts(spark, feed, target_dir).filter(
                F.col("run_date").isin(list(runs))
            ),
            feed,
        )
        != expected_checksums
    ):
        raise RuntimeError(
            f"the extracts under {feed_dir} do not read back as the records that were written"
        )
    return runs, records_df


def extract_feed(
    pages_df: DataFrame, feed_name: str, target_dir: str, run_date: date | None = None
) -> dict[date, ExtractRun]:
    """Write a feed's extract for one run, or for all runs in ``pages_df``, overwriting those runs' existing extracts.

    Records from failed pulls are excluded. Each extract is read back in full and must match its run's records exactly.
    Returns a summary of each run.
    """
    feed = get_feed(feed_name)
    return _write_and_verify_extracts(
        (
            pages_df
            if run_date is None
            else pages_df.filter(F.col("run_date") == run_date)
        ),
        feed,
        target_dir,
    )[0]


def read_extracts(
    spark: SparkSession, feed: Feed, target_dir: str, run_date: date | None = None
) -> DataFrame:
    """Read a feed's extracts with its columns as strings, for one run or for all runs."""
    feed_dir = f"{target_dir}/{feed.name}"
    schema = StructType([*to_string_schema(feed.schema), *table(run_date=DATE)])
    path = f"{feed_dir}/run_date={run_date}" if run_date else feed_dir
    df = spark.read.load(path, "csv", schema, basePath=feed_dir, **LOSSLESS_CSV_OPTIONS)
    return df.select("run_date", *feed.schema.names)


def _extracted_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _write_and_verify_extracts(
        read_table(spark, data_dir, "feed_pages"),
        feed,
        create_scratch_dir(spark, "extracts"),
    )[1]


def fire_feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all complete fire feed pulls, verified against the CSV extracts written from them."""
    return _extracted_records(spark, data_dir, FIRE)


def crime_feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all complete crime feed pulls, verified against the CSV extracts written from them."""
    return _extracted_records(spark, data_dir, CRIME)
