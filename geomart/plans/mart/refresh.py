"""The monthly job: extract both feeds, and rebuild the mart only if both extracts are complete.

Under the target, ``extracts`` contains the CSV extracts, ``mart`` the published tables and ``runs`` one small
JSON record per finished run.
"""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FEEDS
from geomart.filesystem import HadoopFileSystem
from geomart.plans.ingest.extracts import extract_feed, read_extracts
from geomart.plans.mart.cleaning import to_raw_schema
from geomart.plans.mart.neighborhoods import parse_map
from geomart.plans.mart.publishing import publish_star
from geomart.plans.mart.star import derive_star
from geomart.schemas import FACT_TABLE
from geomart.scratch import create_scratch_dir
from geomart.session import run_in_parallel
from geomart.sinks.releases import Release
from geomart.sources.tables import read_table

log = logging.getLogger(__name__)

_RUN_RECORD_SCHEMA = (
    "run_date date, fire_ok boolean, crime_ok boolean, published_run date, "
    "fact_rows bigint, tagged_rows bigint, date_rows bigint, detail_rows bigint"
)


def _summarize_mart(mart: Release) -> dict[str, object]:
    if not mart.has(FACT_TABLE):
        return {}
    dfs_by_metric = {
        "fact_rows": mart.read(FACT_TABLE),
        "tagged_rows": mart.read(FACT_TABLE).filter(F.isnotnull("neighborhood_id")),
        "date_rows": mart.read("dim_date"),
        "detail_rows": mart.read("dim_crime_details"),
    }
    return mart.notes | dict(
        zip(
            dfs_by_metric,
            run_in_parallel(mart.spark, lambda df: df.count(), dfs_by_metric.values()),
        )
    )


def refresh_once(
    pages: DataFrame, neighborhoods: DataFrame, target: str, run_date: date
) -> dict[str, object]:
    """Run one refresh and return its run record. A failed extract is not retried, and the previous mart is kept."""
    spark = pages.sparkSession
    extracts_dir = f"{target}/extracts"
    mart = f"{target}/mart"
    extract_runs = run_in_parallel(
        spark,
        lambda feed: extract_feed(pages, feed.name, extracts_dir, run_date).get(
            run_date
        ),
        FEEDS,
    )
    extract_status = {
        f"{feed.name}_ok": run is not None and not run.failed_pulls
        for feed, run in zip(FEEDS, extract_runs)
    }
    if all(extract_status.values()):
        feeds = {
            feed: to_raw_schema(
                feed, read_extracts(spark, feed, extracts_dir, run_date)
            )
            for feed in FEEDS
        }
        publish_star(
            derive_star(feeds, parse_map(neighborhoods)),
            mart,
            published_run=str(run_date),
        )
    else:
        log.warning("the mart is not rebuilt for %s: %s", run_date, extract_status)
    return (
        {"run_date": str(run_date)}
        | extract_status
        | _summarize_mart(Release.latest(spark, mart))
    )


def run_pending_refreshes(
    pages: DataFrame, neighborhoods: DataFrame, target: str, until: date = date.max
) -> list[date]:
    """Run the refreshes due by ``until`` that have no run record yet, oldest first, and return their dates.

    The run record is written last and all other steps are idempotent, so an interrupted run is simply rerun.
    """
    fs = HadoopFileSystem(pages.sparkSession, target)
    fs.make_folder(f"{target}/runs")
    run_dates = sorted(
        row.run_date for row in pages.select("run_date").distinct().collect()
    )
    pending_dates = [
        run_date
        for run_date in run_dates
        if run_date <= until and not fs.exists(f"{target}/runs/{run_date}.json")
    ]
    for run_date in pending_dates:
        fs.create_text(
            f"{target}/runs/{run_date}.json",
            json.dumps(refresh_once(pages, neighborhoods, target, run_date)),
        )
    return pending_dates


def read_runs(spark: SparkSession, target: str) -> DataFrame:
    """Read the record of every finished run: which extracts were complete, and a summary of the mart afterwards."""
    return spark.read.json(
        f"{target}/runs", _RUN_RECORD_SCHEMA, pathGlobFilter="*.json"
    )


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged monthly runs against an empty target and return their run records."""
    target = create_scratch_dir(spark, "refresh")
    run_pending_refreshes(
        read_table(spark, data_dir, "feed_pages"),
        read_table(spark, data_dir, "neighborhoods"),
        target,
    )
    return read_runs(spark, target)
