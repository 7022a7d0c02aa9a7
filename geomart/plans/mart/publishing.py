"""Publish the six star schema tables atomically, so that an interrupted run does not affect readers."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from geomart.plans.mart.neighborhoods import read_map
from geomart.plans.mart.reading import check_star, verify_star
from geomart.plans.mart.star import Star, derive_star
from geomart.schemas import DIMENSION_IDS, FACT_TABLE, STAR_SCHEMA
from geomart.scratch import create_scratch_dir
from geomart.session import run_in_parallel, create_small_df
from geomart.sinks.releases import Release
from geomart.sources.tables import read_feeds, split_into_loads


def read_release_star(release: Release) -> Star:
    """Read the six tables of a release as a consistent snapshot, unaffected by later releases."""
    return {name: release.read(name) for name in STAR_SCHEMA}


def read_published_star(spark: SparkSession, root: str) -> Star:
    """Read the tables of the latest published release under ``root``."""
    return read_release_star(Release.latest(spark, root))


def publish_star(
    star: Star,
    root: str,
    before_fact: Callable[[], None] = lambda: None,
    **notes: object
) -> Release:
    """Write the dimensions and then the fact table to a draft release, verify it, and publish it.

    ``before_fact`` is called just before the fact table is written. It can report progress, or raise to abort.
    """
    spark = star[FACT_TABLE].sparkSession
    draft = Release.latest(spark, root).draft()
    run_in_parallel(spark, lambda name: draft.replace(name, star[name]), DIMENSION_IDS)
    before_fact()
    draft.replace(FACT_TABLE, star[FACT_TABLE])
    verify_star(read_release_star(draft))
    return draft.publish(**notes)


def _simulate_interruption() -> None:
    raise InterruptedError("stopped on purpose between the dimensions and the fact")


def mart_publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table health that readers see after an initial publish, an interrupted publish, and its retry."""
    root = create_scratch_dir(spark, "published")
    feeds = read_feeds(spark, data_dir)
    features = read_map(spark, data_dir)
    health_rows = []

    def record_health(stage: str) -> None:
        health = check_star(read_published_star(spark, root))
        health_rows.extend(
            (stage, name, stats.row_count, stats.orphan_rows)
            for name, stats in health.items()
        )

    publish_star(derive_star(split_into_loads(feeds)[0], features), root)
    record_health("first")
    # Both attempts start from the same tagged incidents. The retry reuses no output from the interrupted attempt.
    star = derive_star(feeds, features)
    with suppress(InterruptedError):
        publish_star(star, root, before_fact=_simulate_interruption)
    record_health("stopped")
    publish_star(star, root)
    record_health("restarted")
    return create_small_df(
        spark,
        health_rows,
        "stage string, table_name string, row_count bigint, orphan_rows bigint",
    )
