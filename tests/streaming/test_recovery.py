"""Tests for streaming restart recovery and for late or redelivered records."""

import os
import random
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from geomart.feeds import FIRE
from geomart.plans.mart.neighborhoods import build_map_index, parse_map
from geomart.sources.tables import read_feeds
from geomart.streaming import episodes, loading, scenes, sql, totals
from geomart.streaming.replay import Job, replay_feeds
from geomart.streaming.runner import await_queries
from tests.support import (
    NOON,
    assert_same_rows,
    collect_row_counts,
    call,
    crime,
    feature,
    polygon,
    create_raw_df,
    rectangle,
    run_sql,
    write_raw_table,
    write_raw_tables,
)

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def features(spark):
    return parse_map(
        create_raw_df(
            spark,
            "neighborhoods",
            [feature(1, "North", "Mill", polygon(rectangle(0, 0, 2, 2)))],
        )
    )


@pytest.fixture(scope="module")
def index(features):
    return build_map_index(features).checkpointed()


def get_publishing_streams(index) -> dict[str, Job]:
    """Return the streaming jobs that update stored tables, keyed by user-facing table name."""
    return {
        totals.HOURLY_COUNTS: partial(totals.start_hourly_counts, index=index),
        totals.DAILY_TOTALS: partial(totals.start_daily_totals, index=index),
        loading.CURRENT_REPORTS: loading.start_crime_upsert,
        episodes.EPISODES: episodes.start_episodes,
        scenes.SCENE_MATCHES: scenes.start_scene_matching,
    }


def test_episodes_are_independent_of_arrival_order(spark, tmp_path):
    rng = random.Random(0)
    calls = [
        call(
            record_id,
            f"F{rng.randrange(40)}",
            address=rng.choice("AABC"),
            datetime=NOON + rng.randrange(500) * HOUR / 3,
            landed_at=datetime(2025, rng.randint(1, 4), 1),
        )
        for record_id in range(700)
    ]
    data_dir = write_raw_tables(tmp_path, {FIRE.table: calls})
    cutoff_dates = [date(2025, month, 1) for month in (2, 3, 4)]
    tables = replay_feeds(
        read_feeds(spark, data_dir, [FIRE]), episodes.start_episodes, cutoff_dates
    )
    assert_same_rows(
        episodes.repeated_call_episodes(tables).toArrow(),
        run_sql(data_dir, sql.ADDRESS_EPISODES),
    )


def test_stream_loads_each_completed_file_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    tables_dir = f"{tmp_path}/tables"
    landing_dir.mkdir()
    for name in ("fire_1.csv", "fire_2.csv.tmp", "crime_1.csv"):
        (landing_dir / name).write_text("address\n12 Mill Rd\n")
    (query,) = loading.start_file_loading(
        spark, str(landing_dir), tables_dir, interval="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    (landing_dir / "fire_2.csv.tmp").rename(landing_dir / "fire_2.csv")
    await_queries(loading.start_file_loading(spark, str(landing_dir), tables_dir))
    assert collect_row_counts(
        loading.read_loaded_calls(spark, tables_dir), "file_name"
    ) == {("fire_1.csv",): 1, ("fire_2.csv",): 1}
