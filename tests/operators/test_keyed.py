"""Tests for per-key operators on skewed data, where a third of the rows share one key."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from geomart.functions.clock import HOUR
from geomart.functions.columns import floor_div
from geomart.operators import joins, numbering, surrogate_ids
from geomart.operators.dedupe import descending_order, keep_latest, deduplicate_by_key
from geomart.operators.hot_keys import HotKeys
from geomart.operators.joins import join_null_safe, skew_join, with_group_aggregates
from geomart.operators.quantiles import exact_quantiles
from geomart.operators.sessions import with_session
from geomart.operators.versions import with_version
from geomart.session import setting, create_small_df
from tests.support import NOON, collect_row_counts, get_physical_plan

RNG = random.Random(0)
ROWS = [
    (
        RNG.choice(["hot", RNG.choice([None, "", "HOT"]), f"k{RNG.randrange(300)}"]),
        record_id,
        RNG.randrange(-40, 40),
    )
    for record_id in RNG.sample(range(3000), 3000)
]


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Disable AQE partition coalescing and auto-broadcast joins, which would mask the behaviour under test on small inputs."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture
def rows(spark):
    return create_small_df(spark, ROWS, "key string, record_id long, value long")


def by_key():
    groups = defaultdict(list)
    for key, record_id, value in sorted(ROWS, key=lambda row: row[1]):
        groups[key].append((record_id, value))
    return groups


def test_keep_latest_returns_full_latest_row_per_key_including_null(rows):
    expected = Counter((key, *records[-1]) for key, records in by_key().items())
    assert collect_row_counts(keep_latest(rows.union(rows), ["key"])) == expected


def test_descending_order_compares_columns_in_order_with_nulls_last(spark):
    candidates = [(None, "z", 1), ("a", None, 1), ("a", "", 1), ("B", "z", 1)]
    df = create_small_df(spark, candidates, "a string, b string, k int")
    assert collect_row_counts(
        deduplicate_by_key(df, ["k"], descending_order(df.columns))
    ) == {("a", "", 1): 1}


def test_only_high_frequency_keys_are_hot(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id < 30_000, None).when(row_id < 40_000, -1).otherwise(row_id % 100)
    )
    df = spark.range(90_000).select(key.alias("key"))
    cold_df, hot_df = HotKeys.of(df, ["key"]).split(df)
    assert collect_row_counts(hot_df) == {(None,): 30_000, (-1,): 10_000}
    assert cold_df.count() == 50_000
    assert not HotKeys.of(cold_df, ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_null_safe_join(spark, rows, how):
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("k7", 4), ("unused", 5)],
        "key string, extra int",
    )
    expected = collect_row_counts(
        rows.join(lookup_df, rows.key.eqNullSafe(lookup_df.key), how).drop(
            lookup_df.key
        )
    )
    assert (
        collect_row_counts(skew_join(rows, lookup_df, ["key"], how))
        == collect_row_counts(join_null_safe(rows, lookup_df, ["key"], how))
        == expected
    )


def test_skew_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") < 60_000, -1).otherwise(F.col("id"))
    )
    lookup_df = spark.range(-1, 90_000).select(F.col("id").cast("int").alias("key"))
    joined_df = skew_join(skewed_df, lookup_df, ["key"], "inner")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 4


@pytest.mark.parametrize(
    "limit, strategy", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, rows, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    lookup_df = create_small_df(spark, [("hot", 1), (None, 2)], "key string, extra int")
    joined_df = joins.lookup_join(rows, lookup_df, ["key"])
    assert re.search(r"\w+Join", get_physical_plan(joined_df))[0] == strategy
    assert collect_row_counts(joined_df) == collect_row_counts(
        join_null_safe(rows, lookup_df, ["key"], "left")
    )


def test_group_aggregates_match_window_aggregation(rows):
    expected_df = rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert collect_row_counts(
        with_group_aggregates(rows, ["key"], total=F.sum("value"))
    ) == collect_row_counts(expected_df)


def test_rows_are_numbered_in_order_without_gaps(rows):
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0], row[1]))
    numbered_df = numbering.with_row_number(
        rows, ["key", "record_id"], "number", start=5
    )
    assert collect_row_counts(numbered_df) == Counter(
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 5)
    )


def test_reserved_ids_stay_distinct_when_hashes_collide(rows, monkeypatch):
    monkeypatch.setattr(
        surrogate_ids, "hash_key", lambda *keys: F.shiftleft(F.xxhash64(*keys), 62)
    )

    def collect_reserved_ids(df, series):
        count = F.abs("value") + 1
        deduplicated = surrogate_ids.deduplicate_into_buckets(
            df, ["key"], [F.desc("record_id")]
        )
        return collect_row_counts(
            surrogate_ids.reserve_ids(
                deduplicated, ["key"], "first", count, series
            ).withColumn("count", count)
        )

    first_series = collect_reserved_ids(rows, series=0)
    second_series = collect_reserved_ids(rows, series=1)
    ids = [
        start + offset
        for *_, start, count in first_series + second_series
        for offset in range(count)
    ]
    assert len(ids) == len(set(ids))
    assert Counter(row[:3] for row in first_series) == collect_row_counts(
        keep_latest(rows, ["key"])
    )
    assert (
        collect_reserved_ids(rows.orderBy("value").repartition(7), series=0)
        == first_series
    )


def test_running_totals_carry_across_blocks(rows):
    expected_df = rows.withColumn(
        "total", F.sum("record_id").over(Window.partitionBy("key").orderBy("value"))
    )
    actual_df = numbering.with_running_total(
        rows, ["key"], "value", floor_div("value", 7), "record_id", "total"
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_exact_quantiles_interpolate(rows):
    actual = exact_quantiles(
        rows, ["key"], "value", lowest=0, median=0.5, p90=0.9, highest=1
    ).collect()
    assert {key: quantiles for key, *quantiles in actual} == {
        key: pytest.approx(
            np.quantile([value for _, value in records], [0, 0.5, 0.9, 1]).tolist()
        )
        for key, records in by_key().items()
    }


def test_version_numbers_carry_across_blocks(rows):
    expected = Counter()
    for key, records in by_key().items():
        next_record_ids = iter([record_id for record_id, _ in records[1:]])
        for version, (_, run) in enumerate(
            groupby(records, lambda record: record[1] > 25), 1
        ):
            expected.update(
                (record_id, version, next(next_record_ids, None))
                for record_id, _ in run
                if key is not None
            )
    states_df = rows.dropna().withColumn("state", F.when(F.col("value") > 25, "high"))
    versions_df = with_version(
        states_df.union(states_df), "key", "record_id", ["state"]
    )
    assert (
        collect_row_counts(versions_df, "record_id", "version_no", "next_record")
        == expected
    )


def test_sessions_split_only_when_gap_exceeds_timeout(spark):
    rng = random.Random(1)
    gaps = [timedelta(0), HOUR / 3, HOUR, HOUR + timedelta(microseconds=1), 5 * HOUR]
    expected = []
    for key, num_events in (("hot", 400), (None, 50), ("single", 1)):
        event_time = session_start = NOON
        for gap in rng.choices(gaps, k=num_events):
            expected.append((key, event_time, session_start))
            event_time += gap
            session_start = event_time if gap > HOUR else session_start
    df = create_small_df(
        spark, [row[:2] for row in expected], "key string, time timestamp_ntz"
    )
    assert collect_row_counts(
        with_session(df, ["key"], "time", "time", HOUR).drop("session_end")
    ) == Counter(expected)


def test_long_interval_keeps_session_open(spark):
    hour_offsets = [(0, 10), (2, 3), (11, 11), (13, 14)]
    intervals = [
        ("key", NOON + start * HOUR, NOON + end * HOUR) for start, end in hour_offsets
    ]
    df = create_small_df(
        spark, intervals, "key string, first timestamp_ntz, last timestamp_ntz"
    )
    sessions = collect_row_counts(
        with_session(df, ["key"], "first", "last", HOUR), "session_start", "session_end"
    )
    assert sessions == {
        (NOON, NOON + 11 * HOUR): 3,
        (NOON + 13 * HOUR, NOON + 14 * HOUR): 1,
    }
