"""Test spatiotemporal proximity searches against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from datetime import timedelta
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from geomart.functions.clock import DAY, MINUTE, duration_to_micros
from geomart.functions.earth import EARTH_RADIUS_M
from geomart.operators import look_back
from geomart.operators.chains import with_chain_aggregates
from geomart.operators.proximity import (
    with_events_near,
    with_labels_near,
    with_latest_event_near,
)
from geomart.operators.reach import find_covering_nodes
from geomart.session import setting, create_small_df
from tests.costs import measure_job_metrics
from tests.support import collect_row_counts

RADIUS_METRES = 200
TIME_WINDOW = 30 * MINUTE


class PointEvent(NamedTuple):
    id: int
    x: float
    y: float
    micros: int
    label: str


def generate_point_events(seed, size=400, minutes=300):
    """Generate random events: a third at one location, the rest near it, the antimeridian or the North Pole.

    Timestamps include ties and values exactly on the time window boundaries.
    """
    rng = random.Random(seed)

    def random_location():
        x = rng.uniform(-0.004, 0.004)
        y = rng.uniform(-0.003, 0.003)
        jittered_points = [
            (-141.3 + x, 44.5 + y),
            (-141.3 + x, 44.5 + y),
            (x % 360 - 180, y),
            (x * 45_000, 90 - abs(y)),
        ]
        return rng.choice([(-141.3, 44.5), (-141.3, 44.5), *jittered_points])

    def random_micros():
        return duration_to_micros(
            rng.randrange(-minutes, minutes, 5) * MINUTE
        ) + rng.choice([0, 0, 0, 1])

    return [
        PointEvent(
            event_id, *random_location(), random_micros(), rng.choice("abcdefgh")
        )
        for event_id in range(size)
    ]


def create_events_df(spark, rows):
    return create_small_df(
        spark, rows, "id int, x double, y double, micros long, label string"
    )


def is_within_range(row, event, before, after):
    if (
        not -duration_to_micros(before)
        <= event.micros - row.micros
        <= duration_to_micros(after)
    ):
        return False
    x1, y1, x2, y2 = map(math.radians, (row.x, row.y, event.x, event.y))
    haversine = (
        math.sin((y2 - y1) / 2) ** 2
        + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine)) <= RADIUS_METRES


@pytest.mark.parametrize(
    "after, by, crowd",
    [
        (TIME_WINDOW, [], {}),
        (timedelta(0), ["label"], {}),
        (TIME_WINDOW, [], {"size": 3000, "minutes": 20}),
    ],
)
def test_counts_nearby_events_and_finds_previous_and_next(spark, after, by, crowd):
    rows = generate_point_events(1)
    events = generate_point_events(2, **crowd)

    def compute_expected_row(row):
        nearby = [
            (e.micros, e.id)
            for e in events
            if is_within_range(row, e, TIME_WINDOW, after)
            and (not by or e.label == row.label)
        ]
        previous_event = min(
            (
                (-micros, event_id)
                for micros, event_id in nearby
                if micros <= row.micros
            ),
            default=(0, None),
        )
        next_event = min(
            ((micros, event_id) for micros, event_id in nearby if micros >= row.micros),
            default=(0, None),
        )
        return row.id, len(nearby), previous_event[1], next_event[1]

    events_df = create_events_df(spark, events).withColumn("event", F.struct("id"))
    result_df = with_events_near(
        create_events_df(spark, rows), events_df, RADIUS_METRES, TIME_WINDOW, after, by
    )
    assert collect_row_counts(
        result_df, "id", "events", "previous.event.id", "next.event.id"
    ) == Counter(map(compute_expected_row, rows))


def test_finds_latest_event_over_long_lookback_window(spark):
    rows = generate_point_events(6, minutes=20_000)
    events = generate_point_events(7, minutes=20_000)
    before = 2 * DAY

    def find_latest_event_id(row):
        return min(
            (
                (-e.micros, e.id)
                for e in events
                if is_within_range(row, e, before, timedelta(0))
            ),
            default=(0, None),
        )[1]

    events_df = create_events_df(spark, events).withColumn("event", F.struct("id"))
    result_df = with_latest_event_near(
        create_events_df(spark, rows), events_df, RADIUS_METRES, before
    )
    assert collect_row_counts(result_df, "id", "previous.event.id") == Counter(
        (row.id, find_latest_event_id(row)) for row in rows
    )


def test_covering_node_count_grows_sublinearly_with_point_density(spark):
    def generate_points(size, degrees):
        return (
            spark.range(size)
            .select(*((F.rand(size + n) * 2 - 1) * degrees for n in (0, 100)))
            .toDF("x", "y")
        )

    sparse_count, dense_count = (
        find_covering_nodes(
            generate_points(20, 0.001), generate_points(n, 0.003), [], RADIUS_METRES
        )[0].count()
        for n in (1000, 100_000)
    )
    assert dense_count < 20 * sparse_count


def test_counts_distinct_nearby_labels(spark):
    dense_events = [
        event._replace(label=f"z{event.id % 1400}")
        for event in generate_point_events(8, size=1500, minutes=20)
    ]
    rows = generate_point_events(3)
    events = generate_point_events(4) + dense_events
    labels_by_id = {
        row.id: {
            event.label
            for event in events
            if is_within_range(row, event, TIME_WINDOW, TIME_WINDOW)
        }
        for row in rows
    }
    result_df = with_labels_near(
        create_events_df(spark, rows),
        create_events_df(spark, events),
        RADIUS_METRES,
        TIME_WINDOW,
    )
    expected = Counter(
        (row_id, len(labels), min(labels))
        for row_id, labels in labels_by_id.items()
        if labels
    )
    assert collect_row_counts(result_df, "id", "labels", "first_label") == expected


def test_aggregates_chains_of_any_length(spark):
    rows = generate_point_events(5, size=700, minutes=200)
    max_gap = 10 * MINUTE
    chains = []
    for row in rows:
        connected_chains = [
            chain
            for chain in chains
            if any(is_within_range(row, other, max_gap, max_gap) for other in chain)
        ]
        chains = [chain for chain in chains if chain not in connected_chains] + [
            {row}.union(*connected_chains)
        ]
    result_df = with_chain_aggregates(
        create_events_df(spark, rows),
        RADIUS_METRES,
        max_gap,
        lowest=F.min("id"),
        size=F.count("*"),
    )
    assert collect_row_counts(result_df, "id", "lowest", "size") == Counter(
        (r.id, min(c).id, len(c)) for c in chains for r in c
    )
    assert max(map(len, chains)) > 100 and len(chains) > 20


def test_colocated_events_avoid_pairwise_join(spark):
    size = 100_000
    colocated_df = spark.range(size).withColumns(
        {"x": F.lit(1.0), "y": F.lit(1.0), "micros": F.col("id")}
    )
    result_df = with_events_near(
        colocated_df,
        colocated_df.withColumn("event", F.struct("id")),
        RADIUS_METRES,
        TIME_WINDOW,
        TIME_WINDOW,
    )
    assert result_df.agg(F.sum("events")).first()[0] == size**2
    assert (
        with_chain_aggregates(
            colocated_df, RADIUS_METRES, TIME_WINDOW, size=F.count("*")
        )
        .agg(F.sum("size"))
        .first()[0]
        == size**2
    )


def generate_uniform_events(spark, size, duration):
    """Generate events distributed uniformly over about 40 square kilometres and the given duration."""
    location_columns = {"x": 10 + F.rand(1) * 0.06, "y": 10 + F.rand(101) * 0.06}
    event_columns = {
        "micros": F.floor(F.rand(201) * duration_to_micros(duration)),
        "label": F.col("id"),
        "event": F.struct("id"),
    }
    return spark.range(size).withColumns(location_columns | event_columns)


def test_lookback_shuffle_is_linear_in_input_size(spark):
    events_df = generate_uniform_events(spark, 20_000, 60 * DAY)
    metrics = measure_job_metrics(
        spark,
        lambda: with_latest_event_near(
            events_df, events_df, RADIUS_METRES, 14 * DAY
        ).toArrow(),
    )
    assert 0 < metrics.shuffled_rows < 5 * 20_000


def test_lookback_respects_group_keys_and_keeps_state_across_batches(
    spark, monkeypatch
):
    rows = generate_point_events(9)
    events = generate_point_events(10, size=1500)

    def find_latest_event_id(row):
        nearby = (
            e
            for e in events
            if e.label == row.label
            and is_within_range(row, e, TIME_WINDOW, timedelta(0))
        )
        return min(((-e.micros, e.id) for e in nearby), default=(0, None))[1]

    events_with_nulls = [
        events[0]._replace(id=-1, **{name: None}) for name in ("x", "micros", "label")
    ]
    events_df = create_events_df(spark, events + events_with_nulls).withColumn(
        "event", F.struct("id")
    )
    monkeypatch.setattr(look_back, "_ENTRIES_AT_ONCE", 1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        result_df = with_latest_event_near(
            create_events_df(spark, rows + events_with_nulls),
            events_df,
            RADIUS_METRES,
            TIME_WINDOW,
            ["label"],
        )
        expected = Counter(
            [*((row.id, find_latest_event_id(row)) for row in rows), *[(-1, None)] * 3]
        )
        assert collect_row_counts(result_df, "id", "previous.event.id") == expected


@pytest.mark.parametrize(
    "search, windows",
    [(with_labels_near, [TIME_WINDOW]), (with_events_near, [TIME_WINDOW, TIME_WINDOW])],
)
def test_row_event_pairs_are_not_shuffled(spark, search, windows):
    events_df = generate_uniform_events(spark, 10_000, 20 * TIME_WINDOW)
    metrics = measure_job_metrics(
        spark, lambda: search(events_df, events_df, RADIUS_METRES, *windows).toArrow()
    )
    assert 0 < metrics.shuffled_rows < 16 * 10_000
