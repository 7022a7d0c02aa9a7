"""Streaming queries that incrementally maintain per-district counts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FEEDS, FIRE
from geomart.functions.clock import (
    HOUR,
    Period,
    day_of,
    elapsed,
    truncate_to_hour,
    period_label,
)
from geomart.functions.columns import is_true
from geomart.operators.polygon_index import PolygonIndex
from geomart.plans.mart.flat import INCIDENT_KEY, union_incident_records
from geomart.plans.mart.neighborhoods import read_map_index, with_neighborhood
from geomart.sinks.counts import apply_count_deltas, compute_count_deltas
from geomart.sinks.releases import Draft
from geomart.sources.tables import read_feeds
from geomart.streaming.replay import REPLAY_PERIOD, replay_feeds
from geomart.streaming.runner import (
    Queries,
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

HOURLY_COUNTS = "hourly_counts"
EXCLUDED_CALLS = "set_aside"
COUNTED_INCIDENTS = "counted_incidents"
DAILY_TOTALS = "daily_totals"

LATE_AFTER_HOURS = 24


def _is_countable() -> Column:
    return F.isnotnull("incident_number") & is_true(
        elapsed("datetime", "landed_at", HOUR) <= LATE_AFTER_HOURS
    )


def start_hourly_counts(
    spark: SparkSession,
    landing: str,
    root: str,
    index: PolygonIndex,
    interval: str | None = None,
    period: Period = "day",
) -> Queries:
    """Count distinct fire calls per hour and district, including hours still in progress.

    Records with no event time or incident number, or that landed more than 24 hours after their event time, are
    written to ``EXCLUDED_CALLS`` instead. This is the only lateness rule, so files may arrive in any order.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        deltas = batch_df.select("hour_start", "district", F.lit(1).alias("calls"))
        apply_count_deltas(
            draft, HOURLY_COUNTS, deltas, "calls", period_label("hour_start", period)
        )

    stream = stream_feeds(spark, landing, [FIRE])[FIRE]
    valid_calls = with_neighborhood(stream.filter(_is_countable()), index)
    distinct_calls = valid_calls.select(
        truncate_to_hour("datetime").alias("hour_start"), "district", FIRE.key
    ).dropDuplicates()
    with state_sized_for(spark, landing):
        count_query = start_foreach_batch(distinct_calls, root, process_batch, interval)
    return [
        count_query,
        start_append_stream(
            stream.filter(~_is_countable()), root, EXCLUDED_CALLS, interval
        ),
    ]


def start_daily_totals(
    spark: SparkSession,
    landing: str,
    root: str,
    index: PolygonIndex,
    interval: str | None = None,
    period: Period = "day",
) -> Queries:
    """Count each incident once, by the day and district of its latest record, however late that record arrives.

    ``COUNTED_INCIDENTS`` tracks each incident's current day and district, so a correction can retract the old count.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        updates = batch_df.select(*INCIDENT_KEY, "newest.*", *LANDING_TIME_COLUMNS)
        upsert = Upsert(draft, COUNTED_INCIDENTS, updates, INCIDENT_KEY, period)
        deltas = compute_count_deltas(upsert.replaced(), updates, "incidents").drop(
            "incident_key", *LANDING_TIME_COLUMNS
        )
        apply_count_deltas(
            draft,
            DAILY_TOTALS,
            deltas,
            "incidents",
            period_label("incident_date", period),
        )
        upsert.write(updates)

    records = with_neighborhood(
        union_incident_records(stream_feeds(spark, landing, FEEDS)), index
    )
    latest = F.max_by(
        F.struct(day_of("datetime").alias("incident_date"), "district"), "record_id"
    )
    with state_sized_for(spark, landing):
        return [
            start_foreach_batch(
                aggregate_changed_keys(records, INCIDENT_KEY, newest=latest),
                root,
                process_batch,
                interval,
            )
        ]


def stream_hourly_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fire feed and return hourly counts per district of the calls that landed within 24 hours."""
    job = partial(
        start_hourly_counts,
        index=read_map_index(spark, data_dir).checkpointed(),
        period=REPLAY_PERIOD,
    )
    return replay_feeds(read_feeds(spark, data_dir, [FIRE]), job).read(HOURLY_COUNTS)


def stream_corrected_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return daily totals per district with all corrections applied."""
    job = partial(
        start_daily_totals,
        index=read_map_index(spark, data_dir).checkpointed(),
        period=REPLAY_PERIOD,
    )
    return replay_feeds(read_feeds(spark, data_dir), job).read(DAILY_TOTALS)
