"""Streaming job that matches fire calls to crime reports nearby in space and time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import CRIME, FEEDS, FIRE
from geomart.functions.clock import (
    DAY,
    Period,
    elapsed,
    period_label,
    explode_nearby_periods,
)
from geomart.functions.earth import has_valid_coordinates
from geomart.operators.proximity import space_time_columns, with_labels_near
from geomart.plans.mart.flat import union_incident_records, is_from_feed
from geomart.plans.spatial.encounters import SCENE_METRES, SCENE_WINDOW
from geomart.sinks.releases import Draft, labels_of
from geomart.sources.tables import read_feeds
from geomart.streaming.loading import RECORD_KEY
from geomart.streaming.replay import REPLAY_PERIOD, replay_feeds
from geomart.streaming.runner import (
    Queries,
    start_foreach_batch,
    state_sized_for,
    stream_feeds,
)

SCENE_RECORDS = "scene_records"
SCENE_MATCHES = "scene_matches"

MATCH_WITHIN_DAYS = 7


def _update_scene_matches(draft: Draft, new: DataFrame, period: Period) -> None:
    partition_label = period_label("datetime", period)
    nearby_periods = explode_nearby_periods("datetime", SCENE_WINDOW, period)
    batch_partitions = labels_of(new, partition_label)
    draft.replace_parts(
        SCENE_RECORDS,
        batch_partitions,
        new,
        partition_label,
        kept=draft.read(SCENE_RECORDS, batch_partitions, like=new),
    )

    affected_partitions = labels_of(new, nearby_periods)
    calls = draft.read(SCENE_RECORDS, affected_partitions).filter(is_from_feed(FIRE))
    crimes = draft.read(SCENE_RECORDS, labels_of(calls, nearby_periods)).filter(
        is_from_feed(CRIME)
    )
    matches = (
        with_labels_near(calls, crimes, SCENE_METRES, SCENE_WINDOW)
        .withColumnsRenamed(
            {
                "label": "incident_number",
                "labels": "reports",
                "first_label": "first_report",
            }
        )
        .select("record_id", "incident_number", "reports", "first_report", "datetime")
    )
    draft.replace_parts(SCENE_MATCHES, affected_partitions, matches, partition_label)


def start_scene_matching(
    spark: SparkSession,
    landing: str,
    root: str,
    interval: str | None = None,
    period: Period = "day",
) -> Queries:
    """Maintain a table of fire records with nearby crime reports, regardless of which arrives first.

    A stream-stream join would emit every pair at a busy address. Instead, deduplicated records are partitioned by
    period, and each micro-batch recomputes the matches for fire records in the affected partitions. Records that
    arrive more than a week late are dropped, so few partitions are affected.
    """
    is_fresh = elapsed("datetime", "landed_at", DAY) <= MATCH_WITHIN_DAYS
    stream = (
        union_incident_records(stream_feeds(spark, landing, FEEDS))
        .filter(F.isnotnull("incident_key") & has_valid_coordinates() & is_fresh)
        .select(
            *RECORD_KEY,
            F.col("incident_key").alias("label"),
            "datetime",
            *space_time_columns()
        )
        .dropDuplicates(RECORD_KEY)
    )
    with state_sized_for(spark, landing):
        return [
            start_foreach_batch(
                stream, root, partial(_update_scene_matches, period=period), interval
            )
        ]


def stream_fire_crime_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds as streams and return the fire records within 200 metres and 30 minutes of a crime."""
    job = partial(start_scene_matching, period=REPLAY_PERIOD)
    return (
        replay_feeds(read_feeds(spark, data_dir), job)
        .read(SCENE_MATCHES)
        .drop("datetime")
    )
