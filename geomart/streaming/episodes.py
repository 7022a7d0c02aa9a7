"""Streaming job that sessionizes the fire calls at each address into episodes.

A record can arrive arbitrarily late and bridge two old episodes, which rules out watermarked session windows. At a
busy address an episode may never end, so its records are not re-sessionized either. Instead, each micro-batch merges
its records with the time spans of adjacent stored episodes, which are partitioned by their start and end periods.

Distinct call counts are not additive when episodes merge, but first occurrences are: a call has exactly one per
address. Each episode counts them in ``first_sightings`` and lists in ``guests`` the few calls whose first occurrence
falls outside the episode.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FIRE
from geomart.functions.addresses import address_key
from geomart.functions.clock import (
    DAY,
    HOUR,
    Period,
    duration_to_micros,
    period_label,
    explode_nearby_periods,
    time_bucket,
    to_micros,
)
from geomart.operators.align import union_to_schema
from geomart.operators.bloom import KeyFilter
from geomart.operators.costly import with_costly_columns
from geomart.operators.joins import skew_join
from geomart.operators.sessions import with_session
from geomart.schemas import LONG, TEXT, WALL_TIME, table
from geomart.scratch import checkpointed
from geomart.sinks.releases import Draft, Release, labels_of
from geomart.sources.tables import read_feeds
from geomart.streaming.replay import REPLAY_PERIOD, replay_feeds
from geomart.streaming.runner import (
    Queries,
    start_foreach_batch,
    state_sized_for,
    stream_feeds,
)
from geomart.streaming.upserts import (
    LANDING_TIME_COLUMNS,
    Upsert,
    aggregate_changed_keys,
)

EPISODES = "episodes"
FIRST_SIGHTINGS = "first_sightings"

EPISODE_GAP = HOUR

_CALL_KEY = ["incident_number", "address_key"]

# Corrections do not change these columns, so they require no rewrite.
_FIRST_SIGHTING_COLUMNS = [*_CALL_KEY, "first_time", "first_landed_at"]

# Common schema for merging stored episodes with new call occurrences.
_SPAN_SCHEMA = table(
    address_key=TEXT,
    episode_start=WALL_TIME,
    episode_end=WALL_TIME,
    first_sightings=LONG,
    incident_number=TEXT,
    first_time=WALL_TIME,
)


def _as_spans(
    occurrences: DataFrame, time_col: str, first_occurrence_count: int
) -> DataFrame:
    bounds = {"episode_start": F.col(time_col), "episode_end": F.col(time_col)}
    return occurrences.withColumns(
        bounds | {"first_sightings": F.lit(first_occurrence_count)}
    )


def _affected_partitions(calls: DataFrame, period: Period) -> set[str]:
    """Return the ``FIRST_SIGHTINGS`` partitions with a new call or a landing time changed by an out-of-order file."""
    landed_at = F.col("first_landed_at")
    previous_landed_at = F.col("known_since")
    partitions = F.array(
        period_label(landed_at, period),
        period_label(F.coalesce(previous_landed_at, landed_at), period),
    )
    return labels_of(
        calls.filter(~landed_at.eqNullSafe(previous_landed_at)), F.explode(partitions)
    )


def _record_sightings(
    draft: Draft, occurrences: DataFrame, calls: DataFrame, period: Period
) -> list[DataFrame]:
    """Upsert each call's first occurrence and return the batch's occurrences as spans.

    A stored ``first_time`` never changes, even if an earlier occurrence arrives later.
    """
    upsert = Upsert(draft, FIRST_SIGHTINGS, calls.drop("recurs"), _CALL_KEY, period)
    existing_calls = (
        upsert.replaced()
        .select(*_FIRST_SIGHTING_COLUMNS)
        .toDF(*_CALL_KEY, "known", "known_since")
    )
    calls = checkpointed(
        calls.join(existing_calls, _CALL_KEY, "left").withColumn(
            "first_time", F.coalesce("known", "first_time")
        )
    )
    upsert.write(
        calls.select(*_FIRST_SIGHTING_COLUMNS),
        _affected_partitions(calls, period) if draft.has(FIRST_SIGHTINGS) else None,
    )
    recurring_calls = checkpointed(
        calls.filter("recurs").select(*_CALL_KEY, "first_time")
    )
    candidates = checkpointed(
        KeyFilter.of(recurring_calls, _CALL_KEY).likely(occurrences)
    )
    repeat_occurrences = skew_join(
        candidates, recurring_calls, _CALL_KEY, "inner"
    ).filter(F.col("datetime") != F.col("first_time"))
    new_call_spans = _as_spans(calls.filter(F.isnull("known")), "first_time", 1).drop(
        "incident_number", "first_time"
    )
    return [new_call_spans, _as_spans(repeat_occurrences, "datetime", 0)]


def _split_stored_episodes(
    stored_episodes: DataFrame, occurrences: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored episodes into merge candidates and those unaffected by the new occurrences.

    A short episode within the gap of an occurrence must start on one of two days. Long episodes are looked up by
    address only. Bloom filter false positives pass through the merge unchanged, so no exact join is needed.
    """
    start = to_micros("episode_start")
    latest_start = to_micros("datetime") + duration_to_micros(EPISODE_GAP)
    is_short = to_micros("episode_end") - start <= duration_to_micros(
        DAY - 2 * EPISODE_GAP
    )
    days = F.array(
        time_bucket(latest_start, DAY), time_bucket(latest_start, DAY) - 1, F.lit(None)
    )
    lookup_keys = checkpointed(
        occurrences.select("address_key", F.explode(days).alias("_day")).distinct()
    )
    bloom_filter = KeyFilter.of(lookup_keys, lookup_keys.columns)
    stored_episodes = stored_episodes.withColumn(
        "_day", F.when(is_short, time_bucket(start, DAY))
    )
    return checkpointed(
        bloom_filter.likely(stored_episodes).drop("_day")
    ), bloom_filter.ruled_out(stored_episodes).drop("_day")


def _merge_spans(spans: DataFrame) -> DataFrame:
    start = F.col("session_start")
    end = F.col("session_end")
    external_call = F.when(
        ~F.col("first_time").between(start, end),
        F.struct("incident_number", "first_time"),
    )
    return (
        with_session(
            checkpointed(spans),
            ["address_key"],
            "episode_start",
            "episode_end",
            EPISODE_GAP,
        )
        .groupBy("address_key", start.alias("episode_start"), end.alias("episode_end"))
        .agg(
            F.sum("first_sightings").alias("first_sightings"),
            F.collect_set(external_call).alias("guests"),
        )
        .withColumn("calls", F.col("first_sightings") + F.size("guests"))
    )


def _update_episodes(draft: Draft, batch: DataFrame, period: Period) -> None:
    occurrences = batch.filter(F.isnotnull("datetime")).select(*_CALL_KEY, "datetime")
    calls = batch.filter(F.isnull("datetime")).select(
        *_CALL_KEY, "first_time", "recurs", *LANDING_TIME_COLUMNS
    )
    spans = _record_sightings(draft, occurrences, calls, period)
    unchanged_episodes = None

    partition_ranges = {label: label.split("_") for label in draft.labels(EPISODES)}
    nearby_periods = (
        labels_of(occurrences, explode_nearby_periods("datetime", EPISODE_GAP, period))
        if partition_ranges
        else set()
    )
    affected_partitions = {
        label
        for label, (first, last) in partition_ranges.items()
        if any(first <= nearby <= last for nearby in nearby_periods)
    }
    if affected_partitions:
        candidates, unchanged_episodes = _split_stored_episodes(
            draft.read(EPISODES, affected_partitions), occurrences
        )
        spans += [
            candidates,
            _as_spans(candidates.select("*", F.inline("guests")), "episode_start", 0),
        ]
    partition_label = F.concat_ws(
        "_", period_label("episode_start", period), period_label("episode_end", period)
    )
    draft.replace_parts(
        EPISODES,
        affected_partitions,
        _merge_spans(union_to_schema(spans, _SPAN_SCHEMA)),
        partition_label,
        unchanged_episodes,
    )


def start_episodes(
    spark: SparkSession,
    landing: str,
    root: str,
    interval: str | None = None,
    period: Period = "day",
) -> Queries:
    """Maintain a table of open and closed episodes: sessions of records at one address at most an hour apart."""
    records = (
        stream_feeds(spark, landing, [FIRE])[FIRE]
        .transform(with_costly_columns, address_key=address_key("address"))
        .select("address_key", "datetime", "incident_number", "landed_at")
        .dropna()
    )
    calls = aggregate_changed_keys(
        records,
        _CALL_KEY,
        first_time=F.min("datetime"),
        recurs=F.min("datetime") < F.max("datetime"),
    )
    stream = calls.unionByName(records.drop("landed_at"), allowMissingColumns=True)
    with state_sized_for(spark, landing):
        return [
            start_foreach_batch(
                stream, root, partial(_update_episodes, period=period), interval
            )
        ]


def repeated_call_episodes(release: Release) -> DataFrame:
    """Return the stored episodes with at least two distinct calls."""
    return (
        release.read(EPISODES)
        .filter(F.col("calls") >= 2)
        .drop("first_sightings", "guests")
    )


def stream_address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fire feed as a stream and return the episodes with repeated calls at one address."""
    job = partial(start_episodes, period=REPLAY_PERIOD)
    return repeated_call_episodes(
        replay_feeds(read_feeds(spark, data_dir, [FIRE]), job)
    )
