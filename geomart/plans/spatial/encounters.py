"""Spatiotemporal proximity joins and clustering of incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import CRIME, FIRE
from geomart.functions.clock import (
    DAY,
    MICROSECOND,
    MINUTE,
    SECOND,
    from_micros,
    duration_to_micros,
)
from geomart.operators.chains import with_chain_aggregates
from geomart.operators.proximity import (
    space_time_columns,
    with_events_near,
    with_latest_event_near,
)
from geomart.plans.mart.flat import INCIDENT_KEY, is_from_feed, read_incidents
from geomart.scratch import checkpointed

SCENE_METRES = 200
SCENE_WINDOW = 30 * MINUTE


def _filter_located_and_dated(incidents: DataFrame) -> DataFrame:
    return incidents.filter(F.col("located") & F.isnotnull("datetime"))


def crimes_near_calls(
    incidents: DataFrame,
    radius_metres: float = SCENE_METRES,
    window: timedelta = SCENE_WINDOW,
) -> DataFrame:
    """For each fire call, count the crimes that began within the radius and time window, and find the closest in time."""
    points = checkpointed(
        _filter_located_and_dated(incidents).select(
            *INCIDENT_KEY, *space_time_columns()
        )
    )
    calls = points.filter(is_from_feed(FIRE)).drop("incident_type")
    crimes = points.filter(is_from_feed(CRIME)).select(
        "x", "y", "micros", F.struct("incident_key").alias("event")
    )
    micros = F.col("micros")
    prev_crime = F.col("previous")
    next_crime = F.col("next")
    is_next_closer = prev_crime.isNull() | (
        next_crime["micros"] - micros < micros - prev_crime["micros"]
    )
    return (
        with_events_near(calls, crimes, radius_metres, before=window, after=window)
        .withColumn("closest", F.when(is_next_closer, next_crime).otherwise(prev_crime))
        .select(
            F.col("incident_key").alias("incident_number"),
            F.col("events").alias("crimes"),
            F.col("closest.event.incident_key").alias("closest_report"),
            ((F.col("closest.micros") - micros) / duration_to_micros(SECOND)).alias(
                "gap_seconds"
            ),
        )
    )


def near_repeats(
    crimes: DataFrame, radius_metres: float = SCENE_METRES, window: timedelta = 14 * DAY
) -> DataFrame:
    """For each crime, find the latest strictly earlier crime of the same category within the radius and ``window``."""
    event = F.struct(
        "incident_key", F.struct("longitude", "latitude").alias("point")
    ).alias("event")
    points = checkpointed(
        _filter_located_and_dated(crimes)
        .filter(F.isnotnull("category"))
        .select("category", *space_time_columns(), event)
    )
    shifted_points = points.withColumn("micros", F.col("micros") - 1)
    return with_latest_event_near(
        shifted_points, points, radius_metres, window - MICROSECOND, by=["category"]
    ).select(
        F.col("event.incident_key").alias("report_number"),
        "category",
        F.isnotnull("previous").alias("is_repeat"),
        F.col("previous.event.incident_key").alias("prior_report"),
        from_micros("previous.micros").alias("prior_datetime"),
        (F.col("previous.event.point") == F.col("event.point")).alias("same_point"),
    )


def cluster_calls(
    calls: DataFrame, radius_metres: float = 100, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Cluster calls that have an incident number by transitively linking those within the radius and ``max_gap``."""
    valid_calls = _filter_located_and_dated(calls).filter(F.isnotnull("incident_key"))
    return with_chain_aggregates(
        valid_calls.select(
            F.col("incident_key").alias("incident_number"), *space_time_columns()
        ),
        radius_metres,
        max_gap,
        group_key=F.min("incident_number"),
        group_size=F.count("*"),
        group_start=F.min(from_micros("micros")),
        group_end=F.max(from_micros("micros")),
    ).drop("x", "y", "micros")


def fire_crime_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crimes that began within 200 metres and 30 minutes of each fire call."""
    return crimes_near_calls(read_incidents(spark, data_dir))


def near_repeat_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag crimes that follow another of the same category within 200 metres and two weeks."""
    return near_repeats(read_incidents(spark, data_dir, [CRIME]))


def linked_call_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fire calls that likely report the same event, linking calls within 100 metres and 10 minutes."""
    return cluster_calls(read_incidents(spark, data_dir, [FIRE]))
