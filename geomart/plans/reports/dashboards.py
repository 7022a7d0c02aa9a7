"""Totals by area, period and category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FEEDS
from geomart.functions.clock import day_of
from geomart.functions.columns import first_matching_label
from geomart.operators.dedupe import top_n_per_key
from geomart.operators.joins import with_totals
from geomart.plans.mart.build import build_scratch_mart
from geomart.plans.mart.flat import counts_by_feed, incident_flat
from geomart.plans.mart.reading import denormalize_star
from geomart.plans.mart.star import Star


def quarterly_report(star: Star) -> DataFrame:
    """Count fact rows and distinct incident IDs by quarter, district, type and category."""
    category = F.coalesce(*(feed.category for feed in FEEDS)).alias("category")
    return (
        denormalize_star(star)
        .groupBy("year", "quarter", "district", "incident_type", category)
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("incident_id").alias("incident_rows"),
        )
    )


def _grouping_level(coarse_to_fine: Sequence[str], default_label: str) -> Column:
    return first_matching_label(
        {name: F.grouping(name) == 0 for name in reversed(coarse_to_fine)},
        default_label,
    )


def drill_down_totals(flat_incidents: DataFrame) -> DataFrame:
    """Roll up totals to city, district and neighborhood level, each for all time, by year and by quarter.

    Incidents are pre-aggregated by neighborhood and day, so the nine grouping sets expand only those counts.
    """
    area_cols = ["district", "neighborhood"]
    period_cols = ["year", "quarter"]
    grouping_sets = [
        area_cols[:area_depth] + period_cols[:time_depth]
        for area_depth in range(3)
        for time_depth in range(3)
    ]
    return (
        flat_incidents.groupBy(*area_cols, day_of("datetime").alias("day"))
        .agg(*counts_by_feed())
        .withColumns({"year": F.year("day"), "quarter": F.quarter("day")})
        .groupingSets(grouping_sets, *area_cols, *period_cols)
        .agg(
            _grouping_level(area_cols, "city").alias("area_level"),
            _grouping_level(period_cols, "all").alias("time_level"),
            F.sum("fire_incidents").alias("fire_incidents"),
            F.sum("crime_incidents").alias("crime_incidents"),
            F.count_distinct("day").alias("active_days"),
        )
        .select(
            "area_level",
            "time_level",
            *area_cols,
            *period_cols,
            "fire_incidents",
            "crime_incidents",
            "active_days"
        )
    )


def top_categories(flat_incidents: DataFrame, count: int = 5) -> DataFrame:
    """Return the top categories per feed and neighborhood, with their local share and its ratio to the city share."""
    feed_keys = ["incident_type"]
    group_keys = [*feed_keys, "district", "neighborhood"]
    valid_incidents = flat_incidents.dropna(subset=["feature_id", "category"])
    counts = valid_incidents.groupBy(*group_keys, "category").agg(
        F.count("*").alias("incidents")
    )
    totals = with_totals(
        counts,
        "incidents",
        of_group=group_keys,
        of_category=[*feed_keys, "category"],
        of_feed=feed_keys,
    )
    share = F.col("incidents") / F.col("of_group")
    city_share = F.col("of_category") / F.col("of_feed")
    return top_n_per_key(
        totals, group_keys, [F.desc("incidents"), "category"], count
    ).select(
        *group_keys,
        "place",
        "category",
        "incidents",
        share.alias("share"),
        (share / city_share).alias("city_ratio")
    )


def star_quarterly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart and count incidents by quarter, district, type and category using only its tables."""
    return quarterly_report(build_scratch_mart(spark, data_dir))


def area_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute totals for drilling down from city to neighborhood and from all time to quarter."""
    return drill_down_totals(incident_flat(spark, data_dir))


def top_categories_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent call types and offense groups in each neighborhood."""
    return top_categories(incident_flat(spark, data_dir))
