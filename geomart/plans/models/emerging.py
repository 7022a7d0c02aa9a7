"""Detect areas with more recent incidents than their own history and the citywide trend explain.

This is a space-time permutation scan (Kulldorff et al., 2005) over squares of grid cells and windows of
consecutive weeks. The null hypothesis is that an area has the same share of the city's incidents in every period.
P-values use a Poisson tail bound with a Bonferroni correction, which is conservative and avoids Monte Carlo simulation.

Weeks are indexed backwards from the last day. All history before the scanned weeks goes into one extra bucket.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.functions.clock import day_of
from geomart.functions.columns import explode_range, floor_div
from geomart.operators.dedupe import deduplicate_by_key
from geomart.plans.mart.flat import current_incidents, union_incident_records
from geomart.plans.spatial.grids import (
    count_by_cell,
    explode_to_neighbors,
    chebyshev_distance,
)
from geomart.scratch import checkpointed
from geomart.sources.tables import FeedRows, read_feeds

_AREA_COLUMNS = ["cell_x", "cell_y", "reach", "incident_type"]


@dataclass(frozen=True)
class ScanConfig:
    """Scan parameters: squares with a radius of up to ``reach`` cells, over windows of ``run_lengths`` recent weeks."""

    recent_weeks: int = 26
    run_lengths: Sequence[int] = (1, 2, 4, 8)
    cells_per_degree: int = 200
    reach: int = 2
    alpha: float = 0.05

    @property
    def tests_per_cell(self) -> int:
        return (self.reach + 1) * sum(
            self.recent_weeks - weeks + 1 for weeks in self.run_lengths
        )


def _highest_score_first() -> list[Column]:
    return [F.desc("score"), *map(F.asc, ("reach", "centre_x", "centre_y"))]


def _count_by_period(
    counts: DataFrame, keys: Sequence[str], config: ScanConfig
) -> DataFrame:
    """Count incidents ``within`` each rolling window of ``weeks`` ending in a non-empty ``week``, and ``overall``."""
    key_window = Window.partitionBy(*keys)
    total = F.sum("incidents")
    rolling_sums = [
        total.over(key_window.orderBy("week").rangeBetween(0, weeks - 1))
        for weeks in config.run_lengths
    ]
    sums_by_length = F.map_from_arrays(
        F.lit(list(config.run_lengths)), F.array(*rolling_sums)
    )
    return (
        counts.select(
            *keys,
            "week",
            total.over(key_window).alias("overall"),
            sums_by_length.alias("runs"),
        )
        .select(*keys, "week", "overall", F.explode("runs").alias("weeks", "within"))
        .filter(F.col("week") + F.col("weeks") <= config.recent_weeks)
    )


def _top_scoring_periods(cells: DataFrame, config: ScanConfig) -> DataFrame:
    """Return the period with the highest log-likelihood ratio for each square around a non-empty cell."""
    area_counts = (
        explode_to_neighbors(cells, config.reach)
        .withColumn("reach", explode_range(chebyshev_distance(), config.reach))
        .groupBy(*_AREA_COLUMNS, "week")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.bool_or(chebyshev_distance() == 0).alias("in_centre"),
        )
        .withColumn(
            "is_occupied",
            F.bool_or("in_centre").over(Window.partitionBy(*_AREA_COLUMNS)),
        )
        .filter(F.col("is_occupied"))
    )
    city_counts = cells.groupBy("incident_type", "week").agg(
        F.sum("incidents").alias("incidents")
    )
    period_keys = ["incident_type", "week", "weeks"]
    city_share = (F.col("within") / F.col("overall")).alias("city_share")
    observed = F.col("observed")
    expected = F.col("expected")
    scored_df = (
        _count_by_period(area_counts, _AREA_COLUMNS, config)
        .join(
            F.broadcast(
                _count_by_period(city_counts, ["incident_type"], config).select(
                    *period_keys, city_share
                )
            ),
            period_keys,
        )
        .withColumns(
            {
                "observed": F.col("within"),
                "expected": F.col("overall") * F.col("city_share"),
            }
        )
        .filter(observed > expected)
        .withColumn(
            "score", observed * F.log(observed / expected) - (observed - expected)
        )
    )
    return deduplicate_by_key(
        scored_df, _AREA_COLUMNS, [F.desc("score"), "weeks", "week"]
    )


def _with_p_value(areas: DataFrame, cells: DataFrame, config: ScanConfig) -> DataFrame:
    observed = F.col("observed")
    expected = F.col("expected")
    tail_bound = (
        F.exp(-F.col("score"))
        / F.sqrt(observed * 2 * math.pi)
        * (observed + 1)
        / (observed + 1 - expected)
    )
    occupied_counts = cells.groupBy("incident_type").agg(
        F.count_distinct("cell_x", "cell_y").alias("occupied")
    )
    adjusted_p_value = F.least(
        tail_bound * F.col("occupied") * config.tests_per_cell, F.lit(1.0)
    )
    return areas.join(F.broadcast(occupied_counts), "incident_type").withColumn(
        "p_value", adjusted_p_value
    )


def _covered_cells(areas: DataFrame) -> DataFrame:
    return explode_to_neighbors(
        areas.withColumns({"cell_x": F.col("centre_x"), "cell_y": F.col("centre_y")}),
        F.col("reach"),
    )


def _drop_overlapping_areas(areas: DataFrame) -> DataFrame:
    """Apply non-maximum suppression: drop each area that shares a cell with a higher-scoring selected area.

    Each iteration selects the areas that rank first on all their cells and drops the areas they overlap. An area
    outranked only by dropped areas is reconsidered in the next iteration.
    """
    cell_keys = ["incident_type", "cell_x", "cell_y"]
    is_top_ranked = (
        F.row_number().over(
            Window.partitionBy(*cell_keys).orderBy(*_highest_score_first())
        )
        == 1
    )
    selected_areas = areas.limit(0)
    while not areas.isEmpty():
        ranks_by_area = (
            _covered_cells(areas)
            .withColumn("wins", is_top_ranked)
            .groupBy(*areas.columns)
        )
        top_areas = checkpointed(
            ranks_by_area.agg(F.every("wins").alias("wins")).filter("wins").drop("wins")
        )
        selected_cells = _covered_cells(top_areas).select(
            *cell_keys, F.lit(True).alias("is_taken")
        )
        overlaps_by_area = (
            _covered_cells(areas)
            .join(selected_cells, cell_keys, "left")
            .groupBy(*areas.columns)
        )
        areas = checkpointed(
            overlaps_by_area.agg((F.count("is_taken") == 0).alias("is_free"))
            .filter("is_free")
            .drop("is_free")
        )
        selected_areas = selected_areas.unionByName(top_areas)
    return selected_areas


def scan_for_clusters(
    incidents: DataFrame,
    last_day: date | None,
    config: ScanConfig = ScanConfig(),
    with_strongest: bool = False,
) -> DataFrame:
    """Return non-overlapping areas with a ``p_value`` of at most ``config.alpha``, each with its top-scoring period.

    ``with_strongest`` includes each feed's top-scoring area even if it is not significant, to show how far it is
    from the threshold. Broadcast tables have at most one row per feed and period, regardless of input size.
    """
    end_date = F.lit(last_day).cast("date")
    days_ago = F.datediff(end_date, day_of("datetime"))
    week = F.least(
        floor_div(days_ago, 7).cast("int"), F.lit(config.recent_weeks)
    ).alias("week")
    cells = checkpointed(
        count_by_cell(
            incidents.filter(days_ago >= 0),
            config.cells_per_degree,
            "incident_type",
            week,
        )
    )
    top_periods = _top_scoring_periods(cells, config).withColumnsRenamed(
        {"cell_x": "centre_x", "cell_y": "centre_y"}
    )
    areas = checkpointed(_with_p_value(top_periods, cells, config))
    is_significant = F.col("p_value") <= config.alpha
    candidates = areas.filter(is_significant)
    if with_strongest:
        candidates = candidates.union(
            deduplicate_by_key(areas, ["incident_type"], _highest_score_first()).filter(
                ~is_significant
            )
        )
    x = F.col("centre_x")
    y = F.col("centre_y")
    radius = F.col("reach")
    bounds = {
        "west": x - radius,
        "south": y - radius,
        "east": x + radius + 1,
        "north": y + radius + 1,
    }
    return _drop_overlapping_areas(candidates).select(
        "incident_type",
        *(
            (bound / config.cells_per_degree).alias(name)
            for name, bound in bounds.items()
        ),
        F.date_sub(end_date, (F.col("week") + F.col("weeks")) * 7 - 1).alias(
            "first_day"
        ),
        F.date_sub(end_date, F.col("week") * 7).alias("last_day"),
        "observed",
        "expected",
        (F.col("observed") / F.col("expected")).alias("relative_risk"),
        F.col("score").alias("log_likelihood_ratio"),
        "p_value",
        is_significant.alias("is_significant"),
    )


def scan_feeds_for_clusters(
    feeds: FeedRows, config: ScanConfig = ScanConfig(), with_strongest: bool = False
) -> DataFrame:
    """Run ``scan_for_clusters`` up to the latest day with ``datetime <= landed_at``; return no rows if none exists."""
    valid_event_date = F.when(
        F.col("datetime") <= F.col("landed_at"), day_of("datetime")
    )
    last_day = union_incident_records(feeds).agg(F.max(valid_event_date)).first()[0]
    return scan_for_clusters(current_incidents(feeds), last_day, config, with_strongest)


def emerging_cluster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the areas and periods in the last 26 weeks with significantly more incidents than expected."""
    return scan_feeds_for_clusters(read_feeds(spark, data_dir))
