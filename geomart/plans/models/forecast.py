"""Forecast weekly demand per district and feed."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.functions.clock import day_of, timestamp_ntz_literal
from geomart.functions.columns import (
    collection_literal,
    explode_range,
    floor_div,
    sum_if,
)
from geomart.plans.mart.flat import incident_flat

FIRST_WEEK = date(2022, 1, 3)
FIRST_FORECAST_WEEK = date(2024, 10, 7)

_WEEKS_PER_YEAR = 365.2425 / 7
_HARMONICS = 2
# A series with this many incidents weights its own fit and the citywide fit equally.
_CREDIBILITY_CONSTANT = 10_000


def _projection_matrix(history_weeks: int, horizon: int) -> np.ndarray:
    """Return the weight of each historical week (row) in the least-squares forecast of each future week (column).

    The model has an intercept and, with over a year of history, a linear trend and Fourier terms for yearly seasonality.
    """
    years = np.arange(history_weeks + horizon) / _WEEKS_PER_YEAR
    terms = [np.ones_like(years)]
    if history_weeks > _WEEKS_PER_YEAR:
        terms += [
            years,
            *(
                basis_fn(2 * np.pi * n * years)
                for n in range(1, _HARMONICS + 1)
                for basis_fn in (np.sin, np.cos)
            ),
        ]
    design_matrix = np.column_stack(terms)
    return (
        design_matrix[history_weeks:] @ np.linalg.pinv(design_matrix[:history_weeks])
    ).T


def forecast_weeks(
    incidents: DataFrame,
    first_week: date = FIRST_WEEK,
    cutoff: date = FIRST_FORECAST_WEEK,
    horizon: int = 12,
) -> DataFrame:
    """Train on the weeks before ``cutoff`` and forecast the next ``horizon`` weeks, alongside the ``actual`` counts.

    A least-squares forecast is a weighted sum of past counts with weights that depend only on the calendar,
    so all series are fitted in one aggregation. A low-volume district has too few incidents to estimate its own trend
    and seasonality, so its forecast is shrunk toward its share of the citywide forecast.
    """
    history_weeks, remainder_days = divmod((cutoff - first_week).days, 7)
    if remainder_days or history_weeks < 1:
        raise ValueError(
            "the cut must lie a whole number of weeks after the first week"
        )
    series_keys = ["incident_type", "district"]
    week, weeks_ahead, train_count, district_fit = map(
        F.col, ["week", "ahead", "seen", "own_fit"]
    )
    weights = collection_literal(
        _projection_matrix(history_weeks, horizon).tolist(), "array<array<double>>"
    )
    city_window = Window.partitionBy("incident_type", "ahead")
    city_fit = (
        F.sum(district_fit).over(city_window)
        * train_count
        / F.sum(train_count).over(city_window)
    )
    blended_fit = (district_fit * train_count + city_fit * _CREDIBILITY_CONSTANT) / (
        train_count + _CREDIBILITY_CONSTANT
    )
    return (
        incidents.filter(
            F.isnotnull("district")
            & (F.col("datetime") >= timestamp_ntz_literal(first_week))
        )
        .groupBy(
            *series_keys,
            floor_div(F.datediff(day_of("datetime"), F.lit(first_week)), 7)
            .cast("int")
            .alias("week"),
        )
        .count()
        .withColumn("ahead", explode_range(0, horizon - 1))
        .groupBy(*series_keys, "ahead")
        .agg(
            sum_if(week < history_weeks, "count").alias("seen"),
            F.sum(F.col("count") * F.get(weights, week)[weeks_ahead]).alias("own_fit"),
            sum_if(week == weeks_ahead + history_weeks, "count").alias("actual"),
        )
        .filter(train_count > 0)
        .select(
            *series_keys,
            F.date_add(F.lit(cutoff), weeks_ahead * 7).alias("week_start"),
            "actual",
            F.greatest(blended_fit, F.lit(0.0)).alias("forecast"),
        )
    )


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve weeks of incident counts per district and feed, alongside the actual counts."""
    return forecast_weeks(incident_flat(spark, data_dir))
