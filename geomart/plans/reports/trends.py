"""Reports on incident trends over time.

Incidents are aggregated by period before any window function is applied, so a window partition has one row per day,
month or district regardless of incident volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.functions.clock import day_of, month_start
from geomart.functions.columns import explode_range, zero_if_null
from geomart.plans.mart.flat import incident_flat


def monthly_trend(incidents: DataFrame) -> DataFrame:
    """Return monthly counts per neighborhood with prior-month, prior-year and rolling 12-month counts."""
    group_keys = ["incident_type", "district", "neighborhood"]
    month_window = Window.partitionBy(*group_keys).orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def sum_over_months(start: int, end: int) -> Column:
        return zero_if_null(
            F.sum("incidents").over(month_window.rangeBetween(start, end))
        )

    return (
        incidents.filter(F.isnotnull("datetime"))
        .groupBy(*group_keys, month_start("datetime").alias("month_start"))
        .agg(F.count("*").alias("incidents"))
        .withColumns(
            {
                "month_before": sum_over_months(-1, -1),
                "year_before": sum_over_months(-12, -12),
                "last_12_months": sum_over_months(-11, 0),
            }
        )
        .withColumn(
            "yearly_change",
            F.try_divide(F.col("incidents") - F.col("year_before"), "year_before"),
        )
    )


def hour_of_week_profile(incidents: DataFrame) -> DataFrame:
    """Return each district's count, share and ratio to the citywide share for all 168 hours of the week."""
    group_keys = ["incident_type", "district"]
    time_keys = ["day_of_week", "hour"]
    hour_of_week = F.col("day_of_week") * 24 + F.col("hour")
    city_window = Window.partitionBy("incident_type", *time_keys)
    return (
        incidents.filter(F.isnotnull("datetime"))
        .groupBy(
            *group_keys,
            F.dayofweek("datetime").alias("day_of_week"),
            F.hour("datetime").alias("hour"),
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(hour_of_week, "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("day_of_week", explode_range(1, 7))
        .withColumn("hour", explode_range(0, 23))
        .withColumn("incidents", zero_if_null(F.col("counts")[hour_of_week]))
        .withColumn("share", F.col("incidents") / F.col("total"))
        .withColumn(
            "city_share",
            F.sum("incidents").over(city_window) / F.sum("total").over(city_window),
        )
        .select(
            *group_keys,
            *time_keys,
            "incidents",
            "share",
            F.try_divide("share", "city_share").alias("city_ratio"),
        )
    )


def detect_daily_spikes(
    incidents: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Return the dates on which a district's count is over ``z_threshold`` standard deviations above its baseline.

    The baseline is the mean of the preceding ``baseline_days``. The comparison is rearranged to use exact integer
    arithmetic, so a count exactly at the threshold is never flagged as a spike.
    """
    group_keys = ["incident_type", "district"]
    day_window = Window.partitionBy(*group_keys).orderBy(F.unix_date("spike_date"))
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    count = F.col("incidents").cast("decimal(16,0)")
    total = F.col("total")
    scaled_deviation = count * baseline_days - total
    scaled_variance = F.col("squares") * baseline_days - total * total
    return (
        incidents.filter(F.isnotnull("datetime"))
        .groupBy(*group_keys, day_of("datetime").alias("spike_date"))
        .agg(F.count("*").alias("incidents"))
        .withColumns(
            {
                "total": zero_if_null(F.sum(count).over(baseline_window)),
                "squares": zero_if_null(F.sum(count * count).over(baseline_window)),
                "age": F.datediff("spike_date", F.min("spike_date").over(day_window)),
            }
        )
        .filter((F.col("age") >= baseline_days) & (count >= min_count))
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            *group_keys,
            "spike_date",
            "incidents",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )


def neighborhood_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighborhood's monthly incident count with the prior month and the same month a year earlier."""
    return monthly_trend(incident_flat(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each district's incident volume by weekday and hour, for shift planning."""
    return hour_of_week_profile(incident_flat(spark, data_dir))


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a district's incident count was far above its trailing four-week baseline."""
    return detect_daily_spikes(incident_flat(spark, data_dir))
