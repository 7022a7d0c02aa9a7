"""Reports on offense time of day, reporting delay and co-occurrence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import CRIME
from geomart.functions.clock import (
    DAY,
    HOUR,
    elapsed,
    duration_to_micros,
    time_bucket,
    to_micros,
)
from geomart.functions.columns import explode_range
from geomart.operators.joins import join_null_safe
from geomart.operators.pairs import count_cooccurrences
from geomart.operators.quantiles import exact_quantiles
from geomart.plans.mart.cleaning import crime_feed_clean
from geomart.plans.quality.crime_records import current_offenses
from geomart.scratch import checkpointed
from geomart.sources.tables import read_table


def delay_stats(reports: DataFrame) -> DataFrame:
    """Summarize the hours from offense to report per precinct and offense group.

    Negative delays are counted separately and excluded from the other statistics.
    """
    group_keys = ["precinct", "offense_parent_group"]
    hours = F.col("hours")
    dated_reports = reports.dropna(subset=["datetime", "report_datetime"])
    delays = checkpointed(
        dated_reports.select(
            *group_keys,
            CRIME.key,
            elapsed("datetime", "report_datetime", HOUR).alias("hours")
        )
    )
    valid_hours = F.when(hours >= 0, hours)
    summary_stats = delays.groupBy(*group_keys).agg(
        F.count(valid_hours).alias("reports"),
        F.count_if(hours < 0).alias("negative_delays"),
        F.avg(valid_hours).alias("mean_hours"),
        F.avg((valid_hours <= 24).cast("int")).alias("within_day_share"),
    )
    quantiles = exact_quantiles(
        delays.filter(hours >= 0), group_keys, "hours", median_hours=0.5, p90_hours=0.9
    )
    return join_null_safe(summary_stats, quantiles, group_keys, "left").select(
        *group_keys,
        "reports",
        "negative_delays",
        "mean_hours",
        "median_hours",
        "p90_hours",
        "within_day_share"
    )


def co_occurring_codes(offenses: DataFrame) -> DataFrame:
    """Return the pairs of offense codes that co-occur in a report, with their lift.

    Each report is aggregated to a set of codes, whose size is bounded by code cardinality regardless of row count.
    """
    code_sets = checkpointed(
        offenses.filter(F.isnotnull("offense_code"))
        .groupBy("report_number")
        .agg(F.sort_array(F.collect_set("offense_code")).alias("members"))
        .groupBy("members")
        .count()
    )
    total_reports = code_sets.agg(F.sum("count")).first()[0] or 0
    return count_cooccurrences(code_sets).select(
        F.col("a").alias("code_a"),
        F.col("b").alias("code_b"),
        F.col("together").alias("reports"),
        F.col("with_a").alias("reports_a"),
        F.col("with_b").alias("reports_b"),
        (F.col("together") / F.col("with_a") * total_reports / F.col("with_b")).alias(
            "lift"
        ),
    )


def hour_weights(reports: DataFrame) -> DataFrame:
    """Distribute each report uniformly over its start-to-end interval and sum the weights by hour of day.

    The overlap between an interval and an hour of day is computed in closed form, so the cost does not
    depend on the interval's length.
    """
    start = F.col("start")
    stop = F.col("stop")
    hour = F.col("hour")

    def cumulative_micros_in_hour(end_micros: Column) -> Column:
        """Return the total microseconds between the Unix epoch and ``end_micros`` that fall in this hour of day."""
        micros_per_hour = F.lit(duration_to_micros(HOUR))
        last_day_offset = (
            F.pmod(end_micros, duration_to_micros(DAY)) - hour * micros_per_hour
        )
        return time_bucket(end_micros, DAY) * micros_per_hour + F.least(
            F.greatest(last_day_offset, F.lit(0)), micros_per_hour
        )

    return (
        reports.filter(F.isnotnull("datetime"))
        .withColumns({"start": to_micros("datetime"), "start_hour": F.hour("datetime")})
        .withColumn("stop", F.greatest(to_micros("offense_end_datetime"), start + 1))
        .withColumn("hour", explode_range(0, 23))
        .groupBy("offense_parent_group", "hour")
        .agg(
            F.sum(
                (cumulative_micros_in_hour(stop) - cumulative_micros_in_hour(start))
                / (stop - start)
            ).alias("weight"),
            F.count_if(hour == F.col("start_hour")).alias("starts"),
        )
    )


def report_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crime reporting delays, including the exact median and 90th percentile."""
    return delay_stats(crime_feed_clean(spark, data_dir))


def offense_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offense pairs recorded in the same report, with their co-occurrence counts and lift."""
    return co_occurring_codes(
        current_offenses(read_table(spark, data_dir, CRIME.table))
    )


def offense_hour_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of offenses by hour of day, given that often only a time interval is known."""
    return hour_weights(crime_feed_clean(spark, data_dir))
