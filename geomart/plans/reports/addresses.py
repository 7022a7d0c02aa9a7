"""Reports by address and by street block."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FIRE
from geomart.functions.clock import (
    DAY,
    day_of,
    from_micros,
    duration_to_micros,
    time_bucket,
    to_micros,
)
from geomart.functions.columns import floor_div, stack
from geomart.functions.parsing import regexp_extract_or_null
from geomart.operators.costly import where_present
from geomart.operators.numbering import with_running_total
from geomart.plans.mart.flat import counts_by_feed, is_from_feed, read_incidents
from geomart.scratch import checkpointed

HOUSES_PER_BLOCK = 100

_HOUSE_ADDRESS_PATTERN = r"(?s)^(\d{1,9}) (.+)\z"
_BLOCK_ADDRESS_PATTERN = r"(?s)^(\d{1,9})XX BLOCK OF (.+)\z"


def block_summary(incidents: DataFrame) -> DataFrame:
    """Count incidents per street block, and the days on which each block had both a fire call and a crime."""

    def extract_address_part(group_index: int) -> Column:
        house_match, block_match = (
            regexp_extract_or_null("place", pattern, group_index)
            for pattern in (_HOUSE_ADDRESS_PATTERN, _BLOCK_ADDRESS_PATTERN)
        )
        return F.when(is_from_feed(FIRE), house_match).otherwise(block_match)

    fire_count = F.col("fire_incidents")
    crime_count = F.col("crime_incidents")
    block_no = floor_div(
        "number", F.when(is_from_feed(FIRE), HOUSES_PER_BLOCK).otherwise(1)
    )
    return (
        incidents.withColumn("place", F.rtrim(F.substring_index("address_key", ",", 1)))
        .select(
            "incident_type",
            "datetime",
            extract_address_part(1).cast("long").alias("number"),
            extract_address_part(2).alias("street"),
        )
        .transform(where_present, "number")
        .groupBy("street", block_no.alias("block_no"), day_of("datetime").alias("day"))
        .agg(*counts_by_feed())
        .groupBy("street", "block_no")
        .agg(
            F.sum(fire_count).alias("fire_incidents"),
            F.sum(crime_count).alias("crime_incidents"),
            F.count_if(F.isnotnull("day") & (fire_count > 0) & (crime_count > 0)).alias(
                "shared_days"
            ),
        )
    )


def frequent_callers(
    incidents: DataFrame, min_incidents: int = 3, window_days: int = 30
) -> DataFrame:
    """Return addresses with at least ``min_incidents`` in one feed, and their peak count over ``window_days``.

    Each incident emits +1 at its event time and -1 ``window_days`` later. The rolling count is then a
    running total of these deltas, which, unlike a sliding window, can be partitioned by day.
    """
    group_keys = ["address_key", "incident_type"]
    start = F.col("start")
    deltas = checkpointed(
        where_present(incidents.filter(F.isnotnull("datetime")), "address_key")
        .select(*group_keys, to_micros("datetime").alias("start"))
        .select(
            *group_keys,
            stack(
                ["micros", "step"],
                (start, 1),
                (start + duration_to_micros(window_days * DAY), -1),
            ),
        )
        .groupBy(*group_keys, "micros")
        .agg(F.count_if(F.col("step") > 0).alias("new"), F.sum("step").alias("step"))
    )
    return (
        with_running_total(
            deltas,
            group_keys,
            "micros",
            time_bucket("micros", DAY),
            "step",
            into="recent",
        )
        .filter(F.col("new") > 0)
        .groupBy("incident_type", "address_key")
        .agg(
            F.sum("new").alias("incidents"),
            from_micros(F.min("micros")).alias("first_datetime"),
            from_micros(F.max("micros")).alias("last_datetime"),
            F.max("recent").alias(f"peak_{window_days}_days"),
            from_micros(F.min_by("micros", F.struct(-F.col("recent"), "micros"))).alias(
                "peak_end"
            ),
        )
        .filter(F.col("incidents") >= min_incidents)
    )


def block_incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incidents by street block, normalizing fire call house addresses to match crime block addresses."""
    return block_summary(read_incidents(spark, data_dir))


def repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses with repeat incidents and their peak rolling 30-day count."""
    return frequent_callers(read_incidents(spark, data_dir))
