"""Approximate reports from fixed-size sketches and samples, for when exact results do not justify a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.addresses import address_key
from geomart.functions.clock import HOUR, elapsed, month_start
from geomart.functions.keys import hash_key
from geomart.operators.costly import where_present
from geomart.operators.dedupe import top_n_per_key
from geomart.operators.joins import join_null_safe
from geomart.plans.mart.flat import INCIDENT_KEY, incident_flat, union_incident_records
from geomart.scratch import checkpointed, create_scratch_dir
from geomart.sources.tables import read_feeds

# 2**14 registers give a standard error of 0.8% and use at most 16 kB.
_HYPERLOGLOG_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# With this many counters, the count error is at most 3.5 per 8,192 rows.
_TRACKED_ADDRESSES = 6000
# Map-side sketches are first merged into this many groups, so no single task has to read them all.
_MERGE_GROUPS = 1000


def address_sketches(flat_incidents: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of addresses per feed, district and year."""
    return (
        where_present(
            flat_incidents.dropna(subset=["datetime", "district"]), "address_key"
        )
        .groupBy("incident_type", "district", F.year("datetime").alias("year"))
        .agg(
            F.count("*").alias("incidents"),
            F.hll_sketch_agg("address_key", _HYPERLOGLOG_BITS).alias("sketch"),
        )
    )


def distinct_address_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per feed, district and year, with subtotals over district, year and both.

    Rolled-up columns are null, and an address counts only once in each subtotal.
    """
    grouping_sets = [
        ["incident_type", *dimensions]
        for dimensions in (["district", "year"], ["district"], ["year"], [])
    ]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("incidents").alias("incidents"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
    )


def landing_lag_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the lag in hours from event time to landing time, per feed and landing month."""
    probabilities = [percentile / 100 for percentile in percentiles]
    lag_quantiles = F.percentile_approx(
        elapsed("datetime", "landed_at", HOUR), probabilities, _QUANTILE_ACCURACY
    )
    return (
        records.groupBy(
            F.col("incident_type").alias("feed"),
            month_start("landed_at").alias("landed_month"),
        )
        .agg(F.count("datetime").alias("row_count"), lag_quantiles.alias("lags"))
        .select("*", F.posexplode("lags").alias("position", "lag_hours"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("position")])
        .select("feed", "landed_month", "pct", "row_count", "lag_hours")
    )


def heavy_hitter_addresses(records: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return addresses whose estimated count is at least ``min_share`` of their feed. Only sketches are shuffled."""
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", "address_key", F.lit(_TRACKED_ADDRESSES)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "summary", F.lit(_TRACKED_ADDRESSES)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(1 / min_share) + 1)
    )
    return (
        records.select(
            F.col("incident_type").alias("feed"),
            address_key("address").alias("address_key"),
        )
        .transform(where_present, "address_key")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("feed", "merge_group")
        .agg(F.count("*").alias("feed_rows"), partial_sketch.alias("summary"))
        .groupBy("feed")
        .agg(F.sum("feed_rows").alias("feed_rows"), top_k.alias("top"))
        .select(
            "feed", F.inline("top").alias("address_key", "estimated_rows"), "feed_rows"
        )
        .filter(F.col("estimated_rows") >= F.col("feed_rows") * min_share)
    )


def sample_points(flat_incidents: DataFrame, size: int = 200) -> DataFrame:
    """Draw a stratified sample of up to ``size`` tagged incidents per feed and district, with a sampling ``weight``.

    The incidents with the lowest key hashes are selected, so the sample is deterministic across runs.
    """
    stratum_keys = ["incident_type", "district"]
    columns = [
        *INCIDENT_KEY,
        "district",
        "neighborhood",
        "datetime",
        "longitude",
        "latitude",
    ]
    points = checkpointed(
        flat_incidents.filter(F.isnotnull("feature_id")).select(*columns)
    )
    sampled = top_n_per_key(
        points, stratum_keys, [hash_key(*INCIDENT_KEY), "incident_key"], size
    )
    sampled_with_counts = join_null_safe(
        sampled, points.groupBy(*stratum_keys).count(), stratum_keys
    )
    return sampled_with_counts.select(
        *columns, (F.col("count") / F.least("count", F.lit(size))).alias("weight")
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct incident addresses per district and year from stored sketches."""
    path = f"{create_scratch_dir(spark, 'sketches')}/addresses"
    sketches = address_sketches(incident_flat(spark, data_dir))
    sketches.write.parquet(path)
    return distinct_address_totals(spark.read.schema(sketches.schema).parquet(path))


def approx_landing_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from event time to landing time, to help choose streaming watermark delays."""
    return landing_lag_percentiles(union_incident_records(read_feeds(spark, data_dir)))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that each account for roughly 0.5% or more of a raw feed."""
    return heavy_hitter_addresses(union_incident_records(read_feeds(spark, data_dir)))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of points per district that is small enough to plot on a map."""
    return sample_points(incident_flat(spark, data_dir))
