"""Collision-free surrogate ids that are independent of row order and partitioning.

A 64-bit hash starts to collide at a few billion rows. Here the key hash only selects one of 16 million
buckets, and rows are numbered in key order within each bucket. Call ``deduplicate_into_buckets`` first,
then ``reserve_ids``; together they shuffle and sort the rows only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.columns import ColumnOrName
from geomart.functions.keys import hash_key
from geomart.operators.dedupe import deduplicate_by_key
from geomart.operators.hot_keys import HotKeys

# Id bit layout, from high to low: series, bucket, offset within the bucket.
_BUCKET_BITS = 24
_OFFSET_BITS = 24
_SERIES_BITS = 63 - _BUCKET_BITS - _OFFSET_BITS

# Id spacing between adjacent buckets. Each run of 64 consecutive buckets stays in one partition, and so in one file.
BUCKET_STEP = 2**_OFFSET_BITS
_RUN_BITS = _BUCKET_BITS - 6


def deduplicate_into_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key, add its ``_bucket``, and repartition by the bucket's ``_run``.

    Hot keys are deduplicated beforehand to avoid skewing their buckets. ``df`` is read more than once.
    """
    hot_keys = HotKeys.of(df, keys)
    if hot_keys:
        regular_df, hot_df = hot_keys.split(df)
        df = regular_df.union(deduplicate_by_key(hot_df, keys, order_by))
    bucket_run, bucket = (
        F.shiftrightunsigned(hash_key(*keys), 64 - bits)
        for bits in (_RUN_BITS, _BUCKET_BITS)
    )
    bucketed = df.repartition(bucket_run).withColumns(
        {"_run": bucket_run, "_bucket": bucket}
    )
    return deduplicate_by_key(bucketed, ["_run", "_bucket", *keys], order_by)


def reserve_ids(
    survivors: DataFrame,
    keys: Sequence[str],
    into: str,
    count: Column | int = 1,
    series: int = 0,
) -> DataFrame:
    """Reserve ``count`` consecutive ids per row, unique across rows and ``series``, and store the first in ``into``."""
    if not 0 <= series < 2**_SERIES_BITS:
        raise ValueError(f"series must be between 0 and {2**_SERIES_BITS - 1}")
    count = F.lit(count)
    cumulative_count = F.col("_taken")
    running_window = (
        Window.partitionBy("_run", "_bucket")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.when(
        cumulative_count <= 2**_OFFSET_BITS, cumulative_count - count
    ).otherwise(F.raise_error("an id bucket is full"))
    return (
        survivors.withColumn("_taken", F.sum(count).over(running_window))
        .withColumn(
            into,
            F.shiftleft(F.col("_bucket") + (series << _BUCKET_BITS), _OFFSET_BITS)
            + offset,
        )
        .drop("_run", "_bucket", "_taken")
    )
