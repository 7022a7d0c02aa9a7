"""Exact quantiles of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import stack
from geomart.operators.numbering import with_row_number


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **shares: float
) -> DataFrame:
    """One row per key with a column per named share: that quantile of ``value``, interpolated linearly.

    ``percentile`` holds all values of a group in one task's memory. Here the rows are sorted across the
    cluster, and the two on either side of each quantile are fetched by their position. Equal values are split
    by a hash of their rows. ``value`` must not be null.
    """
    rows = df.select(*keys, value, F.hash(*df.columns).alias("_tie"))
    numbered = with_row_number(rows, [*keys, value, "_tie"], "_position")
    first, rank = F.col("_first"), F.col("_rank")
    ranks = [
        (name, (F.col("_count") - 1) * float(share)) for name, share in shares.items()
    ]
    wanted = (
        numbered.groupBy(*keys)
        .agg(F.min("_position").alias("_first"), F.count("*").alias("_count"))
        .select(*keys, "_first", stack(["_name", "_rank"], *ranks))
        .withColumn(
            "_position", F.explode(F.array(first + F.floor(rank), first + F.ceil(rank)))
        )
    )

    def quantile(name: str) -> Column:
        is_own = F.col("_name") == name
        lower = F.min(F.when(is_own, F.col(value)))
        upper = F.max(F.when(is_own, F.col(value)))
        return (lower + (upper - lower) * F.max(F.when(is_own, rank % 1))).alias(name)

    return (
        numbered.select("_position", value)
        .join(wanted, "_position")
        .groupBy(*keys)
        .agg(*map(quantile, shares))
    )
