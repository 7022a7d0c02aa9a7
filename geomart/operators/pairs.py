"""Pairwise co-occurrence counts for the members of small sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_cooccurrences(sets: DataFrame) -> DataFrame:
    """Count co-occurrences of each pair ``a < b``, given distinct sorted ``members`` arrays and their ``count``.

    Returns the joint count as ``together`` and the marginal counts as ``with_a`` and ``with_b``. Callers aggregate
    identical sets first, so the cost scales with the number of distinct sets rather than the number of rows.
    ``sets`` is read several times.
    """
    member_counts = (
        sets.select(F.explode("members").alias("member"), "count")
        .groupBy("member")
        .sum("count")
    )
    later_members = F.slice("members", F.col("position") + 2, F.size("members"))
    return (
        sets.select("*", F.posexplode("members").alias("position", "a"))
        .select("a", F.explode(later_members).alias("b"), "count")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("together"))
        .join(member_counts.toDF("a", "with_a"), "a")
        .join(member_counts.toDF("b", "with_b"), "b")
    )
