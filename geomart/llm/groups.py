"""Aggregation and join helpers for skewed data, where a single key may account for a third of the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import ColumnOrName
from geomart.llm.columns import pack_row, row_hash
from geomart.operators.hot_keys import HotKeys
from geomart.operators.joins import join_null_safe
from geomart.scratch import staged


def salt_count(df: DataFrame) -> int:
    """Return the maximum number of salts per group: enough to spread a group across all shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(rows: DataFrame, salt_by: ColumnOrName) -> DataFrame:
    """Add a deterministic ``salt`` derived only from ``salt_by``, so task retries assign the same salts."""
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(salt_count(rows))).cast("int")
    )


def aggregate_salted_groups(
    salted_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per group with the named aggregates and the group's distinct ``salts``."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return salted_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("salt").alias("salts")
    )


def explode_salts(aggregates_df: DataFrame) -> DataFrame:
    """Replicate each group's row once per salt. The number of copies never exceeds the group's row count."""
    return aggregates_df.withColumn("salt", F.explode("salts")).drop("salts")


def join_group_aggregates(
    salted_df: DataFrame,
    aggregates_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's aggregates. The salted join spreads a hot key over as many tasks as it has salts."""
    return join_null_safe(
        salted_df, explode_salts(aggregates_df), [*keys, "salt"], how
    ).drop("salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving a whole group to one partition."""
    salted_df = with_salt(rows, salt_by)
    return join_group_aggregates(
        salted_df, aggregate_salted_groups(salted_df, keys, **aggregates), keys
    )


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join ``rows``, which may have hot keys, to a ``lookup_df`` of any size with one row per key."""
    salted_df = with_salt(rows, salt_by)
    return join_group_aggregates(
        salted_df,
        aggregate_salted_groups(salted_df, [key]).join(lookup_df, key),
        [key],
        "left",
    )


def with_shard(rows: DataFrame, key: str, num_shards: Column) -> DataFrame:
    """Add a ``shard`` in ``[0, num_shards)`` by hashing ``key``, which should be unique per row.

    If there are hot keys anyway, their rows are distributed by row position. That is nondeterministic, so the result
    is materialized to give every reader and task retry the same shards. ``rows`` is read twice.
    """
    hot_keys = HotKeys.of(rows, [key])
    if not hot_keys:
        return rows.withColumn("shard", F.pmod(F.xxhash64(key), num_shards))
    position = F.when(F.col("_pieces") > 1, F.monotonically_increasing_id())
    sharded_df = hot_keys.with_pieces(rows).withColumn(
        "shard", F.pmod(F.xxhash64(key, position), num_shards)
    )
    return staged(sharded_df.drop("_pieces"))


def fetch_rows(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Join each decision to its packed ``row`` from ``docs_df`` on ``doc_id`` and ``row_hash``.

    Rows are deduplicated before the only shuffle of the texts, so duplicates cause no join fan-out.
    """
    packed_df = docs_df.select(
        F.concat_ws(":", "doc_id", row_hash(docs_df)).alias("key"), pack_row()
    ).dropDuplicates(["key"])
    return decisions_df.withColumn("key", F.concat_ws(":", "doc_id", "row_hash")).join(
        packed_df, "key"
    )


def bounded_sample(
    rows: DataFrame, sample_hash: Column, total_rows: int, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``sample_hash``, prefiltering so that few others are shuffled."""
    normalized_hash = F.shiftrightunsigned(sample_hash, 11) / 2**53
    return (
        rows.filter(normalized_hash * total_rows < 2 * max_rows)
        .orderBy(normalized_hash)
        .limit(max_rows)
    )
