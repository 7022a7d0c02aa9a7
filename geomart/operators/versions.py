"""Assign version numbers per key, where a version is a run of consecutive records with equal values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.operators.dedupe import deduplicate_by_key
from geomart.operators.hot_keys import HotKeys
from geomart.operators.numbering import sort_into_blocks


def _change_flag(values_col: str, previous_values: Column) -> Column:
    return F.when(F.col(values_col) != previous_values, 1).otherwise(0)


def _block_boundaries(blocks_df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Return the version offset and the first record of the next block for each key and block."""
    key_window = Window.partitionBy(key_col).orderBy("_block")
    changes = F.col("changes")
    return (
        blocks_df.groupBy(key_col, "_block")
        .agg(
            F.min(order_col).alias("first_record"),
            F.min_by("_values", order_col).alias("first_values"),
            F.max_by("_values", order_col).alias("last_values"),
            F.sum("_is_change").alias("changes"),
        )
        .withColumn(
            "opens_version",
            _change_flag("first_values", F.lag("last_values").over(key_window)),
        )
        .select(
            key_col,
            "_block",
            F.lead("first_record").over(key_window).alias("_next_after_block"),
            (F.sum(F.col("opens_version") + changes).over(key_window) - changes).alias(
                "_changes_before"
            ),
        )
    )


def _track_changes_within_blocks(
    blocks_df: DataFrame, key_col: str, order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    block_window = Window.partitionBy(key_col, "_block").orderBy(order_col)
    return (
        blocks_df.withColumn("_values", F.struct(*value_cols))
        .withColumn(
            "_is_change", _change_flag("_values", F.lag("_values").over(block_window))
        )
        .withColumn("next_record", F.lead(order_col).over(block_window))
        .withColumn("version_no", F.sum("_is_change").over(block_window) + 1)
    )


def _version_regular_keys(
    df: DataFrame, key_col: str, order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Version non-skewed keys, treating each key as one block so that all steps share a single shuffle."""
    deduped_df = deduplicate_by_key(
        df.repartition(key_col), [key_col, order_col], [order_col]
    )
    return _track_changes_within_blocks(
        deduped_df.withColumn("_block", F.lit(0)), key_col, order_col, value_cols
    )


def _version_hot_keys(
    df: DataFrame, key_col: str, order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Version skewed keys by sorting their records into equal-sized blocks and applying per-block offsets.

    The block summaries can be broadcast: their count is at most the number of hot keys plus shuffle partitions.
    """
    blocks_df = _track_changes_within_blocks(
        sort_into_blocks(
            deduplicate_by_key(df, [key_col, order_col], [order_col]),
            [key_col, order_col],
        ),
        key_col,
        order_col,
        value_cols,
    )
    return (
        blocks_df.join(
            F.broadcast(_block_boundaries(blocks_df, key_col, order_col)),
            [key_col, "_block"],
        )
        .withColumn("next_record", F.coalesce("next_record", "_next_after_block"))
        .withColumn("version_no", F.col("version_no") + F.col("_changes_before"))
    )


def with_version(
    df: DataFrame, key_col: str, order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate records and add ``version_no`` and ``next_record``, the key's next ``order_col`` value.

    Versions start at 1 and increment whenever ``value_cols`` change. ``key_col`` must not be null, and rows with
    the same key and ``order_col`` value must be exact duplicates. ``df`` is scanned several times.
    """
    output_cols = [*df.columns, F.col("version_no").cast("int"), "next_record"]
    hot_keys = HotKeys.of(df, [key_col])
    regular_df, hot_df = hot_keys.split(df)
    versions_df = _version_regular_keys(
        regular_df, key_col, order_col, value_cols
    ).select(*output_cols)
    return (
        versions_df.union(
            _version_hot_keys(hot_df, key_col, order_col, value_cols).select(
                *output_cols
            )
        )
        if hot_keys
        else versions_df
    )
