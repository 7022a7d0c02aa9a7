"""Row numbers and running totals that avoid shuffling a whole table or a whole key into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.columns import ColumnOrName, collection_literal
from geomart.scratch import checkpointed

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the bits above.
_ROW_BITS = 33


def sort_into_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally, adding each row's partition ID as ``_block`` and its index within it as ``_place``, both 0-based.

    Blocks are roughly equal in size as long as ``order_by`` ends in a column that differs between rows. Spark samples
    the range boundaries at random, so the result is checkpointed to ensure every consumer sees the same blocks.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_id = F.col("_serial")
    return (
        checkpointed(sorted_df.withColumn("_serial", F.monotonically_increasing_id()))
        .withColumns(
            {
                "_block": F.shiftright(row_id, _ROW_BITS).cast("int"),
                "_place": row_id % 2**_ROW_BITS,
            }
        )
        .drop("_serial")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], into: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``. Only one count per partition is collected to the driver."""
    blocks = sort_into_blocks(df, order_by)
    sizes = dict(blocks.groupBy("_block").count().collect())
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=start
    )
    block_offset = collection_literal(list(offsets), "array<bigint>")[F.col("_block")]
    return blocks.withColumn(into, block_offset + F.col("_place")).drop(
        "_block", "_place"
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value_col: str,
    into: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, up to and including each row's ``order_col`` value.

    ``block`` buckets the non-null ``order_col``, for example a timestamp by day. Rows are summed within their
    block, starting from the subtotal of earlier blocks, so a hot key is spread over as many tasks as it has
    blocks. ``df`` is read twice.
    """
    bucketed = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        bucketed.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias(value_col))
        .withColumn(value_col, F.sum(value_col).over(preceding_blocks))
        .filter(F.col(value_col) != 0)
    )
    return (
        bucketed.unionByName(block_offsets, allowMissingColumns=True)
        .withColumn(
            into,
            F.sum(value_col).over(
                Window.partitionBy(*keys, "_block").orderBy(
                    F.asc_nulls_first(order_col)
                )
            ),
        )
        .filter(F.isnotnull(order_col))
        .drop("_block")
    )
