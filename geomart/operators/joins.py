"""Equi-joins that handle nullable and heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.columns import explode_range, quoted
from geomart.operators.hot_keys import HotKeys
from geomart.scratch import checkpointed

BROADCAST_LIMIT_BYTES = 128 * 2**20

# Upper bound on the size of a broadcast row beyond the length of its JSON representation.
_ROW_OVERHEAD_BYTES = 128


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_conditions: Sequence[Column] = (),
) -> DataFrame:
    """Join on null-safe equality of ``keys`` plus ``extra_conditions``. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_other_{i}" for i, key in enumerate(keys)}
    key_conditions = [
        F.col(quoted(key)).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, *extra_conditions], how
    ).drop(*aliases.values())


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``join_null_safe``, salting any hot keys in ``rows``. ``table`` can be of any size.

    The salt is a hash of all columns, so it is deterministic across task retries. Only the rows of ``table``
    with a hot key are replicated, once per salt value. ``rows`` is read twice, so it should come from storage or
    a checkpoint.
    """
    hot_keys = HotKeys.of(rows, keys)
    if not hot_keys:
        return join_null_safe(rows, table, keys, how)
    num_splits = F.col("_pieces")
    salted = hot_keys.with_pieces(rows).withColumn(
        "_salt", F.pmod(F.hash(*map(quoted, rows.columns)), num_splits)
    )
    replicated = hot_keys.with_pieces(table).withColumn(
        "_salt", explode_range(0, num_splits - 1)
    )
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop(
        "_salt", "_pieces"
    )


def lookup_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table, broadcasting it if its measured size allows and using ``skew_join`` otherwise."""
    size_bytes = (
        table.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return join_null_safe(rows, F.broadcast(table), keys, "left")
    return skew_join(rows, table, keys)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named aggregates of each row's group, like a window but without shuffling a hot key into one task.

    Hot keys use map-side partial aggregation, and the result (one row per key) is broadcast back. ``rows`` is read
    several times.
    """

    def with_window_aggregates(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    hot_keys = HotKeys.of(rows, keys)
    if not hot_keys:
        return with_window_aggregates(rows)
    regular_df, hot_df = hot_keys.split(rows)
    hot_aggregates = hot_df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return with_window_aggregates(regular_df).unionByName(
        join_null_safe(hot_df, F.broadcast(hot_aggregates), keys)
    )


def with_totals(
    counts: DataFrame, value_col: str, **groupings: Sequence[str]
) -> DataFrame:
    """Add subtotals of ``value_col`` to pre-aggregated rows, one column for each of the coarser ``groupings``."""
    counts = result = checkpointed(counts)
    for name, keys in groupings.items():
        result = join_null_safe(
            result, counts.groupBy(*keys).agg(F.sum(value_col).alias(name)), keys
        )
    return result
