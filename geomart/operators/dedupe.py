"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.columns import ColumnOrName, quoted


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``. Null is treated as a key value.

    For a ``count`` of up to 1,000, Spark plans this as a partial ``WindowGroupLimit``: each map task keeps its
    own top rows per key before the shuffle. Even a heavily skewed key therefore shuffles only
    ``count`` rows per task, and unlike with ``max_by(struct(*))``, unused columns are still pruned.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= count)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. The result is deterministic if rows that tie on ``order_by`` are identical."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_first_order() -> list[Column]:
    """Return the sort order that puts the latest record (highest ``record_id``) first."""
    return [F.desc("record_id")]


def descending_order(columns: Sequence[str]) -> list[Column]:
    """Return a descending, nulls-last sort order on ``columns``, for rows without a record ID."""
    return [F.desc_nulls_last(quoted(name)) for name in columns]


def keep_latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key."""
    return deduplicate_by_key(df, keys, latest_first_order())


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """Deduplicate the rows of a single feed by ``record_id``."""
    return keep_latest(df, ["record_id"])
