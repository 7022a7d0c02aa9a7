"""Sessionization: group each key's time spans into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.clock import duration_to_micros, time_bucket, to_micros
from geomart.operators.hot_keys import HotKeys
from geomart.operators.joins import skew_join


def _sessionize_with_window(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: timedelta
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = to_micros(start) - to_micros(
        max_previous_end
    ) <= duration_to_micros(gap)
    return (
        spans.withColumn(
            "_opening", F.when(continues_session, None).otherwise(F.col(start))
        )
        .withColumn("session_start", F.max("_opening").over(key_window))
        .withColumn(
            "session_end", F.max(end).over(Window.partitionBy(*keys, "session_start"))
        )
        .drop("_opening")
    )


def _sessionize_by_slot(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: timedelta
) -> DataFrame:
    slotted_spans = spans.withColumn("_slot", time_bucket(to_micros(start), gap))
    slot_bounds = slotted_spans.groupBy(*keys, "_slot").agg(
        F.min(start).alias("_first"), F.max(end).alias("_last")
    )
    sessions = _sessionize_with_window(slot_bounds, keys, "_first", "_last", gap).drop(
        "_first", "_last"
    )
    return skew_join(slotted_spans, sessions, [*keys, "_slot"]).drop("_slot")


def with_session(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` and ``session_end`` to each span. Inactivity longer than ``gap`` ends a session.

    Spans of non-hot keys are shuffled once and sorted. Spans that start in the same ``gap``-long slot always share a
    session, so hot keys are pre-aggregated by slot and only the slots are sorted. The slot count is bounded by the
    time range, regardless of how many rows the key has. ``spans`` is read several times.
    """
    hot_keys = HotKeys.of(spans, keys)
    if not hot_keys:
        return _sessionize_with_window(spans, keys, start, end, gap)
    regular_df, hot_df = hot_keys.split(spans)
    return _sessionize_with_window(regular_df, keys, start, end, gap).unionByName(
        _sessionize_by_slot(hot_df, keys, start, end, gap)
    )
