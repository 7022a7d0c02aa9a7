"""Streaming upserts into tables with one row per key.

Spark's state store holds the aggregates for every key and emits only the keys updated in a micro-batch. Tables are
partitioned by the period in which each key first landed. That time is also in the state, so unaffected partitions
can be pruned.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.clock import Period, period_label
from geomart.operators.bloom import KeyFilter
from geomart.operators.joins import join_null_safe
from geomart.sinks.releases import Draft, labels_of

LANDING_TIME_COLUMNS = ["first_landed_at", "last_landed_at"]


def aggregate_changed_keys(
    stream: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute the running ``aggregates`` and ``LANDING_TIME_COLUMNS`` for each key in a micro-batch.

    There is no watermark, so late records are never dropped. Hot keys are partially aggregated before the shuffle.
    """
    landing_aggs = dict(
        zip(LANDING_TIME_COLUMNS, (F.min("landed_at"), F.max("landed_at")))
    )
    return stream.groupBy(*keys).agg(
        *(column.alias(name) for name, column in (aggregates | landing_aggs).items())
    )


class Upsert:
    """Upsert a micro-batch from ``aggregate_changed_keys`` into the affected partitions of a table.

    ``updates`` is evaluated several times.
    """

    def __init__(
        self,
        draft: Draft,
        name: str,
        updates: DataFrame,
        keys: Sequence[str],
        period: Period,
    ):
        self._draft = draft
        self._name = name
        self._keys = KeyFilter.of(updates, keys)
        self._home, last_period = (
            period_label(column, period) for column in LANDING_TIME_COLUMNS
        )
        self._parts = labels_of(updates, self._home)
        if other_partitions := draft.labels(name) - self._parts:
            # An out-of-order file can move a key's first landing time back, leaving its row in a later partition.
            found_keys = self._keys.likely(draft.read(name, self._parts)).select(*keys)
            unmatched = join_null_safe(
                updates.filter(self._home != last_period), found_keys, keys, "left_anti"
            )
            for start, end in (
                unmatched.groupBy(self._home).agg(F.max(last_period)).collect()
            ):
                self._parts |= {
                    label for label in other_partitions if start < label <= end
                }
        self._stored = draft.read(name, self._parts, like=updates)

    def replaced(self) -> DataFrame:
        """Return the existing rows for the updated keys."""
        return self._keys.matching(self._stored)

    def write(
        self, rows: DataFrame, only_partitions: Collection[str] | None = None
    ) -> None:
        """Replace the existing rows for the updated keys with ``rows``, which must have one row per key.

        If the partitions with inserts, deletes or updates are known, pass ``only_partitions`` to rewrite just those.
        """
        partitions, existing = self._parts, self._stored
        if only_partitions is not None:
            partitions = only_partitions
            existing = self._draft.read(self._name, only_partitions, like=rows)
            rows = rows.filter(self._home.isin(sorted(only_partitions)))
        unchanged = self._keys.others(existing).select(*rows.columns)
        self._draft.replace_parts(self._name, partitions, rows, self._home, unchanged)
