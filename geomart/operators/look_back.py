"""Backward as-of search within a sorted partition, matching each row to the latest event within range."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_ENTRIES_AT_ONCE = 50_000


def make_latest_event_mapper(
    keys: Sequence[str], max_distance: float, micros: int
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function matching each ``_row`` to the latest event within ``max_distance`` and ``micros``.

    Input must be sorted by ``keys`` and the ``micros`` column, and have a Cartesian position in ``_place``. Entries
    with a null ``_row`` are events, whose ``previous`` value is returned for the rows they match. The functions are
    nested so that they are pickled by value for the executors.
    """
    min_chunk_size = _ENTRIES_AT_ONCE

    def match_chunk(entries: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return the rows with their matches, and the events to carry over because later rows may still match them."""
        is_group_start = np.zeros(len(entries), bool)
        for key in keys:
            is_group_start[1:] |= (
                pc.not_equal(entries[key][1:], entries[key][:-1])
                .fill_null(True)
                .to_numpy()
            )
        group_id = np.cumsum(is_group_start)
        time = entries["micros"].fill_null(0).to_numpy()
        is_row = entries["_row"].is_valid()
        coords = np.column_stack(
            [axis.to_numpy() for axis in entries["_place"].flatten()]
        )
        rows = np.flatnonzero(is_row.to_numpy())
        events = np.flatnonzero(~is_row.to_numpy())

        # Skip a run of consecutive events at the same position in a single step.
        is_run_start = np.any(coords[events] != coords[np.roll(events, 1)], axis=1)
        prev_run_end = (
            np.maximum.accumulate(np.where(is_run_start, np.arange(len(events)), 0)) - 1
        )

        matches = np.full(len(rows), -1)
        pending = np.arange(len(rows))
        cursor = np.searchsorted(events, rows) - 1
        while len(pending := pending[cursor >= 0]):
            cursor = cursor[cursor >= 0]
            row, event = rows[pending], events[cursor]
            in_window = (group_id[event] == group_id[row]) & (
                time[row] - time[event] <= micros
            )
            is_match = in_window & (
                np.square(coords[row] - coords[event]).sum(axis=1) <= max_distance**2
            )
            matches[pending[is_match]] = event[is_match]
            cursor = np.where(in_window & ~is_match, prev_run_end[cursor], -1)

        previous = entries["previous"].take(pa.array(matches, mask=matches < 0))
        carryover = events[
            (group_id[events] == group_id[-1]) & (time[-1] - time[events] <= micros)
        ]
        return pa.table(
            {"_row": entries["_row"].take(rows), "previous": previous}
        ), entries.take(carryover)

    def match_partition(batches: Batches) -> Batches:
        buffer, num_carried, num_new = [], 0, 0
        for batch in batches:
            buffer.append(batch)
            num_new += len(batch)
            if num_new >= max(min_chunk_size, num_carried):
                result, carryover = match_chunk(pa.Table.from_batches(buffer))
                buffer = carryover.to_batches()
                num_carried = len(carryover)
                num_new = 0
                yield from result.to_batches()
        if num_new:
            yield from match_chunk(pa.Table.from_batches(buffer))[0].to_batches()

    return match_partition
