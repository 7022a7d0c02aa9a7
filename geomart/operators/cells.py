"""Spatiotemporal grid whose cells serve as join keys for matching rows to nearby events.

Each row is assigned to one cell. Each event is replicated to every cell within range, which is a small number
regardless of event density.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.clock import duration_to_micros, time_bucket
from geomart.functions.columns import explode_range
from geomart.functions.earth import to_cartesian
from geomart.operators.reach import CUBE_COLUMNS, explode_to_nearby_cubes

_BITS_PER_AXIS = 12


def _cell_id(bucket: Column, *cube_indices: Column) -> Column:
    """Pack a time bucket and cube indices into one ID.

    Only distant cells can collide, which is harmless as long as callers also check time and distance.
    """
    packed_id = bucket
    for index in cube_indices:
        packed_id = F.shiftleft(packed_id, _BITS_PER_AXIS).bitwiseOR(
            index.bitwiseAND(2**_BITS_PER_AXIS - 1)
        )
    return packed_id


@dataclass(frozen=True)
class SpaceTimeGrid:
    """Grid of cubes ``side`` metres wide and time buckets of ``length``. Inputs need ``x``, ``y`` and ``micros``."""

    side: float
    length: timedelta

    def own(self, df: DataFrame) -> DataFrame:
        """Add ``_cell``, the ID of the cell that contains each row."""
        cube_indices = (
            F.floor(to_cartesian("x", "y")[axis] / self.side) for axis in CUBE_COLUMNS
        )
        return df.withColumn(
            "_cell", _cell_id(time_bucket("micros", self.length), *cube_indices)
        )

    def reached(
        self, events: DataFrame, metres: float, before: timedelta, after: timedelta
    ) -> DataFrame:
        """Replicate each event to every ``_cell`` whose rows could match it.

        An event matches a row if it is within ``metres`` of it and at most ``before`` earlier or ``after`` later.
        """
        micros = F.col("micros")
        first, last = (
            time_bucket(micros + duration_to_micros(offset), self.length)
            for offset in (-after, before)
        )
        return (
            explode_to_nearby_cubes(
                events.withColumn("_place", to_cartesian("x", "y")),
                "_place",
                metres,
                self.side,
            )
            .withColumn("_slot", explode_range(first, last))
            .select(
                *events.columns,
                _cell_id(*map(F.col, ["_slot", *CUBE_COLUMNS.values()])).alias("_cell")
            )
        )
