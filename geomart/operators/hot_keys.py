"""Detection of hot (skewed) keys with too many rows for one task, so that operators can handle them separately."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import quoted
from geomart.session import create_small_df

# Each shuffle partition holds this many splits. A key is hot if its rows exceed one split.
_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 100_000

# With this many counters per split, the sketch's count error for a key is less than half a split.
_COUNTERS_PER_SPLIT = 8
_MIN_OCCURRENCES = 32


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a DataFrame's hot keys, with the number of splits each one needs.

    There are fewer hot keys than splits, so they can always be broadcast. Which keys are classified as hot affects
    only how the work is distributed, never the result.
    """

    key_hash: Column
    pieces: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys in one pass, using a sample about the size of one shuffle partition."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_splits = min(num_partitions * _SPLITS_PER_PARTITION, _MAX_SPLITS)
        key_hash = F.xxhash64(
            *(F.col(quoted(key)).cast(df.schema[key].dataType) for key in keys)
        )
        top_k = F.call_function(
            "approx_top_k",
            key_hash,
            F.lit(num_splits),
            F.lit(num_splits * _COUNTERS_PER_SPLIT),
        )
        sample_size, top_keys = (
            df.sample(1 / num_partitions, seed=0).agg(F.count("*"), top_k).first()
        )
        split_size = max(sample_size / num_splits, _MIN_OCCURRENCES)
        return cls(
            key_hash,
            {
                value: math.ceil(count / split_size)
                for value, count in top_keys
                if count > split_size
            },
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows with regular keys and the rows with hot keys."""
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of splits for each row's key (1 for a regular key)."""
        return self._join(df, "left").drop("_hot_hash").fillna(1, ["_pieces"])

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        hot_keys_df = create_small_df(
            df.sparkSession, self.pieces.items(), "_hot_hash long, _pieces int"
        )
        return df.join(
            F.broadcast(hot_keys_df), self.key_hash == F.col("_hot_hash"), how
        )
