"""Prefilter a large table by the keys of a smaller one, using a Bloom filter to reduce shuffle volume."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import quoted
from geomart.operators.joins import join_null_safe

# Each 64-bit word takes about 40 bytes when broadcast.
MAX_FILTER_WORDS = 2**21

# Each key sets four bits in one 64-bit word. At six keys per word, the false positive rate is 1-2%.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 6
_BIT_INDEX_WIDTH = 6


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter over the ``keys`` columns of ``wanted``. Null is treated as a valid key.

    The filter is broadcast as a table with a bounded number of words. Exceeding its capacity only lets more false
    positives through to the exact join.
    """

    wanted: DataFrame
    keys: Sequence[str]
    words: DataFrame
    is_set: Column

    @classmethod
    def of(
        cls, keys_df: DataFrame, keys: Sequence[str], max_words: int = MAX_FILTER_WORDS
    ) -> "KeyFilter":
        """Build a filter from ``keys_df``, which is read several times and should come from storage or a checkpoint."""
        num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, max_words)
        key_hash = F.xxhash64(*(F.col(quoted(key)).cast("string") for key in keys))
        word_index = F.pmod(
            F.shiftright(key_hash, _BIT_INDEX_WIDTH * _BITS_PER_KEY), F.lit(num_words)
        )
        bit_indices = (
            F.shiftright(key_hash, _BIT_INDEX_WIDTH * n).bitwiseAND(63)
            for n in range(_BITS_PER_KEY)
        )
        one = F.lit(1).cast("long")
        bitmask = reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", one, bit_index.cast("int"))
                for bit_index in bit_indices
            ),
        )
        words_df = keys_df.groupBy(word_index.alias("_word_no")).agg(
            F.bit_or(bitmask).alias("_word")
        )
        is_set = (word_index == F.col("_word_no")) & (
            F.col("_word").bitwiseAND(bitmask) == bitmask
        )
        return cls(
            keys_df.select(*map(quoted, keys)), keys, F.broadcast(words_df), is_set
        )

    def likely(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives, without a shuffle."""
        return df.join(self.words, self.is_set, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``likely`` excludes, without a shuffle. None of them has a matching key."""
        return df.join(self.words, self.is_set, "left_anti")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows with a matching key (semi join)."""
        return join_null_safe(self.likely(df), self.wanted, self.keys, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows without a matching key (anti join). Nearly all of them avoid the shuffle."""
        false_positives_df = join_null_safe(
            self.likely(df), self.wanted, self.keys, "left_anti"
        )
        return self.ruled_out(df).unionByName(false_positives_df)
