"""Best-fit bin packing of pieces into training sequences, with large pieces paired first."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from geomart.llm.columns import pack_row, row_hash, unpack_row
from geomart.llm.groups import with_shard
from geomart.scratch import staged

# Each shard leaves about one sequence underfilled, which at this size is one in several thousand.
PIECES_PER_SHARD = 16_384

_SEQUENCE_BITS = 32


def _pair_large_items(
    remaining: list[int], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Pack items into bins of one or two. ``remaining`` must be sorted by ascending length and is emptied in place.

    The longest item is paired with the longest one that fits in the same bin. Anything that fits with the longest
    item also fits with every other item, so this greedy choice gives a maximum matching.
    """
    bins = []
    while remaining:
        longest = remaining.pop()
        num_fitting = bisect_right(
            remaining, capacity - lengths[longest], key=lengths.__getitem__
        )
        bins.append(
            [longest, remaining.pop(num_fitting - 1)] if num_fitting else [longest]
        )
    return bins


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return the item indices in each bin.

    A bin holds at most two items longer than a third of the capacity, so those are paired by matching. The rest use
    best-fit decreasing: longest first, each into the bin with the least free space that fits it, or into a new bin.
    """
    sorted_items = sorted(range(len(lengths)), key=lengths.__getitem__)
    num_small = bisect_right(sorted_items, capacity // 3, key=lengths.__getitem__)
    bins = _pair_large_items(sorted_items[num_small:], lengths, capacity)
    gaps = sorted(
        (capacity - sum(lengths[item] for item in items), bin_index)
        for bin_index, items in enumerate(bins)
    )
    for item in reversed(sorted_items[:num_small]):
        gap_index = bisect_left(gaps, (lengths[item], 0))
        if gap_index == len(gaps):
            gaps.append((capacity, len(bins)))
            bins.append([])
        gap, bin_index = gaps.pop(gap_index)
        bins[bin_index].append(item)
        insort(gaps, (gap - lengths[item], bin_index))
    return bins


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``. Each shard reflects the length distribution
    of the whole corpus and is packed independently, so the work per task does not grow with the corpus.

    Duplicate rows are separate pieces, and a row hash breaks ties between pieces of equal length. A piece whose length
    is null, negative or above ``capacity`` gets nulls. Other columns are passed through, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    staged_df = staged(
        pieces.select(pack_row(), "length", row_hash(pieces).alias("tie"))
    )
    num_shards = max(1, math.ceil(staged_df.count() / pieces_per_shard))

    def pack_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        order = np.argsort(rows["tie"].to_numpy(), kind="stable")
        lengths = rows["length"].to_numpy()[order].tolist()
        sequence_ids, offsets = np.empty((2, len(rows)), np.int64)
        for sequence_id, items in enumerate(
            pack_bins(lengths, capacity), start=key[0].as_py() << _SEQUENCE_BITS
        ):
            offset = 0
            for item in items:
                sequence_ids[order[item]], offsets[order[item]] = sequence_id, offset
                offset += lengths[item]
        return pa.table(
            {"row": rows["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    fits = F.col("length").between(0, capacity)
    schema = (
        StructType([staged_df.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    packed_df = (
        with_shard(staged_df.filter(fits), "tie", F.lit(num_shards))
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    packed_df = packed_df.unionByName(
        staged_df.filter(~fits | fits.isNull()).select("row"), allowMissingColumns=True
    )
    return unpack_row(
        packed_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and its ``doc_ids`` and ``offsets``.

    Group size is bounded because a sequence has no more pieces than tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = (
        packed_df.filter(F.isnotnull("sequence_id")).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
