"""Build each document's word shingle set, ordered by ascending corpus-wide frequency.

Documents are partitioned into shards. Each shard pre-aggregates its shingle counts and shuffles them as one packed row
per bucket. Each bucket sums the counts and returns totals only for shingles that occur more than once. A shingle that
appears in every document therefore costs only one entry per shard.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geomart.functions.columns import zero_if_null
from geomart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    lookup_sorted,
    hash_strings,
    concat_ranges,
    run_offsets,
    split_on_whitespace,
)
from geomart.llm.columns import or_empty, row_hash
from geomart.llm.groups import with_shard

SHARD_BYTES = 6 * 2**20

_ORDERED_SET_SCHEMA = """
    serial long, doc_id long, row_hash long, n_shingles long,
    digest binary, links_own_kind boolean, prefix array<long>, shingles binary, frequencies binary
"""
_SHINGLE_COUNTS_SCHEMA = "shard long, bucket long, steps binary, counts binary"

_ROW_OVERHEAD_BYTES = 256
_KEY_BITS = 32
_MAX_COUNT = 2**32 - 1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    vocabulary, words = split_on_whitespace(pc.ascii_lower(texts))
    word_hashes = hash_strings(vocabulary.to_pylist())[words.values]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER
        hashes += word_hashes.take(starts + offset, mode="clip") * (
            starts + offset < ends
        )
    shingles = Ragged(hashes.view(np.int64), lengths_to_offsets(counts))
    for i in range(len(shingles)):
        shingles[i].sort()
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[1:] = (hashes[1:] == hashes[:-1]) & (ends[1:] == ends[:-1])
    return shingles.without(is_duplicate)


def _compute_counter_ids(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each shingle to a counter id, with the bucket in the high bits and a key within it in the low bits.

    The bucket count scales with the corpus, so about one shingle in 4,000 collides at any size. A collision
    overestimates the frequency, which only affects performance: shingles are still compared by their full hash.
    """
    return shingles % (num_buckets << _KEY_BITS)


def _encode_counts(
    shards: np.ndarray, counter_ids: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Delta-encode one row per run in ``offsets``. Each run must have one shard, one bucket and ascending ids."""
    starts = offsets[:-1]
    deltas = np.diff(counter_ids, prepend=0)
    deltas[starts] = counter_ids[starts] % 2**_KEY_BITS
    return pa.table(
        {
            "shard": shards[starts],
            "bucket": counter_ids[starts] >> _KEY_BITS,
            "steps": Ragged(deltas, offsets).pack(),
            "counts": Ragged(np.minimum(counts, _MAX_COUNT), offsets).pack(),
        }
    )


def _decode_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the output of ``_encode_counts`` into flat arrays of shards, counter ids and counts."""
    deltas = Ragged.unpack(rows["steps"])
    prefix_sums = lengths_to_offsets(deltas.values)
    base_ids = (rows["bucket"].to_numpy() << _KEY_BITS) - prefix_sums[
        deltas.bounds[:-1]
    ]
    counter_ids = prefix_sums[1:] + np.repeat(base_ids, deltas.lengths)
    return (
        np.repeat(rows["shard"].to_numpy(), deltas.lengths),
        counter_ids,
        Ragged.unpack(rows["counts"]).values,
    )


def _sum_bucket_counts(rows: pa.Table) -> pa.Table:
    shards, counter_ids, counts = _decode_counts(rows)
    group_indices = np.unique(counter_ids, return_inverse=True)[1]
    totals = np.bincount(group_indices, weights=counts)[group_indices]
    is_shared = totals > 1
    return _encode_counts(
        shards[is_shared],
        counter_ids[is_shared],
        totals[is_shared],
        run_offsets(shards[is_shared]),
    )


def _build_ordered_set(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> dict:
    """Return the similarity join fields for one set, or an empty dict if no other document shares a prefix shingle."""
    shared_indices = np.flatnonzero(frequencies > 1)
    prefix_length = len(shared_indices) - math.ceil(threshold * len(shingles)) + 1
    if prefix_length < 1 or not len(shared_indices):
        return {}
    order = shared_indices[np.argsort(frequencies[shared_indices], kind="stable")]
    return {
        "digest": xxhash.xxh3_128_digest(
            np.append(shingles[shared_indices], len(shingles)).tobytes()
        ),
        "links_own_kind": len(shared_indices)
        >= threshold * (2 * len(shingles) - len(shared_indices)),
        "prefix": shingles[order[:prefix_length]],
        "shingles": shingles[order].tobytes(),
        "frequencies": frequencies[order].astype(np.uint32).tobytes(),
    }


def build_frequency_ordered_sets(
    docs: DataFrame, width: int, threshold: Fraction, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each document's unique ``serial``, ``doc_id``, ``row_hash``, ``n_shingles`` and ordered shingle set.

    For prefix filtering, a set's prefix is its ``n - ceil(threshold * n) + 1`` rarest shingles: two sets with a Jaccard
    similarity of at least ``threshold`` must have overlapping prefixes. Shingles that occur only once cannot overlap,
    so they are omitted from ``prefix`` and from the packed arrays ``shingles`` and ``frequencies``. Equal-sized sets
    that differ only in such shingles have the same ``digest`` and the same similarity to every other set;
    ``links_own_kind`` indicates whether two of them meet the threshold with each other. If the remaining prefix is
    empty, the document cannot have a match and all these set columns are null.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        row_hash(docs).alias("row_hash"),
        or_empty("text").alias("text"),
    )
    total_bytes = input_df.agg(
        zero_if_null(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES))
    ).first()[0]
    num_shards = num_buckets = max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    schema = to_arrow_schema(StructType.fromDDL(_ORDERED_SET_SCHEMA))

    def count_shingles(key: tuple[pa.Scalar, ...], shard_docs: pa.Table) -> pa.Table:
        counter_ids = np.sort(
            _compute_counter_ids(
                build_shingle_sets(shard_docs["text"].combine_chunks(), width).values,
                num_buckets,
            )
        )
        offsets = run_offsets(counter_ids)
        counter_ids = counter_ids[offsets[:-1]]
        shard_ids = np.full(len(counter_ids), key[0].as_py())
        return _encode_counts(
            shard_ids,
            counter_ids,
            np.diff(offsets),
            run_offsets(counter_ids >> _KEY_BITS),
        )

    def order_shingles(
        key: tuple[pa.Scalar, ...], shard_docs: pa.Table, global_counts: pa.Table
    ) -> pa.Table:
        sets = build_shingle_sets(shard_docs["text"].combine_chunks(), width)
        _, counter_ids, totals = _decode_counts(global_counts.sort_by("bucket"))
        frequencies = Ragged(
            np.append(totals, 1)[
                lookup_sorted(
                    counter_ids, _compute_counter_ids(sets.values, num_buckets)
                )
            ],
            sets.bounds,
        )
        output_rows = shard_docs.select(["doc_id", "row_hash"]).to_pylist()
        for i, row in enumerate(output_rows):
            row |= {
                "serial": key[0].as_py() << _KEY_BITS | i,
                "n_shingles": len(sets[i]),
            }
            row |= _build_ordered_set(sets[i], frequencies[i], threshold)
        return pa.Table.from_pylist(output_rows, schema)

    by_shard = with_shard(input_df, "row_hash", F.lit(num_shards)).groupBy("shard")
    partial_counts_df = by_shard.applyInArrow(count_shingles, _SHINGLE_COUNTS_SCHEMA)
    global_counts_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, _SHINGLE_COUNTS_SCHEMA
    )
    return by_shard.cogroup(global_counts_df.groupBy("shard")).applyInArrow(
        order_shingles, _ORDERED_SET_SCHEMA
    )
