"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), with counting and estimation in Spark.

Each character is hashed to a 12-bit symbol. An n-gram's hash is its bit-packed symbols, with the last in the lowest
bits, so a shift gives its context and a mask gives its suffix in both Spark and NumPy. A model is stored as two sorted
arrays of these hashes.
"""

import functools
import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.columns import stack
from geomart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    lookup_sorted,
    concat_ranges,
    batch_texts,
)
from geomart.scratch import staged

NGRAM_ORDER = 5
MAX_NGRAMS = 1_000_000
MAX_BATCH_BYTES = 3 * 2**20

_SYMBOL_BITS = 12
_ALPHABET_SIZE = 2**_SYMBOL_BITS
_BOUNDARY_SYMBOL = 1


def _ngram_mask(length: int) -> int:
    return _ALPHABET_SIZE**length - 1


def _length_tag(length: int) -> int:
    """Return a sentinel bit above the symbols that distinguishes n-gram lengths and survives the context shift."""
    return _ALPHABET_SIZE**length


@functools.cache
def symbol_table() -> np.ndarray:
    """Map each code point to a case-insensitive symbol. Anything other than a letter or mark is a word boundary.

    Letters below U+0800 get distinct symbols; all other scripts are hashed into the upper half of the symbol range.
    """
    table = np.full(sys.maxunicode + 1, _BOUNDARY_SYMBOL, np.uint16)
    half = _ALPHABET_SIZE // 2
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lower if lower < half else half + (lower + lower // half * 797) % half
            )
    return table


def hash_ngrams(texts: pa.Array, table: np.ndarray) -> Ragged:
    """Hash the ``NGRAM_ORDER``-gram ending at each symbol of each text, padding both ends with boundary symbols."""
    code_points = np.frombuffer(
        " ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    symbols = Ragged(
        table[code_points], lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    )
    is_boundary = symbols.values == _BOUNDARY_SYMBOL
    symbols = symbols.without(is_boundary & np.roll(is_boundary, 1))
    hashes = np.zeros(len(symbols.values), np.int64)
    for lag in reversed(range(NGRAM_ORDER)):
        lagged_symbols = np.roll(symbols.values, lag)
        lagged_symbols[
            concat_ranges(symbols.bounds[:-1], np.minimum(symbols.lengths, lag))
        ] = _BOUNDARY_SYMBOL
        hashes <<= _SYMBOL_BITS
        hashes |= lagged_symbols
    return Ragged(hashes, symbols.bounds)


@dataclass(frozen=True)
class CharacterModel:
    """Sorted ``grams`` with their discounted probabilities, and sorted ``contexts`` with their backoff weights.

    Both value arrays have an extra trailing entry, used as the default for unknown hashes.
    """

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, discounted_probs: np.ndarray) -> "CharacterModel":
        sort_idx = np.argsort(ngrams)
        contexts, context_idx = np.unique(
            ngrams[sort_idx] >> _SYMBOL_BITS, return_inverse=True
        )
        backoff_weights = 1 - np.bincount(
            context_idx, weights=discounted_probs[sort_idx]
        )
        return cls(
            ngrams[sort_idx],
            np.append(discounted_probs[sort_idx], 0),
            contexts,
            np.append(backoff_weights, 1),
        )

    def probabilities(self, hashes: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context, interpolated over all orders."""
        probs = np.full(len(hashes), 1 / _ALPHABET_SIZE)
        for length in range(1, NGRAM_ORDER + 1):
            ngrams = hashes & _ngram_mask(length) | _length_tag(length)
            probs *= self.left_over[
                lookup_sorted(self.contexts, ngrams >> _SYMBOL_BITS)
            ]
            probs += self.discounted[lookup_sorted(self.grams, ngrams)]
        return probs


def count_ngrams(texts_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``gram`` in ``text`` by ``lang`` and holdout flag ``unseen``. None may be null."""
    table = symbol_table()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {
                    "lang": batch["lang"],
                    "unseen": batch["unseen"],
                    "row": np.arange(len(batch)),
                }
            )
            groups = indexed.group_by(["lang", "unseen"], use_threads=False).aggregate(
                [("row", "list")]
            )
            for group in groups.to_pylist():
                texts = batch["text"].take(group["row_list"])
                chunks = batch_texts(texts, MAX_BATCH_BYTES)
                chunk_counts = [
                    np.unique(
                        hash_ngrams(texts[chunk], table).values, return_counts=True
                    )
                    for chunk in chunks
                ]
                ngrams, counts = np.concatenate(chunk_counts, axis=1)
                ngrams, inverse = np.unique(ngrams, return_inverse=True)
                keys = {
                    name: pa.repeat(group[name], len(ngrams))
                    for name in ("lang", "unseen")
                }
                yield pa.record_batch(
                    keys
                    | {
                        "gram": ngrams,
                        "count": np.bincount(inverse, counts).astype(np.int64),
                    }
                )

    df = texts_df.select("lang", "unseen", "text")
    df = df.mapInArrow(
        count_batches, "lang string, unseen boolean, gram long, count long"
    )
    return df.groupBy("lang", "unseen", "gram").agg(F.sum("count").alias("count"))


def _kneser_ney_counts(counts_df: DataFrame) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding symbols) for lower orders."""
    ngram = F.col("gram")
    highest_order = counts_df.groupBy(
        "lang",
        F.lit(NGRAM_ORDER).alias("length"),
        (ngram + _length_tag(NGRAM_ORDER)).alias("gram"),
    )
    suffixes = [
        (
            n,
            ngram.bitwiseAND(_ngram_mask(n)) + _length_tag(n),
            ngram.bitwiseAND(_ngram_mask(n + 1)),
        )
        for n in range(1, NGRAM_ORDER)
    ]
    lower_orders = counts_df.select(
        "lang", stack(["length", "gram", "longer"], *suffixes)
    ).groupBy("lang", "length", "gram")
    return highest_order.agg(F.sum("count").alias("count")).union(
        lower_orders.agg(F.count_distinct("longer"))
    )


def _apply_discounts(counts_df: DataFrame) -> DataFrame:
    """Add ``share``, each n-gram's probability given its context after applying the discount for its order.

    A context has at most one row per symbol, which bounds the size of each window partition.
    """
    n1, n2 = (F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
    discount = (n1 / (n1 + 2 * n2)).alias("discount")
    order_stats_df = counts_df.groupBy("lang", "length").agg(
        discount, F.sum("count").alias("order_total")
    )
    context_total = F.sum("count").over(
        Window.partitionBy("lang", F.shiftright("gram", _SYMBOL_BITS))
    )
    return counts_df.join(order_stats_df, ["lang", "length"]).withColumn(
        "share", (F.col("count") - F.col("discount")) / context_total
    )


def _prune_ngrams(ngrams_df: DataFrame, most_grams: int) -> DataFrame:
    """Keep up to ``most_grams`` n-grams, ranked by relative frequency per language and order, whatever its size."""
    freq_bucket = F.floor(4 * F.log2(F.col("count") / F.col("order_total")))
    histogram = sorted(ngrams_df.groupBy(freq_bucket).count().collect(), reverse=True)
    over_limit = (
        bucket
        for (bucket, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total > most_grams
    )
    return ngrams_df.filter(freq_bucket > next(over_limit, -math.inf))


def estimate_models(
    counts_df: DataFrame, most_grams: int = MAX_NGRAMS
) -> dict[str, CharacterModel]:
    """Estimate one model per language from the output of ``count_ngrams``, sorted by language name.

    Estimation uses all counts. Because the models are shipped to every task, they are pruned to at most ``most_grams``
    n-grams in total, each taking up to 32 bytes. The probability mass of pruned n-grams goes to the next lower order.
    """
    ngrams_df = _prune_ngrams(
        staged(_apply_discounts(staged(_kneser_ney_counts(counts_df)))), most_grams
    )
    table = ngrams_df.select("lang", "gram", "share").toArrow()
    by_language = {
        lang: table.filter(pc.field("lang") == lang)
        for lang in sorted(table["lang"].unique().to_pylist())
    }
    return {
        lang: CharacterModel.of(t["gram"].to_numpy(), t["share"].to_numpy())
        for lang, t in by_language.items()
    }


def compute_cross_entropies(models: list[CharacterModel], hashes: Ragged) -> np.ndarray:
    """Return the bits per symbol of each text (rows) under each model (columns), or 0 for a text with no symbols."""
    encoded = pa.array(hashes.values).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    nonempty = np.flatnonzero(hashes.lengths)
    entropies = np.zeros((len(hashes), len(models)))
    for model_idx, model in enumerate(models):
        bits = -np.log2(model.probabilities(unique_hashes))
        entropies[nonempty, model_idx] = (
            np.add.reduceat(bits.take(indices), hashes.bounds[nonempty])
            / hashes.lengths[nonempty]
        )
    return entropies
