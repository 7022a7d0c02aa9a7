"""Lempel-Ziv phrase fingerprints (after Raff and Nicholas, "An Alternative to NCD for Large Sequences", 2017).

A compressor parses a text into a dictionary of phrases, and texts that compress well together share many phrases.
A fingerprint is a bottom-k MinHash sketch of that dictionary, used to estimate Jaccard similarity between texts.
"""

import functools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from geomart.functions.columns import ColumnOrName
from geomart.llm.arrays import hash_strings, run_offsets
from geomart.llm.columns import or_empty, with_struct_fields

SIGNATURE_SIZE = 128

_HASH_DTYPE = ">u4"
_BATCH_SIZE = 256


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text. Each phrase is the shortest unseen prefix of the remaining input."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def fingerprint(text: str, size: int = SIGNATURE_SIZE) -> str:
    """Return the ``size`` smallest distinct 32-bit phrase hashes, sorted ascending and hex-encoded."""
    hashes = np.sort(hash_strings(extract_lz78_phrases(text)).astype(np.uint32))
    return hashes[run_offsets(hashes)[:-1][:size]].astype(_HASH_DTYPE).tobytes().hex()


def estimate_jaccard(left: str, right: str, size: int = SIGNATURE_SIZE) -> float:
    """Estimate the Jaccard similarity of two phrase sets from their fingerprints.

    The estimate is the fraction of the ``size`` smallest hashes in the union that appear in both fingerprints. It is
    exact if the union has at most ``size`` phrases.
    """
    if left == right:
        return 1.0
    merged_hashes = np.sort(
        np.frombuffer(bytes.fromhex(left + right), _HASH_DTYPE).astype(np.uint32)
    )
    offsets = run_offsets(merged_hashes)[: size + 1]
    num_distinct = len(offsets) - 1
    return (int(offsets[-1]) - num_distinct) / num_distinct


def with_fingerprints(
    df: DataFrame,
    text_cols: Mapping[str, ColumnOrName] | None = None,
    similarity_cols: Mapping[str, tuple[str, str]] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add full-text fingerprints and their pairwise similarities (0 to 1) without a shuffle.

    ``text_cols`` maps output fingerprint columns to input text columns, by default ``fingerprint`` to ``text``.
    ``similarity_cols`` maps output similarity columns to pairs of those fingerprint columns. Duplicate texts within
    a batch are parsed once, across both rows and columns.

    Identical texts have identical fingerprints, with at most ``size`` hashes regardless of text length. Null or empty
    text yields the empty fingerprint, which has similarity 1 with itself and 0 with any other. Rows are processed
    independently, so null ids and duplicate rows need no special handling. Output columns overwrite existing columns
    of the same name, and empty input returns no rows.
    """
    text_cols, similarity_cols = text_cols or {"fingerprint": "text"}, dict(
        similarity_cols or {}
    )
    names = list(text_cols)

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                cached_fingerprint = functools.cache(
                    functools.partial(fingerprint, size=size)
                )
                columns = batch.slice(start, _BATCH_SIZE).flatten()
                outputs = {
                    name: list(map(cached_fingerprint, col.to_pylist()))
                    for name, col in zip(names, columns)
                }
                for name, (left, right) in similarity_cols.items():
                    outputs[name] = [
                        estimate_jaccard(a, b, size)
                        for a, b in zip(outputs[left], outputs[right])
                    ]
                yield pa.record_batch(outputs).to_struct_array()

    types = dict.fromkeys(names, StringType()) | dict.fromkeys(
        similarity_cols, DoubleType()
    )
    schema = StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
    inputs = F.struct(*(or_empty(text).alias(name) for name, text in text_cols.items()))
    return with_struct_fields(df, F.arrow_udf(fingerprint_batches, schema)(inputs))


def fingerprint_similarity(
    left: ColumnOrName, right: ColumnOrName, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two fingerprint columns built with ``size``. Nulls are treated as empty."""

    def compare_batch(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        return pa.array(
            [
                estimate_jaccard(*pair, size)
                for pair in zip(lhs.to_pylist(), rhs.to_pylist())
            ],
            pa.float64(),
        )

    return F.arrow_udf(compare_batch, DoubleType())(or_empty(left), or_empty(right))
