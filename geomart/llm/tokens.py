"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from geomart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    batch_by_size,
    concat_ranges,
    split_on_whitespace,
    batch_texts,
)
from geomart.llm.columns import or_empty

_VOCABULARY_BATCH_BYTES = 32 * 2**20
_TEXT_BATCH_BYTES = 2**19
_WORDS_AT_ONCE = 2**17
_WORDS_PER_CALL = 512

_PROBE_TEXT = "It's  a\tTest,\r\n of 12 blanks . été\n\nend "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer treats whitespace only as a separator, so words can be encoded independently."""
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
    )
    return text_encoding.ids == [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Ragged]:
    for text_slice in batch_texts(texts, _TEXT_BATCH_BYTES):
        token_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
        ]
        yield Ragged(
            np.fromiter(chain.from_iterable(token_ids), np.uint32),
            lengths_to_offsets([len(ids) for ids in token_ids]),
        )


def _encode_vocabulary(tokenizer: Tokenizer, vocabulary: pa.Array) -> Ragged:
    """Return each word's token ids. Encoding words as one string is much faster; offsets map tokens back to words."""
    token_ids, lengths = [], []
    for start in range(0, len(vocabulary), _WORDS_PER_CALL):
        words = vocabulary.slice(start, _WORDS_PER_CALL)
        encoding = tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1) - 1
        word_indices = np.searchsorted(
            word_ends, [token_start for token_start, _ in encoding.offsets], "right"
        )
        token_ids.append(np.array(encoding.ids, np.uint32))
        lengths.append(np.bincount(word_indices, minlength=len(words)))
    return Ragged(
        np.concatenate(token_ids), lengths_to_offsets(np.concatenate(lengths))
    )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Ragged]:
    """Tokenize each distinct word once per batch, which is much cheaper than tokenizing the full texts."""
    for text_slice in batch_texts(texts, _VOCABULARY_BATCH_BYTES):
        vocabulary, words = split_on_whitespace(texts[text_slice])
        token_ids_by_word = _encode_vocabulary(tokenizer, vocabulary)
        for sub_batch in batch_by_size(words.lengths, _WORDS_AT_ONCE):
            yield words.part(sub_batch).expand(token_ids_by_word)


def _split_into_pieces(
    doc_ids: pa.Array, texts: Ragged, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_ids = np.insert(texts.values, texts.bounds[1:], end_id).astype("<u4")
    doc_lengths = texts.lengths + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        capacity, doc_lengths[doc_indices] - piece_indices * capacity
    )
    offsets = (lengths_to_offsets(piece_lengths) * token_ids.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)],
            ),
        }
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    Each text is tokenized in full and terminated with ``end_id``. Only documents longer than ``capacity`` tokens are
    split, into full pieces and a remainder. ``start`` is the piece's token offset in the document, and ``ids`` holds
    its token ids as little-endian uint32 values. The tokenizer file is read on the driver and shipped with the tasks.

    Null or empty text yields only ``end_id``. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(tokenizer_json)
        encode = (
            _encode_by_word if _ignores_whitespace(tokenizer) else _encode_full_texts
        )
        for batch in batches:
            row_offset = 0
            for encoded_texts in encode(tokenizer, batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(encoded_texts)),
                    encoded_texts,
                    capacity,
                    end_id,
                )
                row_offset += len(encoded_texts)

    texts_df = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), or_empty("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
