"""NumPy and Arrow helpers for processing batches of texts within a task."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    indices = np.searchsorted(keys, queries)
    if len(keys):
        indices[keys.take(indices, mode="clip") != queries] = len(keys)
    return indices


def hash_strings(strings: Collection[str]) -> np.ndarray:
    """Return the unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64, len(strings)
    )


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own batch."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Batch non-null texts by byte size, without splitting any text."""
    return batch_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length lists, where list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls(
            pc.list_flatten(lists).to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    @classmethod
    def unpack(cls, packed: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Decode the varint-encoded lists produced by ``pack``."""
        varint_bytes = np.frombuffer(
            b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8
        )
        offsets = np.append(0, np.flatnonzero(varint_bytes < 128) + 1)
        shifts = 7 * concat_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        values = np.add.reduceat((varint_bytes & 127) << shifts, offsets[:-1])
        return cls(
            values,
            np.searchsorted(
                offsets, lengths_to_offsets(pc.binary_length(packed).to_numpy())
            ),
        )

    def pack(self) -> pa.BinaryArray:
        """Encode each list of 32-bit integers as unsigned LEB128 varints, so small values use fewer bytes."""
        shifted = self.values.astype(np.uint32)[:, None] >> np.arange(
            0, 32, 7, dtype=np.uint32
        )
        byte_mask = shifted > 0
        byte_mask[:, 0] = True
        shifted = shifted[byte_mask]
        varint_bytes = (shifted & 127).astype(np.uint8) | (shifted > 127).view(
            np.uint8
        ) << 7
        offsets = np.append(0, np.flatnonzero(varint_bytes < 128) + 1)[
            self.bounds
        ].astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(varint_bytes)],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.bounds[number] : self.bounds[number + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at the given indices."""
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def part(self, span: slice) -> "Ragged":
        """Return a contiguous slice of the lists without copying their values."""
        offsets = self.bounds[span.start : span.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def without(self, drop_mask: np.ndarray) -> "Ragged":
        """Return the lists without the values where ``drop_mask`` is true."""
        return Ragged(
            self.values[~drop_mask],
            self.bounds - np.searchsorted(np.flatnonzero(drop_mask), self.bounds),
        )

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Flat-map each list, replacing every value ``v`` with the elements of ``lookup[v]``."""
        expanded = lookup.take(self.values)
        return Ragged(expanded.values, expanded.bounds[self.bounds])


def _dictionary_encode(lists: pa.ListArray) -> tuple[pa.Array, Ragged]:
    encoded = lists.flatten().dictionary_encode()
    token_ids = Ragged(
        encoded.indices.to_numpy(),
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
    )
    return encoded.dictionary, token_ids.without(
        token_ids.values == pc.index(encoded.dictionary, "").as_py()
    )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize on ASCII whitespace and return the vocabulary and each text's token IDs.

    A batch has far fewer distinct tokens than total tokens, so per-token work is best done on the vocabulary.
    """
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_into_terms(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Like ``split_on_whitespace``, but tokenize into lowercase alphanumeric terms."""
    vocabulary, token_ids = split_on_whitespace(texts)
    terms, terms_by_token = _dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+")
    )
    return terms, token_ids.expand(terms_by_token)
