"""Filter and verify the candidate pairs in one tile of a similarity join.

The filters are from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from geomart.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

_SUFFIX_PARTS = 8


def _unpack(column: pa.ChunkedArray, dtype: type) -> Ragged:
    arrays = [np.frombuffer(packed, dtype) for packed in column.to_pylist()]
    return Ragged(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )


class Tile:
    """The sets compared in one task, with shingles ranked by ascending frequency and an inverted index of prefixes.

    Each row holds the set size ``n_shingles``, the packed ``shingles`` it shares with any other document, their
    ``frequencies``, the ``prefix_length``, and the positions (``places``) of the prefix shingles assigned to this tile.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self.threshold = threshold
        self.sizes = rows["n_shingles"].to_numpy()
        shingles = _unpack(rows["shingles"], np.int64)
        frequencies = _unpack(rows["frequencies"], np.uint32)
        _, first_index, inverse = np.unique(
            shingles.values, return_index=True, return_inverse=True
        )
        rank = np.argsort(np.argsort(frequencies.values[first_index], kind="stable"))
        self.sets = Ragged(rank[inverse], shingles.bounds)
        self.lengths = shingles.lengths
        self.span = len(rank)
        self.owner = np.repeat(np.arange(len(rows)), self.lengths)
        self.by_owner_and_shingle = self.owner * self.span + self.sets.values
        self.bitmaps = np.zeros((len(rows), self.span // 64 + 1), np.uint64)
        word, bit = np.divmod(self.sets.values, 64)
        np.bitwise_or.at(self.bitmaps, (self.owner, word), 1 << bit.astype(np.uint64))

        self.prefix_lengths = rows["prefix_length"].to_numpy()
        postings = concat_ranges(self.sets.bounds[:-1], self.prefix_lengths)
        prefix_shingles = self.sets.values[postings]
        self.index = Ragged(
            postings[np.argsort(prefix_shingles)],
            lengths_to_offsets(np.bincount(prefix_shingles, minlength=self.span)),
        )

        positions = Ragged.from_arrow(rows["places"])
        self.in_charge = np.zeros(self.span, bool)
        self.in_charge[
            self.sets.values[
                np.repeat(self.sets.bounds[:-1], positions.lengths) + positions.values
            ]
        ] = True

    def _candidates(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return sets whose rarest shingle shared with ``probe`` is assigned to this tile, and its position in both."""
        hits = self.index.take(self.sets[probe][: self.prefix_lengths[probe]])
        first_hit = np.full(len(self.sets), len(hits.values))
        np.minimum.at(first_hit, self.owner[hits.values], np.arange(len(hits.values)))
        candidate_ids = np.flatnonzero(eligible & (first_hit < len(hits.values)))
        probe_pos = np.searchsorted(hits.bounds, first_hit[candidate_ids], "right") - 1
        candidate_pos = (
            hits.values[first_hit[candidate_ids]] - self.sets.bounds[candidate_ids]
        )
        return np.array([candidate_ids, probe_pos, candidate_pos])[
            :, self.in_charge[self.sets[probe][probe_pos]]
        ]

    def _needed(self, probe: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required to meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(
            -numerator
            * (self.sizes[probe] + self.sizes[candidate_ids])
            // (numerator + denominator)
        )

    def _length_bound(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Bound the overlap by the size of the smaller set."""
        return np.minimum(self.sizes[probe], self.sizes[candidates[0]])

    def _positional_bound(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Bound the overlap by the length of the shorter suffix starting at the first shared shingle."""
        candidate_ids, probe_pos, candidate_pos = candidates
        return np.minimum(
            self.lengths[probe] - probe_pos, self.lengths[candidate_ids] - candidate_pos
        )

    def _suffix_bound(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the same pivots and summing each part's shorter length."""
        candidate_ids, probe_pos, candidate_pos = candidates[:, :, None]
        probe_splits = (
            np.arange(_SUFFIX_PARTS + 1) * self.lengths[probe] // _SUFFIX_PARTS
        )
        pivots = candidate_ids * self.span + np.append(
            self.sets[probe][probe_splits[:-1]], self.span
        )
        candidate_splits = (
            np.searchsorted(self.by_owner_and_shingle, pivots)
            - self.sets.bounds[candidate_ids]
        )
        part_bounds = np.minimum(
            np.diff(np.maximum(probe_splits, probe_pos)),
            np.diff(np.maximum(candidate_splits, candidate_pos)),
        )
        return part_bounds.sum(axis=1)

    def _overlap(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.bitmaps[candidates[0]] & self.bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )

    def links(self, sides: np.ndarray) -> Iterator[np.ndarray]:
        """For each set, yield the later sets from a different join side that meet the threshold in this tile."""
        set_ids = np.arange(len(self.sets))
        for probe in set_ids:
            candidates = self._candidates(
                probe, (set_ids > probe) & (sides != sides[probe])
            )
            for overlap_bound in (
                self._length_bound,
                self._positional_bound,
                self._suffix_bound,
                self._overlap,
            ):
                if candidates.size:
                    candidates = candidates[
                        :,
                        overlap_bound(probe, candidates)
                        >= self._needed(probe, candidates[0]),
                    ]
            yield candidates[0]
