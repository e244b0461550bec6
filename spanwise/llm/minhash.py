"""MinHash signatures and Jaccard similarity over character shingles.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once, the
hash selects one of the signature's bins, and each bin keeps its minimum value. Empty bins are
densified by copying the first non-empty bin in a per-bin probe sequence (Shrivastava, 2017). Two
texts then match in any given bin with probability equal to their Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from spanwise.llm.arrays import to_code_points, concat_ranges, mix_hash64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint32).max
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHasher:
    """Computes signatures of ``bands * rows`` bins over shingles of length ``shingle_chars``."""

    shingle_chars: int = 7
    bands: int = 20
    rows: int = 5

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share an LSH bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes. Texts need at least one shingle."""
        code_points, offsets = to_code_points(texts)
        hashes = self._hashes(code_points)
        overlap = self.shingle_chars - 1
        for start, end in pairwise(offsets.tolist()):
            hashes[start : end - overlap].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1]] = True
        is_first[concat_ranges(offsets[1:] - overlap, np.full(len(texts), overlap))] = (
            False
        )
        indices = np.flatnonzero(is_first)
        distinct = hashes[indices]
        bounds = np.searchsorted(indices, offsets).tolist()
        return [distinct[start:end] for start, end in pairwise(bounds)]

    def buckets(self, texts: list[str]) -> np.ndarray:
        """Return one LSH bucket per band for each text. Texts need at least one shingle."""
        weights = mix_hash64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        by_band = (
            self.signatures(texts).astype(np.uint64).reshape(-1, self.bands, self.rows)
        )
        return np.einsum("tbr,br->tb", by_band, weights.reshape(self.bands, -1)).view(
            np.int64
        )

    def signatures(self, texts: list[str]) -> np.ndarray:
        """Return one MinHash signature row per text. Texts need at least one shingle."""
        num_bins = self.bands * self.rows
        overlap = self.shingle_chars - 1
        code_points, offsets = to_code_points(texts)
        hashes = self._hashes(code_points)
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
        values = hashes.astype(np.uint32) >> 1
        values[concat_ranges(offsets[1:] - overlap, np.full(len(texts), overlap))] = (
            _EMPTY_BIN
        )
        hashes >>= 32
        hashes *= num_bins
        flat_indices = np.right_shift(hashes, 32, out=hashes).view(np.int64)
        flat_indices += np.repeat(np.arange(len(texts)) * num_bins, np.diff(offsets))
        min_hashes = np.full(len(texts) * num_bins, _EMPTY_BIN, np.uint32)
        np.minimum.at(min_hashes, flat_indices, values)

        signatures = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
        bins = empty_indices % num_bins
        for probe_offsets in self._steps_to_donors:
            if not len(empty_indices):
                break
            signatures[empty_indices] = probed = min_hashes[
                empty_indices + probe_offsets[bins]
            ]
            still_empty = np.flatnonzero(probed == _EMPTY_BIN)
            empty_indices = empty_indices[still_empty]
            bins = bins[still_empty]
        return signatures.reshape(len(texts), num_bins)

    def _hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the shingle that starts at each position. The trailing shingles are incomplete.

        Each pass combines the hashes of two substrings, at most doubling the length covered.
        """
        hashes = code_points.astype(np.uint64)
        hashed_chars = 1
        scaled = np.empty_like(hashes)
        multipliers = mix_hash64(
            np.arange(self.shingle_chars, dtype=np.uint64)
        ) | np.uint64(1)
        while shift := min(hashed_chars, self.shingle_chars - hashed_chars):
            hashes[:-shift] += np.multiply(
                hashes, multipliers[hashed_chars], out=scaled
            )[shift:]
            hashed_chars += shift
        return np.multiply(hashes, _HASH_MULTIPLIER, out=hashes)

    @cached_property
    def _steps_to_donors(self) -> np.ndarray:
        """Relative offset of the bin to probe during densification, indexed by attempt and bin."""
        num_bins = self.bands * self.rows
        sort_keys = mix_hash64(np.arange(num_bins * num_bins, dtype=np.uint64)).reshape(
            num_bins, num_bins
        )
        return sort_keys.argsort(axis=0) - np.arange(num_bins)


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact Jaccard similarity of two non-empty shingle sets."""
    combined = np.concatenate([left, right])
    # The stable sort merges two ascending runs in linear time.
    combined.sort(kind="stable")
    intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
    return intersection_size / (len(left) + len(right) - intersection_size)


def jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise Jaccard similarities using a set-by-shingle incidence matrix product."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    # Replace each hash's low bits with its set index, so that a single sort orders by both.
    index_bits = len(sets).bit_length()
    tagged = shingles.view(np.int64) >> index_bits << index_bits | np.repeat(
        np.arange(len(sets)), sizes
    )
    tagged.sort()
    set_ids = tagged & ((1 << index_bits) - 1)
    shingles = tagged >> index_bits
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)))
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(num_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
