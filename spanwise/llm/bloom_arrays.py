"""Probe a ``BloomFilter`` with NumPy on executors, for rows that each hold many hashes."""

from __future__ import annotations

import numpy as np

from spanwise.llm.bloom import BITS_PER_HASH, BloomFilter


def collect_filter_words(bloom: BloomFilter) -> np.ndarray:
    """Collect the filter's words into a dense array, whose length is a bounded power of two."""
    nonzero_words = bloom.words.toArrow()
    words = np.zeros(bloom.size, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def find_possible_matches(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit hashes that may be in the filter."""
    probed_words = words[(hashes >> 6 * BITS_PER_HASH) & (len(words) - 1)]
    might_contain = np.ones(len(hashes), np.int64)
    for i in range(BITS_PER_HASH):
        might_contain &= probed_words >> ((hashes >> 6 * i) & 63)
    return np.flatnonzero(might_contain)
