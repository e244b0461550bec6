"""Apply byte-pair merges with a segment tree over the ranks of adjacent pairs.

A word is a linked list of symbols between two ``_GAP`` sentinels. Leaf ``i`` of its tree holds the
rank of the pair that starts at position ``i``, with ``i`` in the low bits, and each internal node
holds the minimum of its children. The root is therefore the leftmost merge of the lowest rank. A
merge updates three leaves and their paths to the root, so a word of n symbols takes O(n log n).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from spanwise.llm.arrays import lengths_to_offsets, concat_ranges

_GAP = -1
_POSITION_MASK = (1 << 32) - 1
_NO_MERGE = 1 << 62

# Words that fit one of these tree widths are merged in vectorized batches of this many leaves.
_WIDTHS = (4, 8, 16, 32, 64, 128)
_LEAF_BATCH_SIZE = 1 << 16
# Words start as single bytes, which tend to have the lowest ids. Their pairs use a dense lookup
# table to avoid hashing.
_LOW_ID_LIMIT = 520


class MergeTable:
    """A vocabulary's BPE merge rules: (left, right, merged) token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        self._pairs = pd.Index(list(self._ranks), dtype=np.int64)
        self._leaf_of_pair = np.array(
            [*(rank << 32 for rank in self._ranks.values()), _NO_MERGE]
        )
        low_ids = np.arange(_GAP, _LOW_ID_LIMIT)
        self._leaf_of_low_pair = self._look_up(
            np.repeat(low_ids, len(low_ids)), np.tile(low_ids, len(low_ids))
        )

    def merge_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply merges to the words delimited by ``offsets``; return the tokens and new offsets."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        width_indices = np.searchsorted(_WIDTHS, lengths + 2)
        for width_index, width in enumerate(_WIDTHS):
            words = np.flatnonzero((width_indices == width_index) & (lengths > 1))
            batch_size = _LEAF_BATCH_SIZE // width
            for start in range(0, len(words), batch_size):
                batch = words[start : start + batch_size]
                source_indices = concat_ranges(offsets[batch], lengths[batch])
                leaf_indices = concat_ranges(
                    np.arange(len(batch)) * width + 1, lengths[batch]
                )
                padded = np.full(len(batch) * width, _GAP)
                padded[leaf_indices] = symbols[source_indices]
                symbols[source_indices] = self._merge_side_by_side(padded, width)[
                    leaf_indices
                ]
        for word in np.flatnonzero(width_indices == len(_WIDTHS)):
            span = slice(offsets[word], offsets[word + 1])
            symbols[span] = self._merge_long_word(
                [_GAP, *symbols[span].tolist(), _GAP]
            )[1:-1]
        is_token = symbols != _GAP
        return symbols[is_token], lengths_to_offsets(is_token)[offsets]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the leaf value of each pair, without the position bits."""
        pairs = pd.Index(left << 32 | right, copy=False)
        return self._leaf_of_pair[self._pairs.get_indexer(pairs)]

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge one word in place, replacing the right symbol of each merged pair with ``_GAP``."""
        width = 1 << (len(symbols) - 1).bit_length()
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))

        def compute_leaf(position: int) -> int:
            rank = self._ranks.get(
                symbols[position] << 32 | symbols[next_pos[position]]
            )
            return _NO_MERGE if rank is None else rank << 32 | position

        tree = [_NO_MERGE] * (2 * width)
        tree[width : width + len(symbols) - 1] = map(
            compute_leaf, range(len(symbols) - 1)
        )
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < _NO_MERGE:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[tree[1] >> 32]), _GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (prev_pos[left], right, left):
                node = width + position
                min_value = compute_leaf(position)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols

    def _merge_side_by_side(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Merge a batch of words padded to ``width`` in place, one merge per word per step."""
        positions = np.arange(len(symbols))
        next_pos = np.roll(positions, -1)
        prev_pos = positions - 1

        if symbols.max() < _LOW_ID_LIMIT:
            shifted_ids = symbols - _GAP
            leaves = self._leaf_of_low_pair[
                shifted_ids * (_LOW_ID_LIMIT - _GAP) + np.roll(shifted_ids, -1)
            ]
        else:
            leaves = self._look_up(symbols, np.roll(symbols, -1))

        # Store all trees contiguously in one array per level, from the leaves up to the roots.
        levels = [leaves | positions]
        while len(levels[-1]) > len(symbols) // width:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        while len(roots := levels[-1][levels[-1] < _NO_MERGE]):
            left = roots & _POSITION_MASK
            right = next_pos[left]
            before = prev_pos[left]
            after = next_pos[right]
            merged = self._merged[roots >> 32]
            symbols[left], symbols[right] = merged, _GAP
            next_pos[left], prev_pos[after] = after, left
            with_neighbors = np.concatenate([symbols[before], merged, symbols[after]])
            updated_leaves = self._look_up(
                with_neighbors[: -len(left)], with_neighbors[len(left) :]
            )
            nodes = np.concatenate([before, left, right])
            min_values = (
                np.concatenate([updated_leaves, np.full(len(right), _NO_MERGE)]) | nodes
            )
            for level in levels[:-1]:
                level[nodes] = min_values
                nodes, min_values = nodes >> 1, np.minimum(min_values, level[nodes ^ 1])
            levels[-1][nodes] = min_values
        return symbols
