"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i packs the rank of the pair starting at symbol i into its high bits and i into its low bits.
Each internal node stores the minimum of its children, so the root is the leftmost lowest-rank
merge. A merge updates three leaves and their paths to the root, so a word of n symbols takes
O(n log n). Words of similar length are batched and vectorized, one NumPy operation per tree level.
"""

from collections.abc import Mapping

import numpy as np

from pixelloom.llm.hashing import concat_ranges

NO_TOKEN = -1

_NO_MERGE = 1 << 62
_POSITION_MASK = (1 << 32) - 1
# Below this batch size, merging words one at a time is faster than vectorizing.
_MIN_VECTORIZED_SIZE = 16
_LEAF_BATCH_SIZE = 1 << 16


class MergeRules:
    """A BPE merge table mapping token id pairs to ranks, and ranks to merged token ids."""

    def __init__(self, ranks: Mapping[tuple[int, int], int], merged_ids: list[int]):
        self._ranks = {
            left << 32 | right: rank for (left, right), rank in ranks.items()
        }
        self._pairs = np.array([*sorted(self._ranks), np.iinfo(np.int64).max])
        self._pair_ranks = np.array(
            [self._ranks.get(pair, 0) for pair in self._pairs.tolist()]
        )
        self._results = np.array(merged_ids, np.int64)

    def merge_words(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Merge each word in ``symbols`` in place, replacing consumed symbols with ``NO_TOKEN``."""
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            word_indices = np.flatnonzero(heights == height)
            batch_size = max(_MIN_VECTORIZED_SIZE, _LEAF_BATCH_SIZE >> height)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                if len(batch) < _MIN_VECTORIZED_SIZE:
                    for start, stop in zip(offsets[batch], offsets[batch + 1]):
                        symbols[start:stop] = self.merge_word(
                            symbols[start:stop].tolist()
                        )
                    continue
                symbol_indices = concat_ranges(offsets[batch], lengths[batch])
                leaf_indices = concat_ranges(
                    np.arange(len(batch)) << height, lengths[batch]
                )
                padded = np.full(len(batch) << height, NO_TOKEN)
                padded[leaf_indices] = symbols[symbol_indices]
                self._merge_side_by_side(padded, height)
                symbols[symbol_indices] = padded[leaf_indices]

    def merge_word(self, word: list[int]) -> list[int]:
        """Merge a single word using a segment tree in which node k has children 2k and 2k + 1."""
        symbols, size = [*word, NO_TOKEN], len(word) + 1
        next_pos = [*range(1, size), 0]
        prev_pos = [size - 1, *range(size - 1)]

        def compute_leaf(pos: int) -> int:
            rank = self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            return _NO_MERGE if rank is None else rank << 32 | pos

        tree = [_NO_MERGE] * size + [compute_leaf(pos) for pos in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_MERGE:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._results[tree[1] >> 32]), NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node = size + pos
                tree[node] = compute_leaf(pos)
                while node := node // 2:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return symbols[:-1]

    def _merge_side_by_side(self, symbols: np.ndarray, height: int) -> None:
        """Merge a batch of words, each padded to ``2 ** height`` with at least one ``NO_TOKEN``."""
        positions = np.arange(len(symbols))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pairs = symbols[pos] << 32 | symbols[next_pos[pos]]
            pair_indices = np.searchsorted(self._pairs, pairs)
            can_merge = self._pairs[pair_indices] == pairs
            return np.where(
                can_merge, self._pair_ranks[pair_indices] << 32 | pos, _NO_MERGE
            )

        levels = [compute_leaves(positions)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(roots := levels[-1][levels[-1] != _NO_MERGE]):
            left = roots & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = self._results[roots >> 32], NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            nodes = np.concatenate([prev_pos[left], left, right])
            levels[0][nodes] = compute_leaves(nodes)
            for child_level, parent_level in zip(levels, levels[1:]):
                minima = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = minima
