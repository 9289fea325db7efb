"""Apply BPE merges to pieces of text in O(n log n), always merging the leftmost lowest-rank pair first.

Each piece has a segment tree. Leaf i stores ``rank * width + i`` for the pair starting at i, and each
internal node stores its subtree's minimum, so the root identifies the next merge. A merge updates three leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

# Sentinel for a token merged into its left neighbour, and for padding past the end of a piece.
REMOVED_TOKEN = -1

# Trees of equal width are processed in lockstep, one merge per step, in batches of about this many leaves.
_MAX_LOCKSTEP_LEAVES = 1 << 18
# One vectorised step costs as much as this many single-tree merges. Smaller batches run sequentially unless narrow.
_MIN_LOCKSTEP_PIECES = 24
_NARROW_WIDTH = 128


class MergeTable:
    """A vocabulary's BPE merge rules, given in rank order as (left id, right id, merged id) tuples."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(_pair_key(left, right))
        self._no_rank = len(merges)

    def apply(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Merge within each piece ``ids[bounds[i] : bounds[i + 1]]``, filling freed positions with ``REMOVED_TOKEN``."""
        merged = np.append(ids, REMOVED_TOKEN)
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        for bits in range(2, int(lengths.max(initial=0)).bit_length() + 1):
            width = 1 << bits
            batch_size = max(1, _MAX_LOCKSTEP_LEAVES >> bits)
            piece_indices = np.flatnonzero((width // 2 <= lengths) & (lengths < width))
            for batch_start in range(0, len(piece_indices), batch_size):
                batch = piece_indices[batch_start : batch_start + batch_size]
                if width <= _NARROW_WIDTH or len(batch) >= _MIN_LOCKSTEP_PIECES:
                    columns = np.arange(width)
                    positions = np.where(
                        columns < lengths[batch, None],
                        starts[batch, None] + columns,
                        len(ids),
                    )
                    merged[positions] = self._merge_in_step(merged[positions])
                else:
                    for start, end in zip(bounds[batch], bounds[batch + 1]):
                        merged[start:end] = self._merge_one(ids[start:end], width)
        return merged[:-1]

    def _trees(self, pieces: np.ndarray) -> np.ndarray:
        """Build a segment tree per row. Rows must end in ``REMOVED_TOKEN``. Node n has children 2n and 2n + 1."""
        (n_pieces, width), tokens = pieces.shape, pieces.ravel()
        trees = np.empty((n_pieces, 2 * width), np.int64)
        trees[:, width:] = self._ranks(tokens, np.roll(tokens, -1)).reshape(
            pieces.shape
        ) * width + np.arange(width)
        for level in width >> np.arange(1, width.bit_length()):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_one(self, ids: np.ndarray, width: int) -> np.ndarray:
        """Apply merges to one piece, using memoryviews: as fast to index as lists, at a quarter of the size."""
        piece = np.pad(
            ids.astype(np.int64), (0, width - len(ids)), constant_values=REMOVED_TOKEN
        )
        no_merge = self._no_rank * width
        tokens, tree, merged_ids = map(
            memoryview, (piece, self._trees(piece[None])[0], self._merged)
        )
        next_pos, prev_pos = map(
            memoryview,
            (np.arange(1, len(ids) + 2), np.roll(np.arange(len(ids) + 1), 1)),
        )

        def update_leaf(position: int, left: int, right: int) -> None:
            node = width + position
            pair = _pair_key(left, right)
            value = (
                self._pairs.get_loc(pair) * width + position
                if pair in self._pairs
                else no_merge
            )
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        while tree[1] < no_merge:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            tokens[left], tokens[right] = merged_ids[rank], REMOVED_TOKEN
            next_pos[left], prev_pos[after] = after, left
            update_leaf(right, REMOVED_TOKEN, REMOVED_TOKEN)
            update_leaf(before, tokens[before], tokens[left])
            update_leaf(left, tokens[left], tokens[after])
        return piece[: len(ids)]

    def _merge_in_step(self, pieces: np.ndarray) -> np.ndarray:
        """Vectorise ``_merge_one`` over rows, which must end in ``REMOVED_TOKEN``. Positions index the flattened array."""
        width = pieces.shape[1]
        tokens = pieces.ravel().astype(np.int64)
        positions = np.arange(pieces.size).reshape(pieces.shape)
        next_pos = positions.ravel() + 1
        prev_pos = np.roll(positions, 1, axis=1).ravel()
        nodes, row_starts = (
            self._trees(tokens.reshape(pieces.shape)).ravel(),
            positions[:, 0],
        )

        def update_leaves(
            row_starts: np.ndarray, position: np.ndarray, rank: np.ndarray | int
        ) -> None:
            tree_starts = 2 * row_starts
            node = width + position - row_starts
            value = rank * width + position - row_starts
            for _ in range(width.bit_length() - 1):
                indices = tree_starts + node
                nodes[indices] = value
                value = np.minimum(value, nodes[indices ^ 1])
                node >>= 1
            nodes[tree_starts + 1] = value

        while (
            row_starts := row_starts[nodes[2 * row_starts + 1] < self._no_rank * width]
        ).size:
            rank, offset = np.divmod(nodes[2 * row_starts + 1], width)
            left = row_starts + offset
            merged = self._merged[rank]
            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            tokens[left], tokens[right] = merged, REMOVED_TOKEN
            next_pos[left], prev_pos[after] = after, left
            update_leaves(row_starts, right, self._no_rank)
            update_leaves(row_starts, before, self._ranks(tokens[before], merged))
            update_leaves(row_starts, left, self._ranks(merged, tokens[after]))
        return tokens.reshape(pieces.shape)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pair_key(left, right))
        return np.where(ranks < 0, self._no_rank, ranks)


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack a token pair into one integer key. It is negative, and so unranked, if either token is ``REMOVED_TOKEN``."""
    return left << 31 | right
