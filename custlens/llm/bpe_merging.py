"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Each leaf packs a pair's rank above its position, so the minimum at the root is the leftmost pair
with the lowest rank. A merge updates three leaves in ``O(log n)`` each, so a piece of ``n`` bytes
costs ``O(n log n)``. Pieces of similar length are merged together using vectorized NumPy
operations. Very long pieces are too rare to benefit, so they are merged one piece at a time.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from custlens.llm.batches import lengths_to_offsets, segment_positions

_EMPTY = -1
_POSITION_BITS = 32
_NO_RANK = 2**31 - 1
_MAX_VECTORIZED_WIDTH = 4096


class MergeTable(NamedTuple):
    """Mergeable token id ``pairs`` and their merged ``results``, both indexed by rank."""

    pairs: pd.Index
    results: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> MergeTable:
        """Build the table from distinct ``(left, right, result)`` id triples in rank order."""
        left, right, results = np.array(merges, np.int64).reshape(-1, 3).T
        return cls(pd.Index(left << _POSITION_BITS | right), results.copy())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or ``_NO_RANK`` if it has no merge rule."""
        ranks = self.pairs.get_indexer(left << _POSITION_BITS | right)
        return np.where(ranks < 0, _NO_RANK, ranks)


class SegmentTrees:
    """Min segment trees, one per contiguous block of ``width`` leaves (a power of two)."""

    def __init__(self, leaves: np.ndarray, width: int) -> None:
        self._levels = [leaves]
        for _ in range(width.bit_length() - 1):
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )

    @property
    def roots(self) -> np.ndarray:
        """The minimum of each tree."""
        return self._levels[-1]

    def update(self, indices: np.ndarray, values: np.ndarray) -> None:
        """Set the leaves at ``indices`` and propagate the changes up to the roots."""
        self._levels[0][indices] = values
        for level, parent_level in pairwise(self._levels):
            values = np.minimum(values, level[indices ^ 1])
            indices = indices >> 1
            parent_level[indices] = values


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> pa.ListArray:
    """Apply merges within each piece ``symbols[offsets[i]:offsets[i + 1]]`` until none remain."""
    lengths = np.diff(offsets)
    # Pad to the power of two strictly above each length, so an empty slot separates the pieces.
    widths = np.int64(1) << np.frexp(lengths)[1]
    merged = np.empty(len(symbols), np.int32)
    for width in np.unique(widths).tolist():
        piece_indices = np.flatnonzero(widths == width)
        piece_lengths = lengths[piece_indices]
        positions = segment_positions(piece_lengths)
        source_indices = np.repeat(offsets[piece_indices], piece_lengths) + positions
        padded_indices = (
            np.repeat(np.arange(len(piece_indices)) * width, piece_lengths) + positions
        )
        padded = np.full(len(piece_indices) * width, _EMPTY)
        padded[padded_indices] = symbols[source_indices]
        merge_fn = (
            _merge_vectorized if width <= _MAX_VECTORIZED_WIDTH else _merge_sequential
        )
        merge_fn(padded, width, table)
        merged[source_indices] = padded[padded_indices]
    is_token = merged != _EMPTY
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_token)[offsets], merged[is_token]
    )


def _merge_vectorized(symbols: np.ndarray, width: int, table: MergeTable) -> None:
    """Merge in place, writing each result to the pair's left slot and clearing the right slot."""
    positions = np.arange(len(symbols))
    next_pos = np.roll(positions, -1)
    prev_pos = np.roll(positions, 1)

    def compute_leaves(indices: np.ndarray) -> np.ndarray:
        return (
            table.rank(symbols[indices], symbols[next_pos[indices]]) << _POSITION_BITS
            | indices
        )

    trees = SegmentTrees(compute_leaves(positions), width)
    min_leaves = trees.roots
    while (min_leaves := min_leaves[min_leaves < _NO_RANK << _POSITION_BITS]).size:
        left = min_leaves & (2**_POSITION_BITS - 1)
        right = next_pos[left]
        symbols[left], symbols[right] = (
            table.results[min_leaves >> _POSITION_BITS],
            _EMPTY,
        )
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        stale_indices = np.concatenate([prev_pos[left], left])
        trees.update(
            np.concatenate([stale_indices, right]),
            np.concatenate(
                [compute_leaves(stale_indices), _NO_RANK << _POSITION_BITS | right]
            ),
        )
        min_leaves = trees.roots[left // width]


def _merge_sequential(symbols: np.ndarray, width: int, table: MergeTable) -> None:
    ranks = {pair: rank for rank, pair in enumerate(table.pairs.tolist())}
    for piece in symbols.reshape(-1, width):
        piece[:] = _merge_piece(piece.tolist(), ranks, table.results.tolist())


def _merge_piece(
    symbols: list[int], ranks: dict[int, int], results: list[int]
) -> list[int]:
    """Merge one piece using a list-backed tree (node ``i`` has children ``2i`` and ``2i + 1``)."""
    width = len(symbols)
    next_pos = [*range(1, width), 0]
    prev_pos = [width - 1, *range(width - 1)]

    def compute_leaf(pos: int) -> int:
        pair = symbols[pos] << _POSITION_BITS | symbols[next_pos[pos]]
        return ranks.get(pair, _NO_RANK) << _POSITION_BITS | pos

    tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
    for node in reversed(range(1, width)):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < _NO_RANK << _POSITION_BITS:
        rank, left = divmod(tree[1], 2**_POSITION_BITS)
        right = next_pos[left]
        symbols[left], symbols[right] = results[rank], _EMPTY
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (prev_pos[left], right, left):
            node, min_value = width + pos, compute_leaf(pos)
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])
    return symbols
