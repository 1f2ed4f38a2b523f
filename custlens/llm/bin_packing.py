"""Best-fit-decreasing bin packing over a histogram of item sizes.

Best fit assigns equal-sized items to the same bin until no more fit, because a bin's free space
only shrinks. Placing them in bulk therefore gives the same result as placing them one at a time,
and the cost scales with the number of distinct sizes and bins rather than the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Histogram(NamedTuple):
    """Distinct positive item sizes in descending order, with the item count for each size."""

    sizes: np.ndarray
    counts: np.ndarray

    def entries(self) -> Iterator[tuple[int, int]]:
        """Iterate over ``(size, count)`` pairs."""
        return zip(map(int, self.sizes), map(int, self.counts), strict=True)


class Packing(NamedTuple):
    """Bin assignments as ranges of items, which are numbered from 1 in descending size order.

    The range ending at ``last_items[i]`` (inclusive) is assigned to ``bins[i]``.
    """

    last_items: list[int]
    bins: list[int]
    n_bins: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Packing:
    """Assign each item to the bin with the least free space that fits it, or to a new bin.

    Ties go to the oldest bin. An item larger than ``capacity`` gets its own bin.
    """
    open_bins: _Node | None = None
    last_items, bins, n_bins, n_placed = [], [], 0, 0
    for size, count in histogram.entries():
        while count:
            best_fit, open_bins = _pop_best_fit(open_bins, size)
            free_space, bin_id = best_fit or (max(capacity, size), n_bins)
            n_bins = max(n_bins, bin_id + 1)
            n_to_place = min(count, free_space // size)
            count = count - n_to_place
            n_placed = n_placed + n_to_place
            if free_space > n_to_place * size:
                open_bins = _insert(open_bins, (free_space - n_to_place * size, bin_id))
            if bins and bins[-1] == bin_id:
                last_items[-1] = n_placed
            else:
                last_items.append(n_placed)
                bins.append(bin_id)
    return Packing(last_items, bins, n_bins)


def find_balanced_capacity(histogram: Histogram, n_bins: int) -> int:
    """Search for a capacity that just fits the items into ``n_bins``, so the bins fill evenly.

    Items larger than the average bin load get their own bins; the rest share the remaining bins.
    """
    remaining_size = sum(size * count for size, count in histogram.entries())
    free_bins = n_bins
    for size, count in histogram.entries():
        if size * free_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        free_bins = free_bins - count

    def fits(capacity: int) -> bool:
        return best_fit_decreasing(histogram, capacity).n_bins <= n_bins

    lower_bound = max(remaining_size - 1, 0) // free_bins
    step = 1
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


class _Node(NamedTuple):
    """A node in an AVL tree of bins, keyed by ``(free_space, bin_id)``."""

    left: _Node | None
    key: tuple[int, int]
    right: _Node | None
    height: int


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, rotating once or twice if unbalanced."""
    if _height(left) > _height(right) + 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, child_key, outer),
        )
    return _make_node(left, key, right)


def _insert(tree: _Node | None, key: tuple[int, int]) -> _Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_best_fit(
    tree: _Node | None, size: int
) -> tuple[tuple[int, int] | None, _Node | None]:
    """Remove the first bin that fits ``size``. Return its key (or None) and the updated tree."""
    if tree is None:
        return None, None
    if tree.key[0] < size:
        best_fit, right = _pop_best_fit(tree.right, size)
        return best_fit, _rebalance(tree.left, tree.key, right)
    best_fit, left = _pop_best_fit(tree.left, size)
    if best_fit:
        return best_fit, _rebalance(left, tree.key, tree.right)
    successor, right = _pop_best_fit(tree.right, size)
    return tree.key, _rebalance(left, successor, right) if successor else left
