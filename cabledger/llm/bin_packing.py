"""Best-fit-decreasing bin packing over a size histogram, so the cost does not scale with the item count."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# (size, item count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]

# Relative tolerance of the capacity search.
_CAPACITY_PRECISION = 1e-5


class Packing(NamedTuple):
    """Bin assignments for items sorted largest first: the run starting at ``first_items[i]`` goes to ``bins[i]``."""

    first_items: list[int]
    bins: list[int]
    n_bins: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Packing:
    """Assign each item to the fullest bin it fits in (lowest bin id on ties), or to a new bin if none fits.

    Consecutive items of the same size that go to the same bin are assigned in one step. An item
    larger than ``capacity`` gets its own bin.
    """
    first_items = []
    bins = []
    n_bins = 0
    n_assigned = 0
    open_bins = None
    for size, count in histogram:
        while count:
            best_fit, open_bins = _pop_ceiling(open_bins, (size, 0))
            free_space, bin_id = best_fit or (capacity, n_bins)
            n_to_assign = min(count, max(1, free_space // size))
            if free_space > n_to_assign * size:
                open_bins = _insert(
                    open_bins, (free_space - n_to_assign * size, bin_id)
                )
            if not bins or bins[-1] != bin_id:
                first_items.append(n_assigned)
                bins.append(bin_id)
            n_bins = max(n_bins, bin_id + 1)
            n_assigned = n_assigned + n_to_assign
            count = count - n_to_assign
    return Packing(first_items, bins, n_bins)


def pack_into(histogram: Histogram, n_bins: int) -> Packing:
    """Pack items near-evenly into at most ``n_bins`` bins, binary searching for the approximate minimum capacity."""
    total_size = sum(size * count for size, count in histogram)
    n_shared_bins = n_bins
    for size, count in histogram:
        if size * n_shared_bins <= total_size:
            break
        total_size = total_size - size * count
        n_shared_bins = n_shared_bins - count
    high = max(1, -(-total_size // n_shared_bins))
    low = high - 1
    tolerance = max(1, int(high * _CAPACITY_PRECISION))
    step = tolerance
    while (packing := best_fit_decreasing(histogram, high)).n_bins > n_bins:
        low, high, step = high, high + step, 4 * step
    while high - low > tolerance:
        mid = (low + high) // 2
        if (candidate := best_fit_decreasing(histogram, mid)).n_bins > n_bins:
            low = mid
        else:
            high, packing = mid, candidate
    return packing


class _AvlNode(NamedTuple):
    """Node in an AVL tree of open bins, keyed by (free space, bin id). None represents an empty tree."""

    left: _AvlNode | None
    key: tuple[int, int]
    right: _AvlNode | None
    height: int


def _insert(tree: _AvlNode | None, key: tuple[int, int]) -> _AvlNode:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(
    tree: _AvlNode | None, min_key: tuple[int, int]
) -> tuple[tuple[int, int] | None, _AvlNode | None]:
    """Return the smallest key >= ``min_key`` (None if there is none) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < min_key:
        key, right = _pop_ceiling(tree.right, min_key)
        return key, _rebalance(tree.left, tree.key, right) if key else tree
    key, left = _pop_ceiling(tree.left, min_key)
    if key:
        return key, _rebalance(left, tree.key, tree.right)
    successor, right = _pop_ceiling(tree.right, min_key)
    return tree.key, _rebalance(tree.left, successor, right) if successor else tree.left


def _rebalance(
    left: _AvlNode | None, key: tuple[int, int], right: _AvlNode | None
) -> _AvlNode:
    """Join two subtrees whose heights differ by at most two, applying a single or double rotation if needed."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)


def _make_node(
    left: _AvlNode | None, key: tuple[int, int], right: _AvlNode | None
) -> _AvlNode:
    return _AvlNode(left, key, right, 1 + max(_height(left), _height(right)))


def _height(tree: _AvlNode | None) -> int:
    return tree.height if tree else 0
