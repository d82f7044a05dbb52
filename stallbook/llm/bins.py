"""Best-fit decreasing bin packing for arbitrary capacities, tracking open bins in an AVL tree."""

from __future__ import annotations

import numpy as np

# (remaining capacity, bin number)
Key = tuple[int, int]


class _AVLNode:
    __slots__ = ("key", "height", "left", "right")

    def __init__(self, key: Key):
        self.key = key
        self.height = 1
        self.left = None
        self.right = None


class BinCapacityTree:
    """An AVL tree of bins ordered by remaining capacity. Each operation takes O(log n) time for n bins."""

    def __init__(self) -> None:
        self._root: _AVLNode | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, remaining_capacity: int, number: int) -> None:
        self._root = _insert_node(self._root, (remaining_capacity, number))

    def take_tightest(self, size: int) -> Key | None:
        """Remove and return the best-fit bin for `size`, if any. Ties go to the lowest bin number."""
        node, best_fit = self._root, None
        while node:
            node, best_fit = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best_fit)
            )
        if best_fit:
            self._root = _remove_node(self._root, best_fit)
        return best_fit


def _height(node: _AVLNode | None) -> int:
    return node.height if node else 0


def _insert_node(node: _AVLNode | None, key: Key) -> _AVLNode:
    if not node:
        return _AVLNode(key)
    if key < node.key:
        node.left = _insert_node(node.left, key)
    else:
        node.right = _insert_node(node.right, key)
    return _rebalance(node)


def _remove_node(node: _AVLNode, key: Key) -> _AVLNode | None:
    if key < node.key:
        node.left = _remove_node(node.left, key)
    elif key > node.key:
        node.right = _remove_node(node.right, key)
    elif node.left and node.right:
        successor = node.right
        while successor.left:
            successor = successor.left
        node.key, node.right = successor.key, _remove_node(node.right, successor.key)
    else:
        return node.left or node.right
    return _rebalance(node)


def _rebalance(node: _AVLNode) -> _AVLNode:
    balance_factor = _height(node.left) - _height(node.right)
    if balance_factor > 1:
        if _height(node.left.right) > _height(node.left.left):
            node.left = _rotate_left(node.left)
        return _rotate_right(node)
    if balance_factor < -1:
        if _height(node.right.left) > _height(node.right.right):
            node.right = _rotate_right(node.right)
        return _rotate_left(node)
    return _measured(node)


def _rotate_left(node: _AVLNode) -> _AVLNode:
    new_root = node.right
    node.right = new_root.left
    new_root.left = _measured(node)
    return _measured(new_root)


def _rotate_right(node: _AVLNode) -> _AVLNode:
    new_root = node.left
    node.left = new_root.right
    new_root.right = _measured(node)
    return _measured(new_root)


def _measured(node: _AVLNode) -> _AVLNode:
    node.height = 1 + max(_height(node.left), _height(node.right))
    return node


def pack_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based bin number of each item. An item larger than `capacity` gets its own bin.

    Items are placed in descending size order, with ties in input order, each into the fullest bin that fits it.
    """
    assignments = np.empty(len(sizes), np.int64)
    open_bins = BinCapacityTree()
    bin_count = 0
    order = np.argsort(-sizes, kind="stable")
    min_size = int(sizes.min(initial=capacity))
    for index, size in zip(order.tolist(), sizes[order].tolist()):
        remaining_capacity, bin_number = open_bins.take_tightest(size) or (
            capacity,
            bin_count,
        )
        assignments[index], bin_count = bin_number, max(bin_count, bin_number + 1)
        if remaining_capacity - size >= min_size:
            open_bins.add(remaining_capacity - size, bin_number)
    return assignments
