"""Hamming-distance self-join over binary tries, for the buckets within a single task."""

import numpy as np

_PAIRS_PER_STEP = 1 << 16


class HammingTries:
    """One path-compressed binary trie per bucket, over distinct 64-bit values sorted within each bucket.

    The n values are leaves 0 to n - 1. Internal node n + i is the split between values i and i + 1.
    """

    def __init__(self, buckets: np.ndarray, values: np.ndarray):
        self.leaves = num_leaves = len(values)
        self.left, self.right, self.height = np.zeros((3, 2 * num_leaves), np.int64)
        self.first, self.last = np.tile(np.arange(num_leaves), (2, 2))
        # Masks of the bits that are 1, or 0, in every value under a node, including bits beyond the common prefix.
        self.ones = np.tile(values, 2)
        self.zeros = np.tile(~values, 2)

        split_heights = np.where(
            buckets[1:] == buckets[:-1], _bit_length(values[1:] ^ values[:-1]), 0
        )
        node_by_start = np.arange(num_leaves)
        node_by_end = np.arange(num_leaves)
        for height in np.unique(split_heights[split_heights > 0]):
            splits = np.flatnonzero(split_heights == height)
            nodes = num_leaves + splits
            left = node_by_end[splits]
            right = node_by_start[splits + 1]
            self.left[nodes], self.right[nodes], self.height[nodes] = (
                left,
                right,
                height,
            )
            self.first[nodes], self.last[nodes] = self.first[left], self.last[right]
            self.ones[nodes] = self.ones[left] & self.ones[right]
            self.zeros[nodes] = self.zeros[left] & self.zeros[right]
            node_by_start[self.first[nodes]] = node_by_end[self.last[nodes]] = nodes

    def link(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each value's connected component.

        Values in the same bucket are linked if they differ in at most ``max_distance`` bits. Node pairs
        are traversed depth first in batches, and pruned once their distance lower bound exceeds the limit
        or all their values are already connected, so dense clusters avoid most pairwise comparisons.
        """
        roots = np.arange(self.leaves)
        run_ids = np.arange(self.leaves)
        internal_nodes = np.flatnonzero(self.height)
        stack = [(self.left[internal_nodes], self.right[internal_nodes])]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_PER_STEP:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            lower_bounds = np.bitwise_count(
                self.ones[a] & self.zeros[b] | self.zeros[a] & self.ones[b]
            )
            a = a[lower_bounds <= max_distance]
            b = b[lower_bounds <= max_distance]
            unconnected = roots[self.first[a]] != roots[self.first[b]]
            for side in (a, b):
                unconnected |= run_ids[self.first[side]] != run_ids[self.last[side]]
            a, b = a[unconnected], b[unconnected]

            a_is_taller = self.height[a] >= self.height[b]
            a, b = np.where(a_is_taller, a, b), np.where(a_is_taller, b, a)
            is_leaf_pair = a < self.leaves
            if is_leaf_pair.any():
                roots = _union_sets(roots, a[is_leaf_pair], b[is_leaf_pair])
                run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
            if not is_leaf_pair.all():
                a, b = a[~is_leaf_pair], b[~is_leaf_pair]
                stack.append(
                    (np.concatenate([self.left[a], self.right[a]]), np.tile(b, 2))
                )
        return roots


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a``, ``b`` pair, compressing paths so every index points to the smallest in its set."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
