"""Task-local k-d trees over the letter counts of words.

Counts are unary-encoded as binary *features* such as "has at least one e" and "has at least two e's". Each vector is
then a bitset, a split on "more than k of this letter" tests one bit, and the L1 distance to a bounding box is a
popcount. A tree uses the 64 features that split its words most evenly. Dropping the rest can only reduce distances,
so range searches have no false negatives. Words are passed as a matrix of code points, one row per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from linkgauge.llm.arrays import find_runs

BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


class KDTree(NamedTuple):
    """Per-node arrays of bounding box corners, split bit and left child index. The right child is at ``left + 1``.

    The root is node 0, so a ``left`` of 0 marks a leaf.
    """

    low: np.ndarray
    high: np.ndarray
    split: np.ndarray
    left: np.ndarray


def select_count_features(code_points: np.ndarray) -> np.ndarray:
    features, n_words = np.unique(
        _letter_occurrence_codes(code_points), return_counts=True
    )
    return np.sort(
        features[
            np.argsort(np.abs(2 * n_words - len(code_points)), kind="stable")[
                : len(BIT_MASKS)
            ]
        ]
    )


def encode_count_vectors(code_points: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Encode each word's letter counts as a bitset with one bit per selected feature."""
    codes = _letter_occurrence_codes(code_points)
    bit_indices = np.minimum(np.searchsorted(features, codes), len(features) - 1)
    return np.bitwise_or.reduce(
        BIT_MASKS[bit_indices] * (features[bit_indices] == codes), axis=1
    )


def build_kd_tree(vectors: np.ndarray, leaf_size: int = 1) -> tuple[KDTree, np.ndarray]:
    """Build a tree of bounding boxes and return it with the leaf index of each vector.

    Nodes are split as close to the median as the counts allow, one whole level at a time. A leaf exceeds
    ``leaf_size`` only if all of its vectors are identical.
    """
    levels, n_nodes = [], 1
    node_ids = np.zeros(len(vectors), np.int64)
    active_rows = np.arange(len(vectors))
    while len(active_rows):
        active_rows = active_rows[np.argsort(node_ids[active_rows], kind="stable")]
        active_vectors, (starts, sizes) = vectors[active_rows], find_runs(
            node_ids[active_rows]
        )
        low = np.bitwise_and.reduceat(active_vectors, starts)
        high = np.bitwise_or.reduceat(active_vectors, starts)
        bits = np.unpackbits(
            active_vectors.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        split = BIT_MASKS[
            np.abs(
                2 * np.add.reduceat(bits, starts, dtype=np.int32) - sizes[:, None]
            ).argmin(axis=1)
        ]
        is_internal = (sizes > leaf_size) & (low != high)
        left = np.where(is_internal, n_nodes + 2 * np.cumsum(is_internal) - 2, 0)
        levels.append((low, high, split, left))
        n_nodes += 2 * is_internal.sum()

        in_internal_node = np.repeat(is_internal, sizes)
        active_rows = active_rows[in_internal_node]
        node_ids[active_rows] = (
            np.repeat(left, sizes) + (active_vectors & np.repeat(split, sizes) != 0)
        )[in_internal_node]
    return KDTree(*map(np.concatenate, zip(*levels, strict=True))), node_ids


def expand_bounding_boxes(tree: KDTree) -> KDTree:
    """Return the tree with boxes bounded only by its splits, so every possible vector falls in exactly one leaf."""
    low = np.zeros_like(tree.low)
    high = ~np.zeros_like(tree.high)
    for node in np.flatnonzero(tree.left):
        children = slice(tree.left[node], tree.left[node] + 2)
        bit = tree.split[node]
        low[children], high[children] = (low[node], low[node] | bit), (
            high[node] & ~bit,
            high[node],
        )
    return tree._replace(low=low, high=high)


def search(
    tree: KDTree, queries: np.ndarray, max_extra: int, max_missing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a range search and return the matching (query, leaf) index pairs.

    A query matches a leaf if removing at most ``max_extra`` letters and adding at most ``max_missing`` puts it
    inside the leaf's bounding box.
    """
    rows = np.arange(len(queries))
    nodes = np.zeros(len(queries), np.int64)
    matches = [(rows[:0], nodes[:0])]
    while len(rows):
        active_queries = queries[rows]
        n_extra = np.bitwise_count(active_queries & ~tree.high[nodes])
        n_missing = np.bitwise_count(tree.low[nodes] & ~active_queries)
        in_range = np.flatnonzero((n_extra <= max_extra) & (n_missing <= max_missing))
        rows, nodes = rows[in_range], nodes[in_range]
        left = tree.left[nodes]
        is_leaf = left == 0
        matches.append((rows[is_leaf], nodes[is_leaf]))
        rows, left = rows[~is_leaf], left[~is_leaf]
        rows = np.concatenate((rows, rows))
        nodes = np.concatenate((left, left + 1))
    return tuple(map(np.concatenate, zip(*matches, strict=True)))


def _letter_occurrence_codes(code_points: np.ndarray) -> np.ndarray:
    """Pack each letter's code point and its zero-based occurrence index within the word into one integer."""
    sorted_letters = np.sort(code_points, axis=1).astype(np.int64)
    positions = np.arange(code_points.shape[1])
    run_starts = np.maximum.accumulate(
        positions * (np.diff(sorted_letters, axis=1, prepend=-1) != 0), axis=1
    )
    return sorted_letters << 32 | positions - run_starts
