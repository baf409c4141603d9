"""Hamming-distance self-join of 64-bit codes using binary tries, within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIRS_PER_BATCH = 1 << 16


class _TrieNodes(NamedTuple):
    """Path-compressed trie nodes: a representative row, a prefix mask and the left child's index.

    The right child directly follows the left. Leaves have a full mask and a child index of -1.
    """

    rows: np.ndarray
    prefix_masks: np.ndarray
    children: np.ndarray


def find_near_pairs(
    codes: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs in each trie whose codes differ in at most ``max_distance`` bits.

    The codes between consecutive offsets form a trie, and must be sorted and distinct. Any two
    codes diverge at exactly one node, so traversal starts from every pair of siblings. It expands
    the shallower node of a pair, and prunes the pair once the prefixes differ in too many bits.
    Pairs are processed depth-first in batches to bound memory use.
    """
    rows, masks, children = _build_tries(codes, offsets)
    prefixes = codes[rows]
    left_siblings = children[children >= 0]
    stack = [(left_siblings, left_siblings + 1)]
    while stack:
        left, right = stack.pop()
        if len(left) > _PAIRS_PER_BATCH:
            stack.append((left[_PAIRS_PER_BATCH:], right[_PAIRS_PER_BATCH:]))
            left = left[:_PAIRS_PER_BATCH]
            right = right[:_PAIRS_PER_BATCH]
        diff_bits = (prefixes[left] ^ prefixes[right]) & masks[left] & masks[right]
        within_distance = np.bitwise_count(diff_bits) <= max_distance
        left = left[within_distance]
        right = right[within_distance]

        swap = masks[left] > masks[right]
        shallow = np.where(swap, right, left)
        deep = np.where(swap, left, right)
        is_internal = children[shallow] >= 0
        if not is_internal.all():
            yield rows[shallow[~is_internal]], rows[deep[~is_internal]]
        if is_internal.any():
            left_children = children[shallow[is_internal]]
            stack.append(
                (
                    np.concatenate([left_children, left_children + 1]),
                    np.tile(deep[is_internal], 2),
                )
            )


def _build_tries(codes: np.ndarray, offsets: np.ndarray) -> _TrieNodes:
    """Build all tries together, level by level. Each node covers a range of the sorted codes."""
    starts = offsets[:-1]
    ends = offsets[1:]
    levels = []
    num_nodes = 0
    while len(starts):
        suffix_masks = codes[starts] ^ codes[ends - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        is_internal = suffix_masks != 0
        num_nodes += len(starts)
        children = np.where(is_internal, num_nodes + 2 * np.cumsum(is_internal) - 2, -1)
        levels.append((starts, ~suffix_masks, children))

        starts = starts[is_internal]
        ends = ends[is_internal]
        right_prefixes = codes[ends - 1] & ~(suffix_masks[is_internal] >> 1)
        splits = _bisect_left(codes, starts, ends - 1, right_prefixes)
        starts = np.column_stack([starts, splits]).ravel()
        ends = np.column_stack([splits, ends]).ravel()
    return _TrieNodes(*map(np.concatenate, zip(*levels)))


def _bisect_left(
    codes: np.ndarray, low: np.ndarray, high: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Run a vectorized binary search over many ranges. Requires ``codes[high] >= targets``."""
    while (low < high).any():
        mid = (low + high) // 2
        go_left = codes[mid] >= targets
        low = np.where(go_left, low, mid + 1)
        high = np.where(go_left, mid, high)
    return high
