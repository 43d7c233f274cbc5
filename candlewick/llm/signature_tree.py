"""Signature trees for finding similar pairs of sets within a single task.

A set's signature is a bitmap with one bit per hashed token. Each node stores the OR of its sets'
bitmaps and their size range, which give an upper bound on the overlap between sets of two nodes.
The tree is self-joined, and node pairs whose bound is below the threshold are pruned.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

MAX_SETS_PER_LEAF = 32
# Compare leaves in batches of this many 64-bit words to bound memory for very large sets.
_WORDS_PER_BATCH = 512


class _Node(NamedTuple):
    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    # Maximum number of hash collisions (token count minus set bits) of any member.
    hidden: int
    children: tuple


def build_token_bitmap(tokens: np.ndarray, bits_per_token: int) -> np.ndarray:
    """Build a bitmap of 64-bit words. The word count is a power of two, so it can be OR-folded."""
    width = max(64, 1 << (bits_per_token * len(tokens) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[tokens.view(np.int64) & (width - 1)] = True
    return np.packbits(bits).view(np.uint64)


def meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Return whether two sets with this overlap and combined size meet the Jaccard `threshold`."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


class SignatureTree:
    """A binary tree over sets whose bitmaps have the same width."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        self._bitmaps = bitmaps
        self._sizes = sizes
        self._threshold = threshold
        self._hidden = sizes - _popcount(bitmaps)
        self._root = self._grow(np.arange(len(sizes)))

    def pairs(
        self, should_skip: Callable[[np.ndarray], bool]
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate pairs, pruning node pairs whose members satisfy `should_skip`."""
        stack = [(self._root, self._root)]
        while stack:
            left, right = stack.pop()
            if left is not right and not self._may_link(left, right):
                continue
            if should_skip(np.concatenate([left.members, right.members])):
                continue
            if len(left.members) < len(right.members):
                left, right = right, left
            if not left.children:
                yield from self._leaf_pairs(left, right)
            elif left is right:
                low, high = left.children
                stack += [(low, high), (low, low), (high, high)]
            else:
                stack += [(child, right) for child in left.children]

    def _grow(self, members: np.ndarray) -> _Node:
        """Build a subtree, splitting by size while sizes vary widely, then by Hamming distance."""
        bitmaps = self._bitmaps[members]
        sizes = self._sizes[members]
        min_size = int(sizes.min())
        max_size = int(sizes.max())
        children = ()
        if len(members) > MAX_SETS_PER_LEAF:
            split_by_size = min_size < self._threshold * max_size
            order = np.argsort(
                sizes if split_by_size else _popcount(bitmaps ^ bitmaps[0])
            )
            children = tuple(map(self._grow, np.array_split(members[order], 2)))
        collisions = int(self._hidden[members].max())
        return _Node(
            members,
            np.bitwise_or.reduce(bitmaps),
            min_size,
            max_size,
            collisions,
            children,
        )

    def _may_link(self, left: _Node, right: _Node) -> bool:
        """Check the threshold against an upper bound on overlap: shared bits plus collisions."""
        bit_bound = int(_popcount(left.bitmap & right.bitmap)) + min(
            left.hidden, right.hidden
        )
        overlap = min(bit_bound, left.largest, right.largest)
        return meets_jaccard_threshold(
            overlap, left.smallest + right.smallest, self._threshold
        )

    def _leaf_pairs(self, left: _Node, right: _Node) -> Iterator[tuple[int, int]]:
        rows, columns = left.members, right.members
        overlap = np.minimum.outer(self._hidden[rows], self._hidden[columns])
        for start in range(0, self._bitmaps.shape[1], _WORDS_PER_BATCH):
            chunk = self._bitmaps[:, start : start + _WORDS_PER_BATCH]
            overlap += _popcount(chunk[rows, None] & chunk[columns])
        size_sums = np.add.outer(self._sizes[rows], self._sizes[columns])
        is_candidate = meets_jaccard_threshold(overlap, size_sums, self._threshold)
        if left is right:
            is_candidate &= np.less.outer(rows, columns)
        row_idx, col_idx = np.nonzero(is_candidate)
        return zip(rows[row_idx].tolist(), columns[col_idx].tolist())


def generate_candidate_pairs(
    bitmaps: Sequence[np.ndarray],
    sizes: np.ndarray,
    threshold: Fraction,
    groups: np.ndarray | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield every pair that meets `threshold` at least once, with few false positives.

    One tree is built per bitmap width. It also includes wider bitmaps, folded to that width, of
    sets that are close enough in size. Pairs with the same label in `groups` are skipped. The
    caller may merge groups while iterating, which avoids an all-pairs comparison within a large
    cluster of near-duplicates.
    """
    groups = np.arange(len(sizes)) if groups is None else groups
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    for width in sorted(set(widths.tolist())):
        max_size = int(int(sizes[widths == width].max()) / threshold)
        indices = np.flatnonzero((widths >= width) & (sizes <= max_size))
        if len(indices) < 2:
            continue
        folded = [np.bitwise_or.reduce(bitmaps[i].reshape(-1, width)) for i in indices]
        tree = SignatureTree(np.array(folded), sizes[indices], threshold)
        for left, right in tree.pairs(
            lambda members, idx=indices: not np.ptp(groups[idx[members]])
        ):
            if groups[indices[left]] != groups[indices[right]]:
                yield indices[left], indices[right]


def find_connected_components(
    bitmaps: Sequence[np.ndarray],
    sizes: np.ndarray,
    threshold: Fraction,
    verify_pair: Callable[[int, int], bool] = lambda left, right: True,
) -> list[np.ndarray]:
    """Return the components of two or more sets connected by verified candidate pairs."""
    labels = np.arange(len(sizes))
    for left, right in generate_candidate_pairs(bitmaps, sizes, threshold, labels):
        if verify_pair(left, right):
            labels[labels == labels[left]] = labels[right]
    return [
        np.flatnonzero(labels == label)
        for label in np.flatnonzero(np.bincount(labels) > 1)
    ]
