"""Suffix sorting and matching within a single task, using rolling hashes instead of byte comparisons.

Precomputed polynomial prefix hashes give any substring's hash in constant time. A binary search finds
the longest common prefix (LCP) of two suffixes and the next byte determines their order, so each
mergesort comparison takes logarithmic time. Hash matches are verified against the bytes, and a
collision triggers a retry with a different base.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from propensa.llm.arrays import run_starts

# Odd multipliers for hashing modulo 2**64, tried in this order.
BASES = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)


class HashCollision(Exception):
    """Raised when different byte sequences have the same hash."""


class RollingHash:
    """Position-independent polynomial hashes for the substrings of a byte array."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _powers(base, len(data)), out=self._sums[1:])
        self._inverses = _powers(pow(base, -1, 1 << 64), len(data) + 1)

    def at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hashes of the given substrings."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[
            starts
        ]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverses[:-length]


class Suffixes:
    """Suffixes of ``data`` at offsets ``starts``, each ``after`` bytes long with ``before`` bytes of left context."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
        base: int,
    ):
        self._starts = starts
        self._before = before
        self._after = after
        self._hashes = RollingHash(data, base)
        self._data = np.r_[data, np.zeros(max(before.max(), after.max()), np.uint8)]

    def sorted_within(self, groups: np.ndarray) -> np.ndarray:
        """Build the suffix array for each run of equal ``groups`` with a stable bottom-up mergesort.

        Merges are vectorised per level: each suffix is shifted by its rank in the sibling run.
        """
        order = positions = np.arange(len(groups))
        group_start = np.searchsorted(groups, groups, "left")
        group_end = np.searchsorted(groups, groups, "right")
        width = 1
        while width < (group_end - group_start).max():
            run, offset = np.divmod(positions - group_start, width)
            sibling_start = group_start + (run ^ 1) * width
            low = sibling_start.copy()
            high = np.minimum(sibling_start + width, group_end)
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                in_order = self._in_order(
                    order[np.minimum(active, middle)], order[np.maximum(active, middle)]
                )
                middle_is_first = in_order == (middle < active)
                low[active[middle_is_first]] = middle[middle_is_first] + 1
                high[active[~middle_is_first]] = middle[~middle_is_first]
            merged = np.empty_like(order)
            merged[
                group_start + run // 2 * 2 * width + offset + low - sibling_start
            ] = order
            order, width = merged, 2 * width

        neighbours = np.flatnonzero(groups[1:] == groups[:-1])
        self.agreement(order[neighbours], order[neighbours + 1])
        if not self._in_order(order[neighbours], order[neighbours + 1]).all():
            raise HashCollision
        return order

    def agreement(
        self, left: np.ndarray, right: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return each suffix pair's LCP length (common context length if ``backwards``), verified against the bytes."""
        lengths = self._extension(left, right, backwards)
        if lengths.any():
            windows = sliding_window_view(self._data, lengths.max())
            mismatches = (
                windows[self._starts[left] - backwards * lengths]
                != windows[self._starts[right] - backwards * lengths]
            )
            if (mismatches.any(axis=1) & (mismatches.argmax(axis=1) < lengths)).any():
                raise HashCollision
        return lengths

    def context_byte(self, suffixes: np.ndarray, skip_bytes: np.ndarray) -> np.ndarray:
        """Return the byte preceding the last ``skip_bytes`` bytes of context, or -1 if there is none."""
        byte_values = self._data[self._starts[suffixes] - skip_bytes - 1].astype(
            np.int64
        )
        return np.where(skip_bytes < self._before[suffixes], byte_values, -1)

    def _in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self._extension(left, right, backwards=False)
        next_bytes = (
            np.where(
                lcp < self._after[side],
                self._data[self._starts[side] + lcp].astype(np.int16),
                -1,
            )
            for side in (left, right)
        )
        return np.less_equal(*next_bytes)

    def _extension(
        self, left: np.ndarray, right: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Find the longest common extension by binary search on its length, comparing hashes only."""
        available_bytes = self._before if backwards else self._after
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        limit = np.minimum(available_bytes[left], available_bytes[right])
        lengths = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            probe_lengths = np.minimum(lengths + (1 << bit), limit)
            shift = probe_lengths if backwards else 0
            hashes_match = self._hashes.at(
                left_starts - shift, probe_lengths
            ) == self._hashes.at(right_starts - shift, probe_lengths)
            lengths = np.where(hashes_match, probe_lengths, lengths)
        return lengths


def repeat_extents(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    groups: np.ndarray,
    min_length: int,
    bases: tuple[int, ...] = BASES,
) -> np.ndarray:
    """Return how far matches of at least ``min_length`` bytes extend before and after each segment's anchor.

    Segments are delimited by ``offsets`` in ``data`` and must be sorted by ``groups``. A match aligns the
    anchors of two segments in the same group. The result has two rows, both zero for unmatched segments.
    """
    for base in bases:
        suffixes = Suffixes(
            data, offsets[:-1] + anchors, anchors, np.diff(offsets) - anchors, base
        )
        try:
            return _match_extents(suffixes, groups, min_length)
        except HashCollision:
            continue
    raise HashCollision(f"All {len(bases)} hash bases gave a collision")


def _match_extents(
    suffixes: Suffixes, groups: np.ndarray, min_length: int
) -> np.ndarray:
    """Match adjacent suffix array entries, iteratively refining them into classes with longer common context.

    Among suffixes that share a context, each suffix has its longest common prefix with an adjacent one.
    Splitting a class on its first differing context byte preserves the sort order.
    """
    extents = np.zeros((2, len(groups)), np.int64)
    order = suffixes.sorted_within(groups)
    classes = groups
    while (pairs := np.flatnonzero(classes[1:] == classes[:-1])).size:
        left, right = order[pairs], order[pairs + 1]
        before = suffixes.agreement(left, right, backwards=True)
        after = suffixes.agreement(left, right)
        pair_extents = np.where(before + after >= min_length, [before, after], 0)
        for side in (left, right):
            extents[:, side] = np.maximum(extents[:, side], pair_extents)

        class_starts = run_starts(classes[pairs])
        members = np.union1d(pairs, pairs + 1)
        class_indices = np.searchsorted(classes[pairs][class_starts], classes[members])
        next_bytes = suffixes.context_byte(
            order[members], np.minimum.reduceat(before, class_starts)[class_indices]
        )
        refined_classes = (class_indices * 256 + next_bytes)[next_bytes >= 0]
        sort_indices = np.argsort(refined_classes, kind="stable")
        order = order[members[next_bytes >= 0]][sort_indices]
        classes = refined_classes[sort_indices]
    return extents


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))
