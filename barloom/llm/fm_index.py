"""An FM-index for computing the matching statistics of query texts against earlier texts.

The search follows Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact
Matches on Compressed Full-Text Indexes" (2010), vectorized across many texts.
"""

import numpy as np

from barloom.llm.wavelet_tree import WaveletTree


class FmIndex:
    """An index over texts of integer symbols less than ``alphabet``, each with an owner ID.

    Text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``. Neither the texts nor their suffix array
    are stored: a wavelet tree holds the Burrows-Wheeler transform. A match is a suffix array
    interval, and uncompressed arrays provide its parent interval and the owners of its suffixes.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owner_ids: np.ndarray,
        alphabet: int,
    ):
        text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        suffix_array, lcp = build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet + 1)
        self._owners = _RangeMinimumTree(
            np.repeat(owner_ids, np.diff(offsets) + 1)[suffix_array]
        )
        lcp = np.concatenate([[-1], lcp, [-1]])
        self._shared = lcp.astype(np.min_scalar_type(-2 - lcp.max()))
        self._wider_from = _previous_smaller_indices(self._shared)
        self._wider_to = (
            self._size - _previous_smaller_indices(self._shared[::-1].copy())[::-1]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest indexed match starting at each position of each text.

        Text ``i`` only matches indexed texts with an owner ID less than ``owner_limits[i]``. The
        backward search extends a match by one symbol if possible, and otherwise truncates its end.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals = np.repeat([[0], [self._size]], len(starts), axis=1)
        lengths = np.zeros(len(starts), np.int32)
        while (active := positions >= starts).any():
            starts, positions, intervals, lengths, owner_limits = (
                values.compress(active, axis=-1)
                for values in (starts, positions, intervals, lengths, owner_limits)
            )
            extended = self._transform.sorted_rank(symbols[positions] + 1, intervals)
            found = self._owners.any_below(*extended, owner_limits)
            intervals, lengths = np.where(found, extended, intervals), lengths + found
            retry = ~found & (lengths > 0)
            intervals[:, retry], lengths[retry] = self._enclosing(*intervals[:, retry])
            statistics[positions] = lengths
            positions = positions - ~retry
        return statistics

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix with more occurrences."""
        boundary = np.where(self._shared[low] >= self._shared[high], low, high)
        return (
            np.stack([self._wider_from[boundary], self._wider_to[boundary]]),
            self._shared[boundary],
        )


def build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each 0 terminates a text and is treated as a unique sentinel, so the number of passes is
    logarithmic in the length of the longest text. The last symbol must be 0.
    """
    sentinel_counts = np.cumsum(text == 0)
    ranks = np.where(text == 0, sentinel_counts, text + sentinel_counts[-1]).astype(
        np.int32
    )
    order, rank_levels = np.argsort(ranks), []
    while not rank_levels or ranks[order[-1]] < len(text):
        next_ranks = np.roll(ranks, -(1 << len(rank_levels)))
        rank_levels.append(ranks)
        sort_keys = (ranks.astype(np.int64) << 32 | next_ranks)[order]
        # Only ties are out of order, so a merge sort runs in near-linear time.
        permutation = np.argsort(sort_keys, kind="stable")
        order = order[permutation]
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(np.diff(sort_keys[permutation], prepend=0) != 0)
    left, right = order[:-1].copy(), order[1:].copy()
    for level, ranks in reversed(list(enumerate(rank_levels))):
        step = (ranks.take(left) == ranks.take(right)) * (1 << level)
        left += step
        right += step
    return order, left - order[:-1]


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior position.

    The first and last values must be smaller than all others.
    """
    previous = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    while len(pending):
        candidates = previous.take(pending)
        not_smaller = np.flatnonzero(values.take(candidates) >= values.take(pending))
        pending = pending.take(not_smaller)
        previous[pending] = previous.take(candidates.take(not_smaller))
    return previous


class _RangeMinimumTree:
    """A segment tree storing the minimum of each aligned power-of-two block of values."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[low, high)`` contains a value less than its threshold."""
        found = np.zeros(len(low), bool)
        active = np.flatnonzero(low < high)
        low, high = low[active], high[active]
        for minima in self._levels:
            if not len(active):
                break
            found[active] = hit = (
                np.minimum(minima[low], minima[high - 1]) < thresholds[active]
            )
            low, high = (low + 1) >> 1, high >> 1
            unresolved = np.flatnonzero(~hit & (low < high))
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return found
