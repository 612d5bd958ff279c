"""Vectorised tokenisation and hashing of text batches, directly on their Arrow buffers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio, and the multipliers of the SplitMix64 finaliser.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``counts`` with a leading 0, so the result is one entry longer."""
    return np.cumulative_sum(counts, include_initial=True)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values between consecutive bounds."""
    return np.diff(counts_to_offsets(values)[bounds])


def interval_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any interval."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    bounds = counts_to_offsets(chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(starts), chunk_counts)
    chunks = uint64_view[np.repeat(starts, chunk_counts) + 8 * chunk_indices]
    chunks[bounds[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    sums = segment_sums(
        mix64(chunks + (chunk_indices + 1).view(np.uint64) * _GOLDEN_GAMMA), bounds
    )
    return sums + lengths.view(np.uint64)


class RollingHash:
    """Constant-time, position-independent hashing of any slice of a sequence of word hashes."""

    def __init__(self, hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes), base, np.uint64))

        self._sums = counts_to_offsets(hashes * compute_powers(_GOLDEN_GAMMA))
        self._inverse_powers = compute_powers(pow(_GOLDEN_GAMMA, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised on ASCII whitespace. Null texts have no words.

    ``data`` holds the UTF-8 bytes of the texts, each terminated by a line feed. Text ``i`` starts
    at ``text_bounds[i]``, and its word indices range from ``bounds[i]`` to ``bounds[i + 1]``.
    Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        text_bounds = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2], np.uint8, text_bounds[-1])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )
