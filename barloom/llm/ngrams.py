"""Hashed word and character n-gram features, used by both quality models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.batches import iter_block_slices
from barloom.llm.words import Words, counts_to_offsets, mix64

_BUCKET_BITS = 18
NUM_BUCKETS = 1 << _BUCKET_BITS

_CHARACTER_ORDERS = (2, 3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A word that repeats the previous word also adds its byte length to this bucket. Otherwise the
# models would have to learn consecutive repetition separately for each word.
_REPEATED_WORD_BUCKET = 0

# Sparse feature vector for one text: bucket indices and their relative n-gram frequencies.
NgramBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramShares:
    """Sparse text-by-bucket frequency matrix for one block. Each non-empty row sums to 1."""

    texts: int
    rows: np.ndarray
    buckets: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "NgramShares":
        if len(texts) > 1 << 32 - _BUCKET_BITS:
            raise ValueError("too many texts for one matrix; take them in blocks")
        words = Words.of(texts)
        flat_indices = np.sort(
            np.concatenate(
                [*_word_ngram_indices(words), *_char_ngram_indices(texts, words)]
            )
        )
        is_run_start = np.ones(len(flat_indices), bool)
        is_run_start[1:] = flat_indices[1:] != flat_indices[:-1]
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=len(flat_indices)).astype(np.float32)
        row_starts = np.searchsorted(
            flat_indices, np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS
        )
        row_totals = np.diff(row_starts, append=len(flat_indices)).astype(np.float32)
        flat_indices = flat_indices[run_starts]
        rows = (flat_indices >> _BUCKET_BITS).astype(np.intp)
        return cls(
            len(texts),
            rows,
            flat_indices & (NUM_BUCKETS - 1),
            counts / row_totals[rows],
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per nonzero matrix entry."""
        return np.bincount(self.rows, values, self.texts)


def build_ngram_bags(texts: pa.Array) -> list[NgramBag]:
    """Return a separate bag of n-grams for each text, for use in training."""
    bags = []
    for block in iter_block_slices(texts):
        matrix = NgramShares.of(texts[block])
        split_points = np.searchsorted(matrix.rows, np.arange(1, matrix.texts))
        bags += zip(
            np.split(matrix.buckets, split_points),
            np.split(matrix.shares, split_points),
            strict=True,
        )
    return bags


def _word_ngram_indices(words: Words) -> Iterator[np.ndarray]:
    def pack_indices(rows: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
        return rows.astype(np.uint32) << _BUCKET_BITS | np.uint32(buckets)

    hashes = words.hashes()
    bucket_shift = 64 - _BUCKET_BITS
    yield pack_indices(words.windows(1)[0], hashes >> bucket_shift)
    rows, bigram_starts = words.windows(2)
    left_hashes = hashes[bigram_starts]
    right_hashes = hashes[bigram_starts + 1]
    yield pack_indices(rows, (mix64(left_hashes) + right_hashes) >> bucket_shift)
    repeated_bytes = (words.ends - words.starts)[bigram_starts] * (
        left_hashes == right_hashes
    )
    yield pack_indices(np.repeat(rows, repeated_bytes), _REPEATED_WORD_BUCKET)


def _char_ngram_indices(texts: pa.Array, words: Words) -> Iterator[np.ndarray]:
    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy() + 1
    ends = counts_to_offsets(lengths)[1:]
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, lengths
    )
    hashes = code_points * _HASH_MULTIPLIER
    in_bounds = np.ones(len(code_points), bool)
    for order in range(2, max(_CHARACTER_ORDERS) + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[order - 1 :]
        ) * _HASH_MULTIPLIER
        in_bounds[np.maximum(ends - order + 1, 0)] = False
        if order in _CHARACTER_ORDERS:
            yield (row_offsets[: len(hashes)] | hashes >> 32 - _BUCKET_BITS)[
                in_bounds[: len(hashes)]
            ]
