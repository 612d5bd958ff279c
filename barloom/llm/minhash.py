"""Shingle sets, their circulant MinHash signatures, and their exact comparison, inside a task.

The signatures are those of Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant
Permutation" (2022).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.batches import iter_run_slices, iter_text_blocks, rebatch_by_key
from barloom.llm.words import (
    RollingHash,
    Words,
    counts_to_offsets,
    concat_ranges,
    mix64,
)

_UNIVERSE_SIZE = 1 << 20
# Working arrays of this many rows or columns stay in the processor's cache.
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class SimilaritySettings:
    """When two texts count as near copies, and how surely their signatures must meet.

    A pair right at the Jaccard ``threshold`` shares no band with a chance of ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def bands(self) -> int:
        """The fewest bands that meet the miss rate."""
        differs = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(self.miss_rate) / math.log(differs)) if differs else 1

    def is_reached(self, shared, one_size, other_size):
        """Whether so many shared shingles link two sets. Exact, on arrays and columns alike."""
        part, whole = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return whole * shared >= part * (one_size + other_size - shared)


class CirculantMinHash:
    """One permutation scatters a set; each circular shift of a second one gives a coordinate."""

    def __init__(self, coordinates: int, seed: int):
        random = np.random.default_rng(seed)
        self._scatter = random.permutation(np.arange(_UNIVERSE_SIZE, dtype=np.uint32))
        shifted = random.permutation(np.arange(_UNIVERSE_SIZE, dtype=np.uint32))
        wrapped = np.concatenate([shifted, shifted[: coordinates - 1]])
        self._shifts = np.lib.stride_tricks.sliding_window_view(wrapped, coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The lowest value that the set takes under each shift."""
        places = self._scatter[shingles % _UNIVERSE_SIZE]
        lowest = np.full(self._shifts.shape[1], _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(places), _SHINGLE_BATCH_SIZE):
            values = self._shifts[places[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(lowest, values.min(axis=0), out=lowest)
        return lowest


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's runs of words, with A-Z in lower case.

    A text with fewer than ``width`` words has them as its one shingle; one without words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    lengths = words.counts()
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, width), counts)
    sets = []
    for own in np.split(
        RollingHash(words.hashes())(starts, ends), counts_to_offsets(counts)[1:-1]
    ):
        own.sort()
        sets.append(np.concatenate([own[:1], own[1:][own[1:] != own[:-1]]]))
    return sets


def sketches(
    batches: Iterable[pa.RecordBatch], settings: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by ``n_shingles``, a 128-bit ``set_hash`` and one hash per band."""
    shape = (settings.bands, settings.band_rows)
    minhash = CirculantMinHash(math.prod(shape), settings.seed)
    factors = mix64(np.arange(1, math.prod(shape) + 1, dtype=np.uint64)) | 1
    for block in iter_text_blocks(batches):
        sets = build_shingle_sets(block["text"], settings.shingle_words)
        signatures = np.stack([minhash.signature(own) for own in sets])
        bands = (signatures * factors).reshape(-1, *shape).sum(axis=2).view(np.int64)
        digests = [blake2b(own, digest_size=16).digest() for own in sets]
        yield (
            block.drop_columns("text")
            .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
            .append_column("set_hash", pa.array(digests))
            .append_column("bands", pa.array(list(bands)))
        )


def shingle_lists(texts: pa.Array, width: int) -> dict[str, pa.Array]:
    """The sets as the column ``shingles``."""
    sets = [own.view(np.int64) for own in build_shingle_sets(texts, width)]
    return {"shingles": pa.array(sets, pa.list_(pa.int64()))}


def tile_links(
    batches: Iterable[pa.RecordBatch], settings: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Compare the full sets in each ``tile``, and tie each ``node`` to the lowest it is linked to.

    Links are followed through the tile, which therefore gives fewer rows than it has texts.
    """
    for batch in rebatch_by_key(batches, "tile"):
        sets = build_shingle_sets(batch["text"], settings.shingle_words)
        ids = batch["node"].to_numpy()
        lowest = ids.copy()
        for tile in iter_run_slices(batch["tile"].to_numpy()):
            sizes = np.array([len(own) for own in sets[tile]])
            linked = settings.is_reached(
                _count_intersections(sets[tile]), sizes[:, None], sizes
            )
            labels = lowest[tile]
            while (
                (passed := np.where(linked, labels, labels[:, None]).min(1)) < labels
            ).any():
                np.minimum(labels, passed, out=labels)
        yield pa.record_batch({"node": ids, "root": lowest}).filter(lowest < ids)


def _count_intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many shingles any two different sets share."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    owners = np.repeat(np.arange(len(sets)), [len(own) for own in sets])[order]
    same = np.diff(shingles[order]) == 0
    repeats = np.append(False, same)
    repeated = np.append(same, False)
    shared = repeats | repeated
    owners = owners[shared]
    columns = np.cumsum(~repeats[shared]) - 1
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for part in iter_run_slices(columns // _COLUMN_BATCH_SIZE):
        places = columns[part] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((len(sets), places[-1] + 1), np.float32)
        incidence[owners[part], places] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
