"""Find highly correlated stocks with locality-sensitive hashing (LSH), avoiding a cross join.

Two unit vectors at an angle t fall on different sides of a random hyperplane with probability t/pi
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). A symbol's signature
has one bit for each of 512 hyperplanes, and a band is a subset of those bits. Only signatures are
shuffled to the band buckets. Full vectors are joined back for the few pairs whose signatures are
close in Hamming distance.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.vectors import to_matrix, normalize_rows
from barloom.operators.return_vectors import ReturnVectors
from barloom.plans.joins import salted_join
from barloom.plans.lineage import materialize
from barloom.plans.tiles import Tile, map_tiles

_SIGNATURE_WORDS = 8
_NUM_HYPERPLANES = 64 * _SIGNATURE_WORDS
_BAND_BITS = range(8, 41)
_SERIES_PER_BLOCK = 1_024


@dataclass(frozen=True)
class Banding:
    """LSH parameters: number of ``bands``, ``bits`` per band and maximum Hamming distance."""

    bands: int
    bits: int
    max_distance: int

    @classmethod
    def for_search(
        cls,
        sample: np.ndarray,
        series: int,
        bucket_series: int,
        threshold: float,
        miss_rate: float,
    ) -> "Banding":
        """Choose enough bits for the target bucket size and enough bands to meet the miss rate.

        Stocks move with the market, so bucket sizes are heavily skewed. The per-bit collision
        probability of unrelated series is therefore estimated from a ``sample`` of unit vectors.
        """
        correlations = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
        below_threshold = np.append(correlations[correlations < threshold], 0)
        collision_probs = 1 - np.arccos(np.maximum(below_threshold, -1)) / math.pi
        feasible_bits = (
            n
            for n in _BAND_BITS
            if series * np.mean(collision_probs**n) <= bucket_series
        )
        bits = next(feasible_bits, _BAND_BITS[-1])

        # For a pair at the threshold: P(Hamming distance) and P(band mismatch | distance).
        flip_prob = math.acos(threshold) / math.pi
        distances = range(_NUM_HYPERPLANES + 1)
        distance_probs = [
            math.comb(_NUM_HYPERPLANES, d)
            * flip_prob**d
            * (1 - flip_prob) ** (_NUM_HYPERPLANES - d)
            for d in distances
        ]
        mismatch_probs = [
            1
            - math.comb(_NUM_HYPERPLANES - d, bits) / math.comb(_NUM_HYPERPLANES, bits)
            for d in distances
        ]
        bands = next(
            n
            for n in count(1)
            if np.power(mismatch_probs, n) @ distance_probs <= miss_rate / 2
        )
        return cls(
            bands,
            bits,
            int(np.searchsorted(np.cumsum(distance_probs), 1 - miss_rate / 2)),
        )

    def masks(self, seed: int) -> np.ndarray:
        """Return one packed bitmask per band, selecting that band's signature bits."""
        band_bits = np.tile(np.arange(_NUM_HYPERPLANES) < self.bits, (self.bands, 1))
        return _pack_bits(np.random.default_rng(seed).permuted(band_bits, axis=1))


def find_correlated_pairs(
    vectors: ReturnVectors,
    threshold: float = 0.9,
    miss_rate: float = 0.005,
    bucket_series: int = 256,
    sample_size: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Return the pairs of symbols whose returns have a correlation of at least ``threshold``.

    Every returned pair is verified exactly. The false negative rate is ``miss_rate`` at the
    threshold and much lower for more correlated pairs. The sample is only used to size the bands.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss rate must lie strictly between 0 and 1")
    vectors_df = materialize(vectors.varying())
    sessions = vectors.sessions
    sampled_symbols_df = (
        vectors_df.orderBy(F.xxhash64("symbol")).limit(sample_size).select("symbol")
    )
    sample = vectors_df.join(F.broadcast(sampled_symbols_df), "symbol").toArrow()[
        "returns"
    ]
    sample = normalize_rows(to_matrix(sample, max(sessions, 1)))
    banding = Banding.for_search(
        sample, vectors_df.count(), bucket_series, threshold, miss_rate
    )

    @F.arrow_udf("double")
    def compute_correlation(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (
            normalize_rows(to_matrix(returns, sessions)) for returns in (left, right)
        )
        return pa.array(np.minimum((x * y).sum(axis=1), 1.0))

    pairs_df = candidate_pairs(ReturnVectors(vectors_df, sessions), banding, seed)
    for side, other_side in (("a", "b"), ("b", "a")):
        lookup_df = vectors_df.toDF(f"symbol_{side}", f"returns_{side}")
        pairs_df = salted_join(
            materialize(pairs_df),
            lookup_df,
            [f"symbol_{side}"],
            spread_by=f"symbol_{other_side}",
        )
    exact_correlation = compute_correlation("returns_a", "returns_b").alias(
        "correlation"
    )
    correlations_df = materialize(
        pairs_df.select("symbol_a", "symbol_b", exact_correlation)
    )
    return correlations_df.filter(F.col("correlation") >= threshold)


def candidate_pairs(
    vectors: ReturnVectors, banding: Banding, seed: int = 0
) -> DataFrame:
    """Return the distinct pairs that collide in a band and are within the max Hamming distance."""
    sessions = vectors.sessions
    masks = banding.masks(seed)

    @F.arrow_udf("signature array<bigint>, buckets array<bigint>")
    def compute_sketch(returns: pa.Array) -> pa.Array:
        rng = np.random.default_rng(seed)
        hyperplanes = rng.standard_normal((sessions, _NUM_HYPERPLANES))
        signature_bits = normalize_rows(to_matrix(returns, sessions)) @ hyperplanes > 0
        unpacked_masks = np.unpackbits(masks.view(np.uint8), axis=1).view(bool)
        buckets = [
            signature_bits[:, mask] @ (1 << np.arange(banding.bits))
            for mask in unpacked_masks
        ]
        columns = [
            pa.array(list(matrix))
            for matrix in (_pack_bits(signature_bits), np.column_stack(buckets))
        ]
        return pa.StructArray.from_arrays(columns, ["signature", "buckets"])

    def find_tile_candidates(tile: Tile) -> pa.Table:
        left, right = (
            to_matrix(block["signature"], _SIGNATURE_WORDS)
            for block in (tile.left, tile.right)
        )
        distances = np.zeros(tile.owned.shape, np.uint16)
        for left_word, right_word in zip(
            left.view(np.uint64).T, right.view(np.uint64).T, strict=True
        ):
            distances += np.bitwise_count(left_word[:, None] ^ right_word)
        left_idx, right_idx = np.nonzero(
            tile.owned & (distances <= banding.max_distance)
        )
        # Emit each pair only for the first band it collides in, so no deduplication is needed.
        for earlier_mask in (
            masks[: tile.left["band"][0].as_py()] if len(left_idx) else ()
        ):
            band_differs = ((left[left_idx] ^ right[right_idx]) & earlier_mask).any(
                axis=1
            )
            left_idx = left_idx[band_differs]
            right_idx = right_idx[band_differs]
        return pa.table(tile.symbol_pairs(left_idx, right_idx))

    sketches_df = materialize(
        vectors.rows.select("symbol", compute_sketch("returns").alias("sketch"))
    )
    bucketed_df = sketches_df.select(
        "symbol",
        "sketch.signature",
        F.posexplode("sketch.buckets").alias("band", "bucket"),
    )
    schema = "symbol_a string, symbol_b string"
    return map_tiles(
        bucketed_df, ["band", "bucket"], find_tile_candidates, schema, _SERIES_PER_BLOCK
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)
