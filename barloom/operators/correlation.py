"""Pairwise stock correlations within each industry, and clusters of highly correlated stocks."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.plans.components import find_connected_components
from barloom.plans.joins import salted_join
from barloom.plans.lineage import materialize
from barloom.plans.tiles import Tile, map_tiles
from barloom.schemas import UNKNOWN

_SERIES_PER_BLOCK = 256
# Below this fraction of the sum of squares, a variance computed from matrix products is dominated
# by rounding error (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-6


class _PairStatistics(NamedTuple):
    """Pairwise statistics for a tile, as matrices.

    ``valid`` masks the pairs that are assigned to this tile and have a defined correlation.
    """

    sessions: np.ndarray
    covariance: np.ndarray
    correlation: np.ndarray
    valid: np.ndarray


def compute_industry_correlations(
    bars: DataFrame, min_sessions: int = 50, block_size: int = _SERIES_PER_BLOCK
) -> DataFrame:
    """Compute each industry's correlation matrix, using the overlapping dates of each pair.

    The output grows quadratically with industry size, but the number of shuffled rows does not.
    """

    def correlate_tile(tile: Tile) -> pa.Table:
        statistics = _compute_pair_statistics(tile, min_sessions)
        indices = np.nonzero(statistics.valid)
        return pa.table(
            {
                "industry": tile.left["industry"].take(indices[0]),
                **tile.symbol_pairs(*indices),
                "sessions": statistics.sessions[indices].astype(np.int64),
                "covariance": statistics.covariance[indices],
                "correlation": statistics.correlation[indices],
            }
        )

    schema = (
        "industry string, symbol_a string, symbol_b string,"
        " sessions bigint, covariance double, correlation double"
    )
    return _map_industries(
        _collect_return_histories(bars),
        correlate_tile,
        schema,
        min_sessions,
        block_size,
    )


def find_correlation_clusters(
    bars: DataFrame,
    threshold: float = 0.7,
    min_sessions: int = 50,
    block_size: int = _SERIES_PER_BLOCK,
) -> DataFrame:
    """Cluster each industry's stocks into the connected components of their correlation graph.

    Two stocks share an edge if their correlation is at least ``threshold``. Each tile emits one row
    per connected stock, with its degree and its component root within the tile. The edges, which
    may include nearly all pairs, are never shuffled.
    """

    def find_local_components(tile: Tile) -> pa.Table:
        statistics = _compute_pair_statistics(tile, min_sessions)
        return _summarize_tile_edges(
            tile, statistics.valid & (statistics.correlation >= threshold)
        )

    histories = _collect_return_histories(bars)
    schema = "symbol string, local_root string, links bigint"
    local_components = materialize(
        _map_industries(
            histories, find_local_components, schema, min_sessions, block_size
        )
    )
    roots = find_connected_components(
        local_components.select("symbol", "local_root")
    ).toDF("symbol", "root")
    members = materialize(
        histories.select("symbol", F.lit(0).alias("links"))
        .union(local_components.select("symbol", "links"))
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.coalesce(F.min("root"), "symbol").alias("cluster_symbol"),
            F.sum("links").alias("links"),
        )
    )
    cluster_sizes = members.groupBy("cluster_symbol").agg(
        F.count("*").alias("cluster_size")
    )
    members_with_size = salted_join(
        members, cluster_sizes, ["cluster_symbol"], spread_by="symbol"
    )
    return members_with_size.select("symbol", "cluster_symbol", "cluster_size", "links")


def _collect_return_histories(bars: DataFrame) -> DataFrame:
    """Return one row per symbol with its latest industry and arrays of its days and returns."""
    returns = F.col("daily_return")
    point = F.when(
        returns.isNotNull(), F.struct(F.unix_date("trade_date").alias("day"), returns)
    )
    return materialize(
        bars.groupBy("symbol")
        .agg(
            F.max_by("industry", "trade_date").alias("industry"),
            F.collect_list(point).alias("points"),
        )
        .selectExpr(
            "symbol", "industry", "points.day as days", "points.daily_return as returns"
        )
    )


def _map_industries(
    histories: DataFrame,
    tile_func: Callable[[Tile], pa.Table],
    schema: str,
    min_sessions: int,
    block_size: int,
) -> DataFrame:
    eligible = histories.filter(
        (F.col("industry") != UNKNOWN) & (F.size("days") >= min_sessions)
    )
    return map_tiles(eligible, ["industry"], tile_func, schema, block_size)


def _align_returns(block: pa.Table, all_days: np.ndarray) -> np.ndarray:
    """Pivot a block's returns into a symbols-by-``all_days`` matrix, with NaN where missing."""
    days = block["days"].combine_chunks()
    matrix = np.full((block.num_rows, len(all_days)), np.nan)
    rows = pc.list_parent_indices(days).to_numpy()
    columns = np.searchsorted(all_days, days.flatten().to_numpy())
    matrix[rows, columns] = pc.list_flatten(block["returns"]).to_numpy()
    return matrix


def _compute_pair_statistics(tile: Tile, min_sessions: int) -> _PairStatistics:
    """Compute each pair's statistics over its overlapping days, using masked matrix products."""
    all_days = np.union1d(
        pc.list_flatten(tile.left["days"]), pc.list_flatten(tile.right["days"])
    )
    left = _align_returns(tile.left, all_days)
    right = _align_returns(tile.right, all_days)
    mask_x, mask_y = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )

    sessions = mask_x @ mask_y.T
    eligible = tile.owned & (sessions >= max(min_sessions, 2))
    count = np.where(eligible, sessions, np.nan)
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_xx = (x * x) @ mask_y.T
    sum_yy = mask_x @ (y * y).T
    sxx = sum_xx - sum_x**2 / count
    syy = sum_yy - sum_y**2 / count
    sxy = x @ y.T - sum_x * sum_y / count

    unstable = (sxx <= _CANCELLATION_THRESHOLD * sum_xx) | (
        syy <= _CANCELLATION_THRESHOLD * sum_yy
    )
    for i in np.flatnonzero(unstable.any(axis=1)):
        indices = i, unstable[i]
        exact_moments = _compute_exact_moments(left[i], right[unstable[i]])
        sxx[indices], syy[indices], sxy[indices] = exact_moments

    valid = eligible & (sxx > 0) & (syy > 0)
    correlation = sxy / np.sqrt(np.where(valid, sxx * syy, np.nan))
    return _PairStatistics(
        sessions, sxy / (count - 1), np.clip(correlation, -1, 1), valid
    )


def _compute_exact_moments(
    series: np.ndarray, other_series: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute two-pass sums of squares and cross products, exactly 0 for a constant series."""
    overlap = np.isfinite(series) & np.isfinite(other_series)

    def demean(values: np.ndarray) -> np.ndarray:
        values = np.where(overlap, values, np.nan)
        values = values - np.nanmin(values, axis=1, keepdims=True)
        return np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))

    x, y = demean(series), demean(other_series)
    return (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)


def _summarize_tile_edges(tile: Tile, adjacency: np.ndarray) -> pa.Table:
    """Return each connected symbol's degree and the lowest symbol in its tile-local component."""
    names = np.concatenate(
        [block["symbol"].to_numpy() for block in (tile.left, tile.right)]
    )
    symbols, node_ids = np.unique(names, return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    endpoints = node_ids[rows], node_ids[tile.left.num_rows + columns]
    nodes = np.concatenate(endpoints)
    neighbours = np.concatenate(endpoints[::-1])

    roots = np.arange(len(symbols))
    while (roots[nodes] != roots[neighbours]).any():
        np.minimum.at(roots, nodes, roots[neighbours])
        roots = roots[roots]

    degrees = np.bincount(nodes, minlength=len(symbols))
    summary = {
        "symbol": pa.array(symbols, pa.string()),
        "local_root": pa.array(symbols[roots], pa.string()),
        "links": degrees,
    }
    return pa.table(summary).filter(degrees > 0)
