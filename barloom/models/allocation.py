"""Long-only minimum-variance and maximum-Sharpe portfolio optimisation.

Both minimise variance per unit of reward, where the reward is constant for minimum variance and the
stock's mean return for maximum Sharpe. Stacking each stock's centred returns and its reward into a
column gives a non-negative least-squares problem with target (0, ..., 0, 1). The solution is then
normalised to sum to 1.

An optimum never needs more stocks than there are dates. Each task therefore solves a portfolio on a
bounded working set, Spark scores the remaining constituents against that solution, and the best
candidates enter the set until none can improve it. Typical portfolios fit entirely in the working
set and take a single pass.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.measures import annualized_volatility, sharpe_ratio
from barloom.functions.vectors import to_matrix
from barloom.models.least_squares import (
    EXACT_FIT_TOLERANCE,
    MIN_GAIN,
    solve_non_negative,
)
from barloom.operators.clients import aggregate_positions
from barloom.operators.portfolio_vectors import (
    compute_portfolio_pnl,
    join_portfolio_columns,
    join_return_vectors,
)
from barloom.operators.return_vectors import ReturnVectors
from barloom.plans.lineage import materialize, materialize_with_metrics

RewardFunction = Callable[[np.ndarray], np.ndarray]

# For rank limits up to 1,000, Spark keeps only each task's top rows before the window shuffle.
MAX_ENTERING_SYMBOLS = 500
# Roughly one session's return, which keeps the reward row on the same scale as the other rows.
_UNIT_REWARD = 0.01
_SOLUTION_SCHEMA = (
    "portfolio_id bigint, weights map<string, double>, mean double, spread double,"
    " residual array<double>, distance double, is_final boolean"
)


def min_variance_weights(
    holdings: DataFrame, vectors: ReturnVectors, entrants: int = MAX_ENTERING_SYMBOLS
) -> DataFrame:
    """Return each portfolio's minimum-variance weights, and optimal and equal-weight volatility."""
    constituents_df = _get_constituents(holdings, vectors)
    solutions_df = _optimize(constituents_df, vectors.sessions, _equal_reward, entrants)
    equal_weight_stddev = F.stddev_samp("gain") / F.max("exposure")
    equal_weight_df = (
        compute_portfolio_pnl(constituents_df.withColumn("exposure", F.lit(1.0)))
        .withColumn("gain", F.explode("gains"))
        .groupBy("portfolio_id")
        .agg(
            annualized_volatility(equal_weight_stddev).alias("equal_weight_volatility")
        )
    )
    volatility = annualized_volatility(F.col("spread")).alias("annualized_volatility")
    metrics_df = solutions_df.select("portfolio_id", "weights", volatility)
    return _join_constituent_weights(
        constituents_df, metrics_df.join(equal_weight_df, "portfolio_id")
    )


def max_sharpe_weights(
    holdings: DataFrame, vectors: ReturnVectors, entrants: int = MAX_ENTERING_SYMBOLS
) -> DataFrame:
    """Return each portfolio's maximum-Sharpe weights.

    Portfolios in which no constituent has a positive mean return are omitted.
    """
    constituents_df = _get_constituents(holdings, vectors)
    solutions_df = _optimize(constituents_df, vectors.sessions, _mean_reward, entrants)
    sharpe = sharpe_ratio(F.col("mean"), F.col("spread")).alias("sharpe_ratio")
    metrics_df = solutions_df.filter(F.size("weights") > 0).select(
        "portfolio_id", "weights", sharpe
    )
    return _join_constituent_weights(constituents_df, metrics_df)


def _equal_reward(returns: np.ndarray) -> np.ndarray:
    return np.full(len(returns), _UNIT_REWARD)


def _mean_reward(returns: np.ndarray) -> np.ndarray:
    return returns.mean(axis=1)


def _get_constituents(holdings: DataFrame, vectors: ReturnVectors) -> DataFrame:
    return materialize(
        join_return_vectors(
            aggregate_positions(holdings).select("portfolio_id", "symbol"), vectors
        )
    )


def _join_constituent_weights(
    constituents_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    weight = F.coalesce(F.col("weights")[F.col("symbol")], F.lit(0.0)).alias("weight")
    metric_cols = [
        name for name in metrics_df.columns if name not in ("portfolio_id", "weights")
    ]
    joined_df = join_portfolio_columns(constituents_df.drop("returns"), metrics_df)
    return joined_df.select("portfolio_id", "symbol", weight, *metric_cols)


def _optimize(
    constituents_df: DataFrame, sessions: int, reward_fn: RewardFunction, entrants: int
) -> DataFrame:
    """Return one row per portfolio with its optimal non-zero ``weights``.

    ``mean`` and ``spread`` are the mean and standard deviation of the resulting portfolio returns.
    """

    def solve(working_set: pa.Table) -> pa.Table:
        return _solve_portfolio(working_set, sessions, reward_fn, entrants)

    @F.arrow_udf("double")
    def score_candidates(returns: pa.Array, residual: pa.Array) -> pa.Array:
        design_matrix = _build_design_matrix(to_matrix(returns, sessions), reward_fn)
        residuals = to_matrix(residual, sessions + 1)
        norm_products = np.linalg.norm(design_matrix, axis=1) * np.linalg.norm(
            residuals, axis=1
        )
        return pa.array((design_matrix * residuals).sum(axis=1) / norm_products)

    is_held = F.col("is_held")
    rank_window = Window.partitionBy("portfolio_id").orderBy(F.desc("gain"), "symbol")
    scored_df = constituents_df.withColumns(
        {"is_held": F.lit(False), "gain": F.lit(1.0), "distance": F.lit(math.inf)}
    )
    converged_dfs = []
    while True:
        entering_df = (
            scored_df.filter(~is_held & (F.col("gain") > MIN_GAIN))
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") <= entrants)
            .drop("place")
        )
        working_sets = entering_df.union(scored_df.filter(is_held)).groupBy(
            "portfolio_id"
        )
        solutions_df, progress = materialize_with_metrics(
            working_sets.applyInArrow(solve, _SOLUTION_SCHEMA),
            unfinished=F.count_if(~F.col("is_final")),
        )
        converged_dfs.append(solutions_df.filter("is_final"))
        if not progress["unfinished"]:
            return reduce(DataFrame.union, converged_dfs)
        scored_df = materialize(
            join_portfolio_columns(
                constituents_df, solutions_df.filter("not is_final")
            ).select(
                *constituents_df.columns,
                F.map_contains_key("weights", F.col("symbol")).alias("is_held"),
                score_candidates("returns", "residual").alias("gain"),
                "distance",
            )
        )


def _build_design_matrix(returns: np.ndarray, reward_fn: RewardFunction) -> np.ndarray:
    """Build one row per stock: its centred returns, followed by its reward.

    The returns are scaled so that their norm equals the stock's standard deviation.
    """
    centred = returns - returns.mean(axis=1, keepdims=True)
    return np.column_stack(
        [centred / math.sqrt(returns.shape[1] - 1), reward_fn(returns)]
    )


def _solve_portfolio(
    working_set: pa.Table, sessions: int, reward_fn: RewardFunction, entrants: int
) -> pa.Table:
    working_set = working_set.sort_by("symbol")
    returns = to_matrix(working_set["returns"], sessions)
    design_matrix = _build_design_matrix(returns, reward_fn).T
    target = np.append(np.zeros(sessions), 1.0)
    coefficients = solve_non_negative(design_matrix, target)
    residual = target - design_matrix @ coefficients
    residual_norm = np.linalg.norm(residual)
    previous_norm = working_set["distance"][0].as_py()

    held_indices = np.flatnonzero(coefficients)
    weights = coefficients[held_indices] / coefficients.sum()
    portfolio_returns = weights @ returns[held_indices]
    has_all_constituents = math.isinf(previous_norm) and working_set.num_rows < entrants
    symbols = working_set["symbol"].take(held_indices).combine_chunks()
    return pa.table(
        {
            "portfolio_id": working_set["portfolio_id"][:1],
            "weights": pa.MapArray.from_arrays(
                [0, len(held_indices)], symbols, weights
            ),
            "mean": [portfolio_returns.mean()],
            "spread": [(portfolio_returns - portfolio_returns[0]).std(ddof=1)],
            "residual": [residual],
            "distance": [residual_norm],
            "is_final": [
                has_all_constituents
                or not EXACT_FIT_TOLERANCE < residual_norm < previous_norm
            ],
        }
    )
