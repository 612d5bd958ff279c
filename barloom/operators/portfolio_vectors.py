"""Per-session P&L and risk contributions of client portfolios, computed from return vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.measures import annualized_volatility
from barloom.functions.vectors import to_matrix
from barloom.operators.return_vectors import ReturnVectors
from barloom.plans.joins import salted_join
from barloom.plans.lineage import materialize

_VECTORS_PER_SALT = 5_000
_SESSIONS_PER_SLICE = 21


def join_return_vectors(
    positions: DataFrame, vectors: ReturnVectors, how: str = "inner"
) -> DataFrame:
    """Join positions to the return vector of their symbol."""
    return salted_join(
        positions,
        vectors.rows,
        ["symbol"],
        spread_by="portfolio_id",
        how=how,
        rows_per_lane=_VECTORS_PER_SALT,
    )


def join_portfolio_columns(positions: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Join positions to their portfolio-level columns, which may contain vectors."""
    return salted_join(
        positions,
        portfolios,
        ["portfolio_id"],
        spread_by="symbol",
        rows_per_lane=_VECTORS_PER_SALT,
    )


def compute_portfolio_pnl(positions: DataFrame) -> DataFrame:
    """Compute each portfolio's total ``exposure`` and ``gains``, the sum of exposure times returns.

    Vectors are summed with one row per slice and one column per session. Spark partially aggregates
    these sums before the shuffle, so a portfolio can have any number of positions. A null exposure
    is treated as 0, so every portfolio has a P&L value for every session.
    """
    slice_starts = F.expr(f"sequence(0, size(returns) - 1, {_SESSIONS_PER_SLICE})")
    sum_exprs = (
        f"sum(exposure * get(returns, start + {offset}))"
        for offset in range(_SESSIONS_PER_SLICE)
    )
    slices = F.sort_array(F.collect_list(F.struct("start", "sums")))
    return (
        positions.withColumn("exposure", F.coalesce("exposure", F.lit(0.0)))
        .withColumn("start", F.explode(slice_starts))
        .groupBy("portfolio_id", "start")
        .agg(
            F.sum("exposure").alias("exposure"),
            F.expr(f"array({', '.join(sum_exprs)}) as sums"),
        )
        .groupBy("portfolio_id")
        .agg(
            F.max("exposure").alias("exposure"),
            F.array_compact(F.flatten(slices["sums"])).alias("gains"),
        )
    )


def compute_risk_contributions(
    exposures: DataFrame, vectors: ReturnVectors
) -> DataFrame:
    """Compute each position's contribution to annualised portfolio volatility, in currency units.

    A contribution is the position's covariance with the portfolio divided by the portfolio's
    standard deviation, so contributions sum to the total and no pairwise join is needed. Hedges
    contribute negatively. A position without a return vector is treated as having zero returns and
    contributes 0; one without a price has null metrics.
    """
    num_sessions = max(vectors.sessions, 1)

    @F.arrow_udf("double")
    def covariance(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (_center_rows(to_matrix(array, num_sessions)) for array in (left, right))
        return pa.array((x * y).sum(axis=1) / max(num_sessions - 1, 1))

    returns = F.coalesce("returns", F.array_repeat(F.lit(0.0), num_sessions))
    positions = materialize(
        join_return_vectors(exposures, vectors, "left").withColumn("returns", returns)
    )
    moments = {
        "shared": F.col("exposure") * covariance("returns", "gains"),
        "variance": covariance("gains", "gains"),
    }
    contribution = F.when(F.col("shared") == 0, 0.0).otherwise(
        F.try_divide("shared", F.sqrt("variance"))
    )
    return (
        join_portfolio_columns(
            positions, compute_portfolio_pnl(positions).drop("exposure")
        )
        .withColumns(moments)
        .select(
            "portfolio_id",
            "symbol",
            F.col("exposure").alias("market_value"),
            annualized_volatility(contribution).alias("risk_contribution"),
            F.try_divide("shared", "variance").alias("risk_share"),
        )
    )


def _center_rows(matrix: np.ndarray) -> np.ndarray:
    """Subtract the mean from each row. Constant rows become exactly 0."""
    shifted = matrix - matrix[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)
