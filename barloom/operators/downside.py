"""Downside risk metrics: drawdowns, value-at-risk (VaR) breaches and return quantiles."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.groupings import sector_or_unknown, trade_year
from barloom.functions.measures import TOLERANCE, exceeds
from barloom.functions.windows import SYMBOL_WINDOW
from barloom.operators.cleaning import filter_known_returns
from barloom.plans.histories import map_symbol_histories
from barloom.settings import SESSIONS_PER_YEAR

_BREACH_TOLERANCE = 1e-12


def compute_max_drawdowns(adjusted_bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum ``adj_close`` drawdown with peak, trough and recovery dates."""
    price = F.col("adj_close")
    trade_date = F.col("trade_date")
    drawdown = F.col("drawdown")
    raw_drawdown = 1 - price / F.max(price).over(SYMBOL_WINDOW.so_far())
    at_peak = drawdown == 0
    is_trough = ~at_peak & ~exceeds(F.col("max_drawdown"), drawdown)
    bar_no = F.col("bar_no")
    trough_date = F.col("trough_date")
    return (
        adjusted_bars.withColumns(
            {
                "drawdown": F.when(raw_drawdown >= TOLERANCE, raw_drawdown).otherwise(
                    0.0
                ),
                "bar_no": SYMBOL_WINDOW.number(),
            }
        )
        .withColumns(
            {
                "max_drawdown": F.max(drawdown).over(SYMBOL_WINDOW.whole()),
                "underwater": bar_no
                - F.max(F.when(at_peak, bar_no)).over(SYMBOL_WINDOW.so_far()),
            }
        )
        .withColumn(
            "trough_date",
            F.min(F.when(is_trough, trade_date)).over(SYMBOL_WINDOW.whole()),
        )
        .groupBy("symbol")
        .agg(
            F.max(drawdown).alias("max_drawdown"),
            F.max(F.when(at_peak & (trade_date < trough_date), trade_date)).alias(
                "peak_date"
            ),
            F.max(trough_date).alias("trough_date"),
            F.min(F.when(at_peak & (trade_date > trough_date), trade_date)).alias(
                "recovery_date"
            ),
            F.max_by(drawdown, trade_date).alias("current_drawdown"),
            F.max("underwater").cast("bigint").alias("longest_underwater"),
        )
    )


def count_var_breaches(
    bars: DataFrame, period: int = SESSIONS_PER_YEAR, confidence: int = 99
) -> DataFrame:
    """Count the returns below the rolling historical VaR threshold per symbol and year.

    The threshold is the ``100 - confidence`` percentile of the preceding ``period`` returns,
    without interpolation: by default the third lowest of 252.
    """
    if not 0 < confidence < 100:
        raise ValueError("confidence is a percentage between 0 and 100")
    rank = (period * (100 - confidence) - 1) // 100

    def compute_var_thresholds(returns: np.ndarray) -> tuple[np.ndarray]:
        thresholds = np.full(len(returns), np.nan)
        if len(returns) > period:
            windows = sliding_window_view(returns[:-1], period)
            thresholds[period:] = np.partition(windows, rank, axis=1)[:, rank]
        return (thresholds,)

    returns = filter_known_returns(bars).select("symbol", "trade_date", "daily_return")
    excess_loss = F.col("loss_limit") - F.col("daily_return")
    is_breach = excess_loss > _BREACH_TOLERANCE
    return (
        map_symbol_histories(
            returns, "daily_return", compute_var_thresholds, ["loss_limit"]
        )
        .filter(F.col("loss_limit").isNotNull())
        .groupBy("symbol", trade_year())
        .agg(
            F.count("*").alias("tested"),
            F.count_if(is_breach).alias("breaches"),
            F.avg(is_breach.cast("int")).alias("breach_rate"),
            (0.0 - F.avg("loss_limit")).alias("avg_value_at_risk"),
            F.max(F.when(is_breach, excess_loss)).alias("worst_excess"),
        )
    )


def estimate_return_quantiles(
    bars: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate return percentiles by sector and year, with rank error at most ``1 / accuracy``.

    Only mergeable sketches are shuffled, not the raw values, so a group can be of any size.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        filter_known_returns(bars)
        .groupBy(sector_or_unknown(), trade_year())
        .agg(
            F.count("*").alias("observations"),
            F.lit(list(percentiles)).alias("level"),
            F.percentile_approx("daily_return", probabilities, accuracy).alias(
                "return_quantile"
            ),
        )
        .withColumn("point", F.explode(F.arrays_zip("level", "return_quantile")))
        .select(
            "sector",
            "trade_year",
            "point.level",
            "observations",
            "point.return_quantile",
        )
    )
