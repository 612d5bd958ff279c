"""Indicators based on exponential moving averages (EMAs), which need a symbol's full history."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.signals import relative_strength_index
from barloom.plans.histories import map_symbol_histories


def compute_macd(
    bars: DataFrame,
    fast_period: int = 12,
    slow_period: int = 26,
    signal_period: int = 9,
) -> DataFrame:
    """Compute moving average convergence/divergence (MACD) for every clean bar.

    ``macd`` is the fast EMA of the close minus the slow EMA, ``macd_signal`` is the EMA of
    ``macd``, and ``macd_histogram`` is ``macd`` minus ``macd_signal``.
    """
    if not (0 < fast_period < slow_period and signal_period > 0):
        raise ValueError(
            "periods must be positive, and the fast one shorter than the slow one"
        )
    output_cols = [
        f"ema_{fast_period}",
        f"ema_{slow_period}",
        "macd",
        "macd_signal",
        "macd_histogram",
    ]

    def compute_macd_lines(closes: np.ndarray) -> tuple[np.ndarray, ...]:
        fast_ema, slow_ema = (
            _exponential_moving_average(closes, 2 / (period + 1))
            for period in (fast_period, slow_period)
        )
        macd_line = fast_ema - slow_ema
        signal_line = _exponential_moving_average(macd_line, 2 / (signal_period + 1))
        return fast_ema, slow_ema, macd_line, signal_line, macd_line - signal_line

    closes_df = bars.select("symbol", "trade_date", "close_price")
    return map_symbol_histories(
        closes_df, "close_price", compute_macd_lines, output_cols
    ).drop("close_price")


def compute_smoothed_rsi(technical_df: DataFrame, period: int = 14) -> DataFrame:
    """Return Wilder's smoothed RSI and the simple RSI, once ``period`` price changes exist."""

    def compute_avg_gain_loss(closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gains = np.maximum(closes[1:] - closes[:-1], 0.0)
        losses = np.maximum(closes[:-1] - closes[1:], 0.0)
        return _wilder_average(gains, period), _wilder_average(losses, period)

    closes_df = technical_df.select("symbol", "trade_date", "close_price", "rsi")
    avg_gain = F.col("avg_gain")
    avg_loss = F.col("avg_loss")
    return (
        map_symbol_histories(
            closes_df, "close_price", compute_avg_gain_loss, ["avg_gain", "avg_loss"]
        )
        .where(avg_gain.isNotNull())
        .select(
            "symbol",
            "trade_date",
            avg_gain,
            avg_loss,
            relative_strength_index(avg_gain, avg_loss).alias("smoothed_rsi"),
            F.col("rsi").alias("simple_rsi"),
        )
    )


def _exponential_moving_average(values: np.ndarray, alpha: float) -> np.ndarray:
    """Return the EMA with smoothing factor ``alpha``, seeded with the first value."""
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _wilder_average(changes: np.ndarray, period: int) -> np.ndarray:
    """Return Wilder's average per bar: NaN until ``period`` changes exist, seeded by their mean."""
    averages = np.full(len(changes) + 1, np.nan)
    if len(changes) >= period:
        averages[period:] = _exponential_moving_average(
            np.append(changes[:period].mean(), changes[period:]), 1 / period
        )
    return averages
