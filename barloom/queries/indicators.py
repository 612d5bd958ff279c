"""Queries for indicators outside the standard technical dataset."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.signals import SIGNAL_COLUMNS
from barloom.jobs.cleaning import write_repaired_history
from barloom.operators import smoothing, ticks
from barloom.operators.extra_indicators import (
    on_balance_volume,
    price_bands,
    true_range,
)
from barloom.operators.indicators import with_indicators
from barloom.queries.inputs import read_adjusted, read_bars, read_raw, read_technical
from barloom.schemas import BAR_KEY
from barloom.settings import BoundedIndicator, IndicatorSettings
from barloom.sources.tables import read_table
from barloom.storage import new_work_dir

CHART_INDICATORS = (
    BoundedIndicator(price_bands, lookback=19),
    BoundedIndicator(true_range, lookback=14),
    BoundedIndicator(on_balance_volume, lookback=1, totals=("on_balance_volume",)),
)
CHART_COLUMNS = (
    "band_upper",
    "band_lower",
    "true_range",
    "avg_true_range_14",
    "on_balance_volume",
)
LONG_TERM_SETTINGS = IndicatorSettings(
    short_period=10,
    mid_period=50,
    long_period=200,
    volatility_period=60,
    rsi_period=9,
    oversold_below=20,
    overbought_above=80,
)


def custom_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price bands, true range and on-balance volume as custom indicators."""
    technical_df = with_indicators(read_bars(spark, data_dir), custom=CHART_INDICATORS)
    return technical_df.select(*BAR_KEY, "close_price", "ma_20", *CHART_COLUMNS)


def configured_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators and signals using the long-term periods and RSI thresholds."""
    indicator_columns = [
        *LONG_TERM_SETTINGS.average_columns,
        LONG_TERM_SETTINGS.volatility_column,
    ]
    column_aliases = dict(
        zip(indicator_columns, ("ma_short", "ma_mid", "ma_long", "volatility"))
    )
    technical_df = with_indicators(read_bars(spark, data_dir), LONG_TERM_SETTINGS)
    selected_df = technical_df.select(
        *BAR_KEY, "close_price", *indicator_columns, "rsi", *SIGNAL_COLUMNS
    )
    return selected_df.withColumnsRenamed(column_aliases)


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD with its signal line and histogram over each symbol's full history."""
    return smoothing.compute_macd(read_bars(spark, data_dir))


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard smoothed RSI alongside the technical dataset's simple-average RSI."""
    return smoothing.compute_smoothed_rsi(read_technical(spark, data_dir))


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, RSI, signal and running VWAP for each trade."""
    return ticks.compute_trade_indicators(
        ticks.deduplicate_trades(read_table(spark, data_dir, "trade_ticks"))
    )


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with prices and volumes adjusted for stock splits."""
    return read_adjusted(spark, data_dir)


def repaired_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a split-adjusted price for every trading session, excluding outliers."""
    return write_repaired_history(
        read_raw(spark, data_dir),
        read_table(spark, data_dir, "stock_splits"),
        read_table(spark, data_dir, "trading_calendar"),
        new_work_dir(spark, "repair"),
    )
