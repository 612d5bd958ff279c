"""Queries that evaluate trading signals and backtest strategies."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import strategies
from barloom.queries.inputs import read_bars, read_technical


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars with a 5/20 or 20/50 moving-average crossover."""
    return strategies.find_crossovers(read_technical(spark, data_dir))


def signal_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forward returns 1, 5 and 20 bars after each signal."""
    return strategies.compute_signal_effectiveness(read_technical(spark, data_dir))


def ma_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the BUY and SELL signals against buy-and-hold for each symbol."""
    return strategies.backtest_ma_signals(read_technical(spark, data_dir))


def rsi_strategy_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades of an RSI strategy that buys when oversold and sells when overbought."""
    return strategies.build_rsi_trades(read_technical(spark, data_dir))


def ma_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest eleven pairs of moving-average periods and flag the best pair for each symbol."""
    return strategies.sweep_ma_periods(read_bars(spark, data_dir))


def ma_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a yearly walk-forward test of the moving-average pair that did best in prior years."""
    return strategies.run_walk_forward_sweep(read_bars(spark, data_dir))


def sharpe_rotation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether one month's Sharpe ranking predicts the next month's return."""
    return strategies.backtest_sharpe_rotation(read_bars(spark, data_dir))
