"""Queries that produce the dashboard feeds."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import dashboards, market, risk
from barloom.operators.indicators import with_indicators
from barloom.queries.inputs import read_bars, read_risk, read_technical


def stock_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price, signals, recent changes and trailing-year range."""
    trailing_year_df = dashboards.filter_trailing_year(
        read_bars(spark, data_dir, "company_name", "sector")
    )
    return dashboards.stock_overview(with_indicators(trailing_year_df))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and yearly bars."""
    return dashboards.resample_bars(read_bars(spark, data_dir))


def price_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each price history to at most 400 points, preserving peaks and troughs."""
    return dashboards.chart_points(read_bars(spark, data_dir))


def rsi_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate RSI by symbol and month."""
    return dashboards.rsi_heatmap(read_technical(spark, data_dir))


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each signal by sector and year."""
    return dashboards.compute_signal_distribution(
        read_technical(spark, data_dir, "sector")
    )


def approx_signal_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traded, oversold and overbought symbols per month, year and overall."""
    return dashboards.estimate_signal_symbol_counts(read_technical(spark, data_dir))


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each price history into uptrend, downtrend and sideways streaks."""
    return dashboards.trend_streaks(read_technical(spark, data_dir))


def risk_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate stocks by sector, risk and performance, with all subtotals."""
    return risk.build_risk_return_matrix(read_risk(spark, data_dir))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's equal-weight performance and share of traded value."""
    return market.compute_sector_performance(read_bars(spark, data_dir, "sector"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's advances, declines, new highs and new lows."""
    return market.compute_market_breadth(read_technical(spark, data_dir))


def return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's contribution to the equal-weight portfolio's yearly return."""
    return market.compute_return_attribution(read_bars(spark, data_dir))
