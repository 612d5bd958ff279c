"""Queries for per-stock risk, benchmark comparisons and correlations between stocks."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import benchmark, correlation, downside, risk, similarity
from barloom.queries.inputs import read_adjusted, read_bars, read_return_vectors

BENCHMARK_SYMBOL = "MKTIDX"


def yearly_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stocks by Sharpe ratio for each year, market-wide and within their sector."""
    return risk.rank_by_yearly_sharpe(read_bars(spark, data_dir, "sector"))


def total_return_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return and risk metrics from split-adjusted close-to-close returns."""
    return risk.compute_total_return_metrics(read_adjusted(spark, data_dir))


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's split-adjusted maximum drawdown and its recovery."""
    return downside.compute_max_drawdowns(read_adjusted(spark, data_dir))


def var_breach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breaches of the rolling 99% value at risk by stock and year."""
    return downside.count_var_breaches(read_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily returns by sector and year."""
    return downside.estimate_return_quantiles(read_bars(spark, data_dir, "sector"))


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the equal-weight portfolio with the benchmark fund."""
    return benchmark.compare_portfolio_to_benchmark(
        read_bars(spark, data_dir), BENCHMARK_SYMBOL
    )


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta, alpha and tracking error against the benchmark fund."""
    return benchmark.compute_betas(read_bars(spark, data_dir), BENCHMARK_SYMBOL)


def rolling_benchmark_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling 50-session correlation and beta against the benchmark fund."""
    return benchmark.compute_rolling_correlation(
        read_bars(spark, data_dir), BENCHMARK_SYMBOL
    )


def industry_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation matrix of each industry."""
    return correlation.compute_industry_correlations(
        read_bars(spark, data_dir, "industry")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each industry's stocks into connected components of highly correlated pairs."""
    return correlation.find_correlation_clusters(read_bars(spark, data_dir, "industry"))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all stocks for pairs with a trailing-year return correlation of at least 0.9."""
    return similarity.find_correlated_pairs(read_return_vectors(spark, data_dir))
