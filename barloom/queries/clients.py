"""Client portfolio reporting and weight optimisation queries."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.sessions import Sessions
from barloom.models import allocation, outlook
from barloom.operators import clients, portfolio_vectors, valuation
from barloom.operators.cleaning import filter_usable_bars
from barloom.operators.return_vectors import build_recent_return_vectors
from barloom.queries.inputs import read_adjusted, read_raw, read_return_vectors
from barloom.queries.risk import BENCHMARK_SYMBOL
from barloom.settings import SESSIONS_PER_YEAR
from barloom.sources.tables import read_table


def client_portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly equal-weight performance of each client portfolio."""
    bars_df = filter_usable_bars(read_raw(spark, data_dir))
    return clients.compute_monthly_performance(_read_holdings(spark, data_dir), bars_df)


def client_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each lot at its latest price and compare that with its purchase price."""
    return clients.compute_lot_values(
        _read_holdings(spark, data_dir), read_adjusted(spark, data_dir)
    )


def client_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each portfolio's daily value, purchases and growth against the benchmark."""
    sessions = Sessions.of(filter_usable_bars(read_raw(spark, data_dir)))
    holdings_df = _read_holdings(spark, data_dir)
    adjusted_df = read_adjusted(spark, data_dir)
    return valuation.compute_value_history(
        holdings_df, adjusted_df, sessions, BENCHMARK_SYMBOL
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's one-day value at risk and expected shortfall at 95% and 99%."""
    bars_df = filter_usable_bars(read_raw(spark, data_dir))
    return clients.value_at_risk(_read_holdings(spark, data_dir), bars_df)


def portfolio_value_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate portfolio values a month and a year ahead, with the probability of a 10% loss."""
    bars_df = filter_usable_bars(read_raw(spark, data_dir))
    return outlook.simulate_portfolio_values(
        clients.compute_daily_losses(_read_holdings(spark, data_dir), bars_df)
    )


def portfolio_risk_contributions(
    spark: SparkSession, data_dir: str, sessions: int = SESSIONS_PER_YEAR
) -> DataFrame:
    """Decompose portfolio volatility by position over the latest sessions (252 by default)."""
    raw_df = read_raw(spark, data_dir)
    exposures_df = clients.compute_exposures(
        _read_holdings(spark, data_dir), filter_usable_bars(raw_df)
    )
    return_vectors = build_recent_return_vectors(raw_df, sessions, min_moves=0)
    return portfolio_vectors.compute_risk_contributions(exposures_df, return_vectors)


def min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's long-only minimum-variance weights over the trailing year."""
    return_vectors = read_return_vectors(spark, data_dir)
    return allocation.min_variance_weights(
        _read_holdings(spark, data_dir), return_vectors
    )


def max_sharpe_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's long-only maximum-Sharpe weights over the trailing year."""
    return_vectors = read_return_vectors(spark, data_dir)
    return allocation.max_sharpe_weights(
        _read_holdings(spark, data_dir), return_vectors
    )


def _read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "portfolio_holdings")
