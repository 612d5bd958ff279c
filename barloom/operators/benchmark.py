"""Compare individual stocks and the equal-weight portfolio with a benchmark symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.measures import (
    annualized_return,
    annualized_volatility,
    stable_stddev,
    rebase_to_100,
)
from barloom.functions.rolling import rolling_sum
from barloom.functions.windows import SYMBOL_WINDOW, DATE_WINDOW
from barloom.operators.cleaning import filter_known_returns


def compare_portfolio_to_benchmark(
    bars: DataFrame, benchmark: str, period: int = 20
) -> DataFrame:
    """Compare the equal-weight portfolio of all other symbols with the benchmark.

    Only dates on which both have a return are included.
    """
    is_benchmark = F.col("symbol") == benchmark
    returns = F.col("daily_return")
    portfolio = F.avg(F.when(~is_benchmark, returns))
    market = F.max(F.when(is_benchmark, returns))
    tracking_error = F.stddev_samp("excess_return").over(DATE_WINDOW.last(period))
    cumulative_window = DATE_WINDOW.so_far()
    return (
        bars.groupBy("trade_date")
        .agg(
            portfolio.alias("portfolio_return"),
            market.alias("benchmark_return"),
            (portfolio - market).alias("excess_return"),
        )
        .filter(F.col("excess_return").isNotNull())
        .withColumns(
            {
                "portfolio_value": rebase_to_100(
                    F.sum("portfolio_return").over(cumulative_window)
                ),
                "benchmark_value": rebase_to_100(
                    F.sum("benchmark_return").over(cumulative_window)
                ),
                f"tracking_error_{period}d": annualized_volatility(tracking_error),
            }
        )
    )


def compute_betas(bars: DataFrame, benchmark: str, min_sessions: int = 20) -> DataFrame:
    """Compute each stock's beta, alpha, correlation and tracking error over its full history."""
    stock = F.col("daily_return")
    market = F.col("benchmark_return")
    beta, correlation = _beta_and_correlation(
        F.covar_samp(stock, market), stable_stddev(stock), stable_stddev(market)
    )
    return (
        _with_benchmark_return(bars, benchmark)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("sessions"),
            beta.alias("beta"),
            annualized_return(F.avg(stock) - beta * F.avg(market)).alias(
                "annualized_alpha"
            ),
            correlation.alias("correlation"),
            annualized_volatility(stable_stddev(stock - market)).alias(
                "tracking_error"
            ),
        )
        .filter(F.col("sessions") >= min_sessions)
    )


def compute_rolling_correlation(
    bars: DataFrame, benchmark: str, period: int = 50
) -> DataFrame:
    """Compute each stock's rolling correlation and beta against the benchmark.

    The window covers the last ``period`` dates on which both have a return.
    """
    terms = {"x": "x", "y": "y", "xx": "x * x", "yy": "y * y", "xy": "x * y"}
    run_ids = {f"run_{name}": SYMBOL_WINDOW.run_number(name) for name in "xy"}

    def covariance(a: str, b: str) -> Column:
        return F.expr(f"(sum_{a}{b} - sum_{a} * sum_{b} / {period}) / {period - 1}")

    def stddev(name: str) -> Column:
        # Sums of squares don't cancel exactly, so detect a constant window by its unchanged run ID.
        varies = F.col(f"run_{name}") != SYMBOL_WINDOW.lag(f"run_{name}", period - 1)
        return F.when(
            varies, F.sqrt(F.greatest(covariance(name, name), F.lit(0.0)))
        ).otherwise(0.0)

    beta, correlation = _beta_and_correlation(
        covariance("x", "y"), F.col("spread_x"), F.col("spread_y")
    )
    return (
        _with_benchmark_return(bars, benchmark)
        .withColumnsRenamed({"daily_return": "x", "benchmark_return": "y"})
        .withColumns(
            run_ids
            | {
                f"sum_{n}": rolling_sum(v, SYMBOL_WINDOW, period)
                for n, v in terms.items()
            }
        )
        .withColumns(
            {
                "spread_x": stddev("x"),
                "spread_y": stddev("y"),
                "sessions": SYMBOL_WINDOW.number(),
            }
        )
        .filter(F.col("sessions") >= period)
        .select(
            "symbol", "trade_date", correlation.alias("correlation"), beta.alias("beta")
        )
    )


def _with_benchmark_return(bars: DataFrame, benchmark: str) -> DataFrame:
    returns = filter_known_returns(bars).select("symbol", "trade_date", "daily_return")
    is_benchmark = F.col("symbol") == benchmark
    market = (
        returns.filter(is_benchmark)
        .drop("symbol")
        .toDF("trade_date", "benchmark_return")
    )
    # Safe to broadcast: a single deduplicated symbol has at most one row per date.
    return returns.filter(~is_benchmark).join(F.broadcast(market), "trade_date")


def _beta_and_correlation(
    covariance: Column, stock_stddev: Column, market_stddev: Column
) -> tuple[Column, Column]:
    """Return beta and correlation, each null if a standard deviation in its denominator is 0."""
    return (
        F.try_divide(covariance, market_stddev * market_stddev),
        F.try_divide(covariance, stock_stddev * market_stddev),
    )
