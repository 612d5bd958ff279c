"""Per-stock risk metrics, total returns, the risk-return matrix and Sharpe ratio rankings."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.groupings import sector_or_unknown, trade_year
from barloom.functions.measures import (
    TOLERANCE,
    annualized_return,
    annualized_volatility,
    stable_stddev,
    round_for_ranking,
    pct_change,
    sharpe_ratio,
)
from barloom.functions.windows import SYMBOL_WINDOW, SeriesWindow
from barloom.plans.ordering import with_group_row_number
from barloom.settings import DEFAULT_RISK, SESSIONS_PER_YEAR, RiskSettings

RISK_TAGS = ("company_name", "sector")
SUBTOTAL_LABEL = "(all)"
_MATRIX_DIMENSIONS = ("sector", "risk_category", "performance_category")


def annualized_aggregates(sessions_per_year: int = SESSIONS_PER_YEAR) -> list[Column]:
    """Return annualized return, volatility and Sharpe ratio aggregates over ``daily_return``."""
    mean = F.avg("daily_return")
    stddev = stable_stddev("daily_return")
    return [
        annualized_return(mean, sessions_per_year).alias("annualized_return"),
        annualized_volatility(stddev, sessions_per_year).alias("annualized_volatility"),
        sharpe_ratio(mean, stddev, sessions_per_year).alias("sharpe_ratio"),
    ]


def risk_aggregates(settings: RiskSettings = DEFAULT_RISK) -> list[Column]:
    """Return the aggregates that compute the risk dataset's metrics from a stock's clean bars."""
    min_close = F.min("close_price")
    max_close = F.max("close_price")
    return [
        F.avg("daily_return").alias("avg_daily_return"),
        stable_stddev("daily_return").alias("volatility"),
        min_close.alias("min_price_period"),
        max_close.alias("max_price_period"),
        F.avg("volume").alias("avg_daily_volume"),
        F.max_by("close_price", "trade_date").alias("current_price"),
        *annualized_aggregates(settings.sessions_per_year),
        ((max_close - min_close) / min_close).alias("price_range_pct"),
    ]


def risk_metrics(bars: DataFrame, settings: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """Compute the risk dataset, with one row per symbol, company name and sector."""
    metrics_df = bars.groupBy("symbol", *RISK_TAGS).agg(*risk_aggregates(settings))
    return with_categories(metrics_df, settings)


def with_categories(
    metrics_df: DataFrame, settings: RiskSettings = DEFAULT_RISK
) -> DataFrame:
    """Add risk and performance categories. Null metrics get the least favorable category."""
    volatility = F.col("annualized_volatility")
    annual_return = F.col("annualized_return")
    risk_rules = {
        "Low Risk": volatility < settings.low_risk_below,
        "Medium Risk": volatility < settings.medium_risk_below,
    }
    performance_rules = {
        "High Performer": annual_return > settings.high_performer_above,
        "Average Performer": annual_return > settings.average_performer_above,
    }
    return metrics_df.withColumns(
        {
            "risk_category": _first_matching_label(risk_rules, otherwise="High Risk"),
            "performance_category": _first_matching_label(
                performance_rules, otherwise="Underperformer"
            ),
        }
    )


def compute_total_return_metrics(
    adjusted_df: DataFrame, sessions_per_year: int = SESSIONS_PER_YEAR
) -> DataFrame:
    """Compute per-stock metrics from compounded, split-adjusted close-to-close returns.

    The risk dataset measures only intraday returns. ``overnight_return`` is the component that it
    omits, and ``sortino_ratio`` relates the mean return to the downside deviation.
    """
    close_return = F.col("adj_change_pct")
    return_count = F.count("adj_change_pct")
    first_close = F.min_by("adj_close", "trade_date")
    last_close = F.max_by("adj_close", "trade_date")
    valid_open = F.when(F.col("adj_open") > 0, F.col("adj_open"))
    downside_return = F.least(close_return, F.lit(0.0))
    downside_deviation = F.sqrt(
        F.try_divide(F.sum(downside_return * downside_return), return_count)
    )
    mean = F.avg(close_return)
    sortino = F.when(
        downside_deviation > TOLERANCE,
        sharpe_ratio(mean, downside_deviation, sessions_per_year),
    )
    return (
        adjusted_df.withColumn(
            "overnight", pct_change(valid_open, SYMBOL_WINDOW.lag("adj_close"))
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("sessions"),
            pct_change(last_close, first_close).alias("total_return"),
            F.try_divide(
                sessions_per_year * F.log(last_close / first_close), return_count
            ).alias("annualized_log_growth"),
            annualized_return(F.avg("overnight"), sessions_per_year).alias(
                "overnight_return"
            ),
            annualized_volatility(stable_stddev(close_return), sessions_per_year).alias(
                "annualized_volatility"
            ),
            sharpe_ratio(mean, stable_stddev(close_return), sessions_per_year).alias(
                "sharpe_ratio"
            ),
            sortino.alias("sortino_ratio"),
        )
    )


def build_risk_return_matrix(risk_df: DataFrame) -> DataFrame:
    """Cube the risk dataset by sector and both categories, labeling subtotals ``(all)``.

    The grand total covers every stock, and Spark's ``median`` would buffer them all in one task's
    memory. Instead, each group is ranked with a distributed sort and its middle rows are averaged.
    """
    dimension_options = (
        (F.col(dim), F.lit(SUBTOTAL_LABEL).alias(dim)) for dim in _MATRIX_DIMENSIONS
    )
    grouping_sets = (
        F.struct(F.lit(grouping_id).alias("grouping"), *labels)
        for grouping_id, labels in enumerate(product(*dimension_options))
    )
    exploded_df = risk_df.withColumn("sector", sector_or_unknown()).select(
        F.inline(F.array(*grouping_sets)),
        "symbol",
        "annualized_return",
        "annualized_volatility",
        "sharpe_ratio",
    )
    group_cols = ["grouping", *_MATRIX_DIMENSIONS]
    is_median_row = F.abs(2 * F.col("place") - F.col("group_size") - 1) <= 1
    sharpe_sort_key = F.struct(-round_for_ranking("sharpe_ratio"), "symbol")
    return (
        with_group_row_number(exploded_df, group_cols, ["sharpe_ratio", "symbol"])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("stocks"),
            F.avg("annualized_return").alias("avg_annualized_return"),
            F.avg("annualized_volatility").alias("avg_annualized_volatility"),
            F.avg(F.when(is_median_row, F.col("sharpe_ratio"))).alias(
                "median_sharpe_ratio"
            ),
            F.min(sharpe_sort_key)["symbol"].alias("best_symbol"),
        )
        .drop("grouping")
    )


def sharpe_ratio_desc_order() -> list[Column]:
    """Return sort keys for descending Sharpe ratio, breaking ties by ascending symbol."""
    return [round_for_ranking("sharpe_ratio").desc(), F.col("symbol")]


def rank_by_yearly_sharpe(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Rank stocks by Sharpe ratio for each year, both market-wide and within their sector."""
    yearly_df = (
        bars.groupBy("symbol", trade_year())
        .agg(
            F.count("daily_return").alias("returns"),
            F.max_by(sector_or_unknown(), "trade_date").alias("sector"),
            *annualized_aggregates(),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )
    rank_partitions = {
        "market_place": ["trade_year"],
        "sector_place": ["trade_year", "sector"],
    }
    for rank_col, partition_cols in rank_partitions.items():
        ranked_df = with_group_row_number(
            yearly_df, partition_cols, sharpe_ratio_desc_order()
        )
        yearly_df = ranked_df.withColumnRenamed("place", rank_col).drop("group_size")
    year_window = SeriesWindow(keys=("symbol",), order=("trade_year",))
    is_consecutive_year = year_window.lag("trade_year") == F.col("trade_year") - 1
    return yearly_df.withColumn(
        "previous_market_place",
        F.when(is_consecutive_year, year_window.lag("market_place")),
    )


def _first_matching_label(rules: dict[str, Column], otherwise: str) -> Column:
    labels = (F.when(condition, label) for label, condition in rules.items())
    return F.coalesce(*labels, F.lit(otherwise))
