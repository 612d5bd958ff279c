"""Daily cross-symbol aggregates: equal-weight portfolio, market summary, breadth and sectors.

Bars are first aggregated by date, so the calendar bounds the size of each cumulative window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions import signals
from barloom.functions.groupings import sector_or_unknown, trade_year
from barloom.functions.measures import rebase_to_100
from barloom.functions.rolling import rolling_max, rolling_min
from barloom.functions.windows import SYMBOL_WINDOW, DATE_WINDOW, SeriesWindow
from barloom.operators.cleaning import filter_known_returns
from barloom.settings import SESSIONS_PER_YEAR

SIGNAL_COUNTS = {
    "buy_signals": ("ma_signal", signals.BUY),
    "sell_signals": ("ma_signal", signals.SELL),
    "oversold_count": ("rsi_signal", signals.OVERSOLD),
    "overbought_count": ("rsi_signal", signals.OVERBOUGHT),
}

# Columns of the technical dataset that the daily aggregates read.
DAILY_INPUT_COLUMNS = (
    "close_price",
    "volume",
    "daily_return",
    "rsi",
    "ma_signal",
    "rsi_signal",
)

PORTFOLIO_COLUMNS = (
    "trade_date",
    "avg_portfolio_price",
    "total_volume",
    "avg_daily_return",
    "portfolio_volatility",
    "active_stocks",
    "avg_rsi",
    "cumulative_return",
    "portfolio_value_normalized",
)


def daily_market_aggregates() -> list[Column]:
    """Return the per-date aggregate expressions used by the portfolio and the market summary."""
    return [
        F.count("*").alias("active_stocks"),
        F.count("daily_return").alias("known_returns"),
        F.sum("volume").alias("total_volume"),
        F.avg("close_price").alias("avg_portfolio_price"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.stddev_samp("daily_return").alias("portfolio_volatility"),
        F.avg("rsi").alias("avg_rsi"),
        *(
            F.count_if(F.col(c) == label).alias(n)
            for n, (c, label) in SIGNAL_COUNTS.items()
        ),
    ]


def aggregate_market_by_date(technical: DataFrame) -> DataFrame:
    """Aggregate to one row per date using :func:`daily_market_aggregates`."""
    return technical.groupBy("trade_date").agg(*daily_market_aggregates())


def with_portfolio_growth(daily_stats: DataFrame) -> DataFrame:
    """Add the equal-weight portfolio's uncompounded cumulative return and value rebased to 100."""
    return _with_cumulative_return(
        daily_stats, DATE_WINDOW, "portfolio_value_normalized"
    )


def portfolio_performance(daily_stats: DataFrame) -> DataFrame:
    """Compute equal-weight portfolio performance from :func:`aggregate_market_by_date` output.

    ``portfolio_volatility`` is the standard deviation of returns across symbols, not over time.
    """
    return with_portfolio_growth(daily_stats).select(*PORTFOLIO_COLUMNS)


def build_market_summary(daily_stats: DataFrame) -> DataFrame:
    """Select average price, volume, RSI and signal counts from :func:`aggregate_market_by_date`."""
    return daily_stats.selectExpr(
        "trade_date",
        "avg_portfolio_price as market_avg_price",
        "total_volume / active_stocks as market_avg_volume",
        "avg_rsi as market_avg_rsi",
        "active_stocks as stocks_traded",
        *SIGNAL_COUNTS,
    )


def compute_market_breadth(
    technical: DataFrame, lookback_period: int = SESSIONS_PER_YEAR
) -> DataFrame:
    """Compute daily advances, declines, new highs and lows, and the share of stocks in an uptrend.

    A new high or low must be strictly above or below a full ``lookback_period`` of prior closes.
    """
    close = F.col("close_price")
    change = F.col("price_change_1d")
    has_full_lookback = SYMBOL_WINDOW.number() > lookback_period
    prior_high = SYMBOL_WINDOW.lag(
        rolling_max("close_price", SYMBOL_WINDOW, lookback_period)
    )
    prior_low = SYMBOL_WINDOW.lag(
        rolling_min("close_price", SYMBOL_WINDOW, lookback_period)
    )
    high_low_flags = {
        "is_high": has_full_lookback & (close > prior_high),
        "is_low": has_full_lookback & (close < prior_low),
    }
    advancers = F.count_if(change > 0)
    decliners = F.count_if(change < 0)
    return (
        technical.withColumns(high_low_flags)
        .groupBy("trade_date")
        .agg(
            advancers.alias("advancers"),
            decliners.alias("decliners"),
            F.count_if(change == 0).alias("unchanged"),
            F.sum(advancers - decliners)
            .over(DATE_WINDOW.so_far())
            .alias("advance_decline_line"),
            F.count_if("is_high").alias("new_highs"),
            F.count_if("is_low").alias("new_lows"),
            F.avg((F.col("trend_signal") == signals.UPTREND).cast("int")).alias(
                "uptrend_share"
            ),
        )
    )


def compute_sector_performance(bars: DataFrame) -> DataFrame:
    """Compute each sector's daily equal-weight performance and share of market turnover."""
    turnover = F.sum(F.col("close_price") * F.col("volume"))
    daily_stats = bars.groupBy(sector_or_unknown(), "trade_date").agg(
        F.count("*").alias("active_stocks"),
        F.avg("daily_return").alias("avg_daily_return"),
        turnover.alias("turnover"),
        (turnover / F.sum(turnover).over(Window.partitionBy("trade_date"))).alias(
            "turnover_share"
        ),
    )
    return _with_cumulative_return(
        daily_stats,
        SeriesWindow(keys=("sector",), order=("trade_date",)),
        "value_normalized",
    )


def compute_return_attribution(bars: DataFrame) -> DataFrame:
    """Compute each symbol's yearly contribution to the equal-weight portfolio's return."""
    returns = filter_known_returns(bars)
    annual_return = F.sum(F.avg("daily_return")).over(
        Window.partitionBy(F.year("trade_date"))
    )
    # Safe to broadcast: there is only one row per date.
    daily_stats = F.broadcast(
        returns.groupBy("trade_date").agg(
            F.count("*").alias("members"), annual_return.alias("portfolio_return")
        )
    )
    year_window = SeriesWindow(keys=("symbol",), order=("trade_year",))
    return (
        returns.join(daily_stats, "trade_date")
        .groupBy("symbol", trade_year())
        .agg(
            F.count("*").alias("sessions"),
            F.sum(F.col("daily_return") / F.col("members")).alias("contribution"),
            F.max("portfolio_return").alias("portfolio_return"),
        )
        .withColumn(
            "cumulative_contribution", F.sum("contribution").over(year_window.so_far())
        )
    )


def _with_cumulative_return(
    df: DataFrame, series: SeriesWindow, value_column: str
) -> DataFrame:
    total = F.sum("avg_daily_return").over(series.so_far())
    return df.withColumns(
        {"cumulative_return": total, value_column: rebase_to_100(total)}
    )
