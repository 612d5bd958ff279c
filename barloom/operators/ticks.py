"""Tick-level operators: indicators, intraday bars, price alerts and latest prices."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import signals
from barloom.functions.measures import exceeds, pct_change
from barloom.functions.rolling import rolling_mean, rolling_sum
from barloom.functions.windows import SeriesWindow
from barloom.operators.cleaning import is_positive
from barloom.plans.joins import get_latest_bar_as_of, salted_join
from barloom.plans.ordering import split_into_overlapping_chunks, with_row_index
from barloom.settings import DEFAULT_INDICATORS, IndicatorSettings

ALERT_KEY = ("symbol", "trade_date", "direction")


def filter_valid_trades(ticks_df: DataFrame) -> DataFrame:
    """Keep ticks with a positive price and share count. Redelivered duplicates are not removed."""
    return ticks_df.filter(is_positive("price") & (F.col("shares") > 0))


def deduplicate_trades(ticks_df: DataFrame) -> DataFrame:
    """Return the valid trades, deduplicated by trade ID and symbol."""
    return filter_valid_trades(ticks_df).dropDuplicates(["trade_id", "symbol"])


def collect_session_dates(ticks_df: DataFrame) -> list[date]:
    """Collect the feed's distinct dates to the driver, for use as a scan filter on the bars."""
    dates_df = ticks_df.select(F.col("traded_at").cast("date").alias("day")).distinct()
    return sorted(row.day for row in dates_df.collect())


def compute_trade_indicators(
    trades_df: DataFrame,
    settings: IndicatorSettings = DEFAULT_INDICATORS,
    chunk_rows: int = 20_000,
) -> DataFrame:
    """Compute moving averages, RSI, signal and running session VWAP for each deduplicated trade.

    The feed may be heavily skewed to one symbol, so no window is partitioned by symbol alone.
    Trades are indexed by a distributed sort and split into equal chunks that overlap by the longest
    period.
    """
    indexed_df = with_row_index(
        trades_df, ["symbol", "traded_at", "trade_id"]
    ).withColumns(
        {
            "session": F.col("traded_at").cast("date"),
            "turnover": F.col("price") * F.col("shares"),
        }
    )
    # Ordering by session as well lets both windows share one sort.
    chunk_window = SeriesWindow(
        keys=("symbol", "chunk"), order=("session", "row_index")
    )
    session_window = SeriesWindow(
        keys=("symbol", "chunk", "session"), order=("row_index",)
    )
    price, change = F.col("price"), F.col("change")
    ma_cols = {
        name: rolling_mean("price", chunk_window, period)
        for name, period in settings.average_columns.items()
    }
    rsi = signals.relative_strength_index(
        rolling_sum("gain", chunk_window, settings.rsi_period),
        rolling_sum("loss", chunk_window, settings.rsi_period),
    )

    def add_carryover(column: str) -> Column:
        carryover = F.when(
            F.col("session") == F.col("carried_session"), F.col(f"carried_{column}")
        )
        return F.col(column) + F.coalesce(carryover, F.lit(0))

    return (
        split_into_overlapping_chunks(indexed_df, chunk_rows, settings.lookback)
        .withColumns(ma_cols | {"change": price - chunk_window.lag(price)})
        .withColumns({"gain": signals.gain(change), "loss": signals.loss(change)})
        .withColumn("rsi", rsi)
        .filter(~F.col("is_overlap"))
        .withColumns(
            {
                name: F.sum(name).over(session_window.so_far())
                for name in ("turnover", "shares")
            }
        )
        .join(
            _compute_carryover_totals(indexed_df, chunk_rows),
            ["symbol", "chunk"],
            "left",
        )
        .select(
            "trade_id",
            "symbol",
            "traded_at",
            price,
            *ma_cols,
            "rsi",
            signals.moving_average_signal(
                price, F.col(settings.signal_average_column)
            ).alias("ma_signal"),
            (add_carryover("turnover") / add_carryover("shares")).alias("session_vwap"),
        )
    )


def build_intraday_bars(trades_df: DataFrame, width: str = "1 hour") -> DataFrame:
    """Aggregate deduplicated trades into OHLCV bars of the given width. Supports streaming."""
    return (
        trades_df.withColumn("bar_start", F.window("traded_at", width)["start"])
        .groupBy("symbol", "bar_start")
        .agg(
            F.min_by("price", _trade_sort_key()).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", _trade_sort_key()).alias("close_price"),
            F.sum("shares").alias("volume"),
            F.count("*").alias("trades"),
            (F.sum(F.col("price") * F.col("shares")) / F.sum("shares")).alias("vwap"),
        )
    )


def get_latest_prices(trades_df: DataFrame) -> DataFrame:
    """Return the ``price`` and ``traded_at`` of each symbol's latest trade. Supports streaming."""
    return trades_df.groupBy("symbol").agg(
        F.max_by("price", _trade_sort_key()).alias("price"),
        F.max("traded_at").alias("traded_at"),
    )


def compute_price_alerts(
    trades_df: DataFrame, bars_df: DataFrame, threshold: float = 0.05
) -> DataFrame:
    """Aggregate the trades that deviate from the previous close by more than ``threshold``.

    Returns one alert per symbol, date and direction.
    """
    dated_trades_df = trades_df.withColumn(
        "as_of", F.date_sub(F.col("traded_at").cast("date"), 1)
    )
    as_of_bars_df = get_latest_bar_as_of(
        dated_trades_df, bars_df.select("symbol", "trade_date", "close_price")
    )
    previous_closes_df = as_of_bars_df.select(
        "symbol", "as_of", F.col("bar.close_price").alias("previous_close")
    )
    price_change = pct_change(F.col("price"), F.col("previous_close"))
    direction = F.when(exceeds(price_change, threshold), "UP").when(
        exceeds(-threshold, price_change), "DOWN"
    )
    trade_alerts_df = salted_join(
        dated_trades_df, previous_closes_df, ["symbol", "as_of"], spread_by="trade_id"
    ).select(
        "symbol",
        F.col("traded_at").cast("date").alias("trade_date"),
        direction.alias("direction"),
        "previous_close",
        F.lit(1).alias("trades"),
        F.col("trade_id").alias("first_trade_id"),
        F.col("traded_at").alias("first_traded_at"),
        F.col("price").alias("first_price"),
        price_change.alias("largest_move"),
    )
    return combine_alerts(trade_alerts_df.filter(F.col("direction").isNotNull()))


def combine_alerts(alerts_df: DataFrame) -> DataFrame:
    """Merge alert rows that cover different trades of the same symbol, date and direction."""
    first_trade = F.min(F.struct("first_traded_at", "first_trade_id", "first_price"))
    return alerts_df.groupBy(*ALERT_KEY).agg(
        F.max("previous_close").alias("previous_close"),
        F.sum("trades").alias("trades"),
        *(
            first_trade[name].alias(name)
            for name in ("first_trade_id", "first_traded_at", "first_price")
        ),
        F.max_by("largest_move", F.abs("largest_move")).alias("largest_move"),
    )


def _trade_sort_key() -> Column:
    return F.struct("traded_at", "trade_id")


def _compute_carryover_totals(indexed_df: DataFrame, chunk_rows: int) -> DataFrame:
    """Sum the symbol's earlier session turnover and shares for chunks that start mid-session."""
    preceding_chunks = SeriesWindow(
        keys=("symbol", "session"), order=("chunk",)
    ).earlier()
    carryover_aggs = (
        F.sum(F.sum(name)).over(preceding_chunks).alias(f"carried_{name}")
        for name in ("turnover", "shares")
    )
    return (
        split_into_overlapping_chunks(indexed_df, chunk_rows, overlap=0)
        .groupBy("symbol", "session", "chunk")
        .agg(*carryover_aggs)
        .filter(F.col("carried_shares").isNotNull())
        .withColumnRenamed("session", "carried_session")
    )
