"""Tests for the technical dataset, its variants and tick-level indicators."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.operators.cleaning import clean_bars
from barloom.operators.extra_indicators import price_bands
from barloom.operators.indicators import compute_indicators_between, with_indicators
from barloom.operators.smoothing import compute_macd
from barloom.operators.ticks import deduplicate_trades, compute_trade_indicators
from barloom.settings import IndicatorSettings
from tests.builders import (
    build_input_df,
    make_price_history,
    random_walk,
    raw_bars,
    get_session_date,
    make_trade,
)
from tests.compare import assert_same_rows, to_sorted_records, run_sql_on_rows

WALK = random_walk(120, seed=7)


@pytest.fixture(scope="module")
def technical(spark):
    """Return pandas DataFrames of indicators for representative price histories, keyed by symbol."""
    rows = [
        *make_price_history("WALK", WALK),
        *make_price_history("FLAT", [10.1] * 60),
        *make_price_history("FALL", [100.0 - day for day in range(60)]),
        *make_price_history("RISE", [10.0 + day for day in range(60)]),
    ]
    shuffled_rows = np.random.default_rng(0).permutation(rows)
    technical_pdf = with_indicators(
        clean_bars(raw_bars(spark, shuffled_rows))
    ).toPandas()
    return dict(list(technical_pdf.sort_values("trade_date").groupby("symbol")))


def test_indicators_match_pandas_reference(technical):
    def rolling_window(series, period):
        return series.rolling(period, min_periods=1)

    close = pd.Series(WALK)
    change = close.diff()
    avg_gain = rolling_window(change.clip(lower=0).fillna(0), 14).mean()
    avg_loss = rolling_window((-change).clip(lower=0).fillna(0), 14).mean()
    expected = {
        **{
            f"ma_{period}": rolling_window(close, period).mean()
            for period in (5, 20, 50)
        },
        "price_change_1d": change,
        "price_change_pct_1d": close.pct_change(),
        "volatility_20d": rolling_window(close / 10 - 1, 20).std(),
        "avg_gain_14": avg_gain,
        "avg_loss_14": avg_loss,
        "rsi": (100 * avg_gain / (avg_gain + avg_loss)).fillna(100),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            technical["WALK"][name], values, 1e-9, 1e-12, err_msg=name
        )


def test_first_bar_moving_averages_equal_close_price(technical):
    first_bar = technical["WALK"].iloc[0]
    assert first_bar.ma_5 == first_bar.ma_20 == first_bar.ma_50 == first_bar.close_price
    assert (
        first_bar[["price_change_1d", "price_change_pct_1d", "volatility_20d"]]
        .isna()
        .all()
    )
    assert (first_bar.price_gain, first_bar.price_loss, first_bar.rsi) == (0, 0, 100)


@pytest.mark.parametrize(
    ("symbol", "rows", "expected"),
    [
        ("WALK", slice(0, 1), ("HOLD", "OVERBOUGHT", "SIDEWAYS")),
        ("FLAT", slice(0, 60), ("HOLD", "OVERBOUGHT", "SIDEWAYS")),
        ("FALL", slice(1, 20), ("SELL", "OVERSOLD", "SIDEWAYS")),
        ("FALL", slice(20, 60), ("SELL", "OVERSOLD", "DOWNTREND")),
        ("RISE", slice(20, 60), ("BUY", "OVERBOUGHT", "UPTREND")),
    ],
)
def test_signals(technical, symbol, rows, expected):
    labels = technical[symbol].iloc[rows][["ma_signal", "rsi_signal", "trend_signal"]]
    assert set(labels.itertuples(index=False, name=None)) == {expected}


def test_column_names_reflect_configured_periods(spark):
    settings = IndicatorSettings(2, 3, 4, volatility_period=5, rsi_period=6)
    bars_df = clean_bars(
        raw_bars(spark, make_price_history("A", [1.0, 2.0, 3.0, 4.0, 5.0]))
    )
    last_bar = to_sorted_records(with_indicators(bars_df, settings), "trade_date")[-1]
    assert [last_bar[name] for name in ("ma_2", "ma_3", "ma_4", "avg_gain_6")] == [
        4.5,
        4.0,
        3.5,
        0.8,
    ]
    assert "volatility_5d" in last_bar


def test_custom_indicators_only_add_columns(spark):
    def with_band_distance(df):
        return df.withColumn("distance", F.col("close_price") - F.col("band_upper"))

    bars_df = clean_bars(raw_bars(spark, make_price_history("A", WALK)))
    standard_df = with_indicators(bars_df)
    extended_df = with_indicators(bars_df, custom=[price_bands, with_band_distance])
    assert extended_df.columns == [
        *standard_df.columns,
        "band_upper",
        "band_lower",
        "distance",
    ]
    assert_same_rows(extended_df.select(*standard_df.columns), standard_df)


@pytest.mark.parametrize(
    "indicator",
    [lambda df: df.withColumn("rsi", F.lit(50.0)), lambda df: df.drop("rsi")],
)
def test_custom_indicators_cannot_overwrite_or_drop_standard_columns(spark, indicator):
    with pytest.raises(ValueError, match="only add columns"):
        with_indicators(clean_bars(raw_bars(spark, [])), custom=[indicator])


def test_date_range_lookback_spans_trading_halts_and_dropped_bars(spark):
    closes = random_walk(400, seed=8)
    halted_rows = make_price_history("HALT", closes)
    rows = [
        *make_price_history("USUAL", closes),
        *halted_rows[:60],
        *halted_rows[340:],
        *make_price_history("DROP", closes[:60] + [None] * 280 + closes[340:]),
        *make_price_history("TWICE", closes[:60]),
        *make_price_history("TWICE", closes[:70], get_session_date(320)) * 2,
    ]
    start_date = get_session_date(350)
    end_date = get_session_date(380)
    raw_df = raw_bars(spark, rows)
    expected_df = with_indicators(clean_bars(raw_df)).where(
        F.col("trade_date").between(start_date, end_date)
    )
    assert to_sorted_records(
        compute_indicators_between(raw_df, start_date, end_date), "symbol", "trade_date"
    ) == to_sorted_records(expected_df, "symbol", "trade_date")


def test_rejects_reversed_date_range(spark):
    with pytest.raises(ValueError, match="after its end"):
        compute_indicators_between(
            raw_bars(spark, []),
            get_session_date(1),
            get_session_date(1) - timedelta(days=1),
        )


def test_macd_has_no_lookahead(spark):
    rows = make_price_history("LONG", WALK) + make_price_history("SHORT", WALK[:40])
    macd_pdf = (
        compute_macd(clean_bars(raw_bars(spark, rows)))
        .toPandas()
        .sort_values("trade_date")
    )
    full_macd, truncated_macd = (
        group.drop(columns="symbol").to_numpy()
        for _, group in macd_pdf.groupby("symbol")
    )
    assert (full_macd[:40] == truncated_macd).all()


def test_trade_indicators_match_sql_across_chunk_and_day_boundaries(spark):
    prices = random_walk(400, seed=9)
    rows = [
        make_trade(n, "BUSY", 7 * (n // 2), price, shares=1 + n % 5)
        for n, price in enumerate(prices)
    ]
    rows += [
        *rows[:30],
        make_trade(500, "CALM", 0, 5.0),
        make_trade(501, "BUSY", 9, 0.0),
    ]
    actual_df = compute_trade_indicators(
        deduplicate_trades(build_input_df(spark, "trade_ticks", rows)), chunk_rows=49
    )
    assert_same_rows(actual_df, run_sql_on_rows("tick_indicators", trade_ticks=rows))
