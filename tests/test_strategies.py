"""Tests for backtests on short price histories whose trades can be verified by hand."""

from datetime import date

import pytest

from barloom.operators import strategies
from barloom.operators.cleaning import clean_bars
from barloom.operators.indicators import with_indicators
from barloom.settings import IndicatorSettings
from tests.builders import make_price_history, raw_bars, get_session_date
from tests.compare import values

# With these periods, the signals depend only on the latest price change.
SHORT_PERIOD_SETTINGS = IndicatorSettings(
    short_period=1, mid_period=2, long_period=3, rsi_period=1
)


def build_technical_df(spark, closes):
    return with_indicators(
        clean_bars(raw_bars(spark, make_price_history("A", closes))),
        SHORT_PERIOD_SETTINGS,
    )


def test_averages_touching_without_crossing_is_not_a_crossover(spark):
    technical_df = build_technical_df(spark, [10.0, 11.0, 11.0, 12.0, 12.0, 11.0, 13.0])
    crossovers_df = strategies.find_crossovers(technical_df, pairs=[(1, 2)])
    assert values(crossovers_df, "trade_date", "direction") == [
        (get_session_date(5), "SELL"),
        (get_session_date(6), "BUY"),
    ]


def test_signal_takes_effect_on_next_bar(spark):
    technical_df = build_technical_df(spark, [10.0, 12.0, 12.0, 11.0, 15.0])
    (result,) = strategies.backtest_ma_signals(technical_df).collect()
    assert (result.sessions_held, result.entries) == (2, 1)
    assert (result.strategy_return, result.always_held_return) == pytest.approx(
        (0.3, 1.0)
    )


def test_rsi_trade_enters_on_oversold_and_exits_on_overbought_or_stays_open(spark):
    trades_df = strategies.build_rsi_trades(
        build_technical_df(spark, [10.0, 8.0, 4.0, 12.0, 13.0, 9.0])
    )
    columns = (
        "entry_date",
        "exit_date",
        "trade_return",
        "sessions_held",
        "worst_return",
    )
    assert values(trades_df, *columns) == [
        (get_session_date(1), get_session_date(3), 0.5, 2, -0.5),
        (get_session_date(5), None, None, 0, 0.0),
    ]


def test_walk_forward_selection_has_no_lookahead_bias(spark):
    # The longer moving average performs best in the first year, the shorter one in the second.
    rows = make_price_history("A", [20.0, 10.0, 11.0, 5.0], date(2022, 3, 1))
    rows += make_price_history("A", [6.0, 20.0], date(2023, 3, 1))
    bars_df = clean_bars(raw_bars(spark, rows))
    (result,) = strategies.run_walk_forward_sweep(bars_df, [1], [2, 3]).collect()
    assert (result.trade_year, result.slow_period, result.training_return) == (
        2023,
        3,
        0.0,
    )
    assert (result.strategy_return, result.hindsight_return) == (0.0, 1.0)
    sweep_df = strategies.sweep_ma_periods(bars_df, [1], [2, 3])
    assert values(sweep_df, "slow_period", "strategy_return", "is_best") == [
        (2, 0.5, True),
        (3, 0.0, False),
    ]
