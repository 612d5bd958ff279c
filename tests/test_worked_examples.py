"""Tests for analytics and benchmark metrics on small inputs with hand-calculated expected values."""

import math
from datetime import date

from pytest import approx

from barloom.operators import benchmark, strategies
from barloom.operators.cleaning import clean_bars
from barloom.operators.downside import count_var_breaches
from barloom.operators.indicators import with_indicators
from barloom.operators.risk import rank_by_yearly_sharpe
from barloom.operators.smoothing import compute_smoothed_rsi
from tests.builders import (
    make_price_history,
    raw_bars,
    get_session_date,
    make_history_from_returns,
)
from tests.compare import values

INDEX = make_history_from_returns("INDEX", [0.01, -0.01, 0.03, 0.01])
ANNUALIZATION_FACTOR = math.sqrt(252)


def bars(spark, rows):
    return clean_bars(raw_bars(spark, rows))


def test_signal_effectiveness(spark):
    # HOLD, BUY, SELL and BUY have forward returns of +100%, -50%, +200% and 0%, averaging 62.5%.
    technical_df = with_indicators(
        bars(spark, make_price_history("A", [10.0, 20.0, 10.0, 30.0, 30.0]))
    )
    effectiveness_df = strategies.compute_signal_effectiveness(
        technical_df, [1]
    ).filter("signal_kind = 'ma_signal'")
    assert values(effectiveness_df.drop("signal_kind", "horizon")) == [
        ("BUY", 2, -0.25, approx(0.5 / math.sqrt(2)), 0.0, -0.875),
        ("HOLD", 1, 1.0, None, 1.0, 0.375),
        ("SELL", 1, 2.0, None, 1.0, 1.375),
    ]


def test_sharpe_rotation(spark):
    february = date(2023, 2, 1)
    march = date(2023, 3, 1)
    rows = make_history_from_returns("A", [0.02, 0.01]) + make_history_from_returns(
        "B", [-0.02, 0.01]
    )
    rows += make_history_from_returns(
        "A", [-0.1, -0.2], february
    ) + make_history_from_returns("B", [0.1, 0.3], february)
    rotation_df = strategies.backtest_sharpe_rotation(
        bars(spark, rows + make_history_from_returns("B", [0.5], march)), 2
    )
    assert values(rotation_df) == [
        (february, 1, 1, approx(-0.3), approx(-0.3)),
        (february, 3, 1, approx(0.4), approx(0.4)),
        (march, 1, 1, 0.5, approx(0.2)),
        (march, 3, 1, 0.0, approx(0.4)),
    ]


def test_value_at_risk_breaches(spark):
    # Each VaR threshold is the minimum of the previous three returns: -0.1, -0.1 and -0.4.
    rows = make_history_from_returns("A", [-0.1, 0.0, 0.1, -0.1, -0.4, -0.2])
    assert values(count_var_breaches(bars(spark, rows), period=3)) == [
        ("A", 2023, 3, 1, approx(1 / 3), approx(0.2), approx(0.3))
    ]


def test_smoothed_rsi(spark):
    technical_df = with_indicators(
        bars(spark, make_price_history("A", [10.0, 13.0, 12.0, 14.0]))
    )
    assert values(compute_smoothed_rsi(technical_df, period=2)) == [
        ("A", get_session_date(2), 1.5, 0.5, 75.0, approx(75)),
        ("A", get_session_date(3), 1.75, 0.25, 87.5, approx(500 / 6)),
    ]


def test_yearly_risk_ranking(spark):
    high_returns = [0.02, 0.01]
    low_returns = [-0.02, 0.01]
    next_year = date(2024, 1, 2)
    rows = make_history_from_returns("A", high_returns) + make_history_from_returns(
        "B", low_returns
    )
    rows += make_history_from_returns(
        "A", low_returns, next_year
    ) + make_history_from_returns("B", high_returns, next_year)
    rows += make_history_from_returns("C", high_returns, next_year, sector=None)
    ranking_df = rank_by_yearly_sharpe(bars(spark, rows), min_returns=2).filter(
        "trade_year = 2024"
    )
    rank_columns = ("market_place", "sector_place", "previous_market_place")
    assert values(ranking_df, "symbol", "sector", *rank_columns) == [
        ("A", "Tools", 3, 2, 1),
        ("B", "Tools", 1, 1, 2),
        ("C", "Unknown", 2, 1, None),
    ]


def test_portfolio_against_benchmark(spark):
    rows = (
        INDEX
        + make_history_from_returns("A", [0.02, 0.04])
        + make_history_from_returns("B", [0.04, 0.02])
    )
    comparison_df = benchmark.compare_portfolio_to_benchmark(bars(spark, rows), "INDEX")
    first, second = (row[1:] for row in values(comparison_df))
    assert first == approx((0.03, 0.01, 0.02, 103, 101, None))
    assert second == approx(
        (0.03, -0.01, 0.04, 106, 100, ANNUALIZATION_FACTOR * 0.02 / math.sqrt(2))
    )


def test_beta(spark):
    # Each session's return is twice the index return plus 0.001.
    rows = INDEX + make_history_from_returns("A", [0.021, -0.019, 0.061])
    assert values(
        benchmark.compute_betas(bars(spark, rows), "INDEX", min_sessions=3)
    ) == [
        (
            "A",
            3,
            approx(2),
            approx(0.252),
            approx(1),
            approx(ANNUALIZATION_FACTOR * 0.02),
        )
    ]


def test_rolling_correlation(spark):
    rows = INDEX + make_history_from_returns("A", [0.0, 0.01, -0.01, 0.03])
    assert values(
        benchmark.compute_rolling_correlation(bars(spark, rows), "INDEX", period=3)
    ) == [
        ("A", get_session_date(2), approx(-1), approx(-0.5)),
        ("A", get_session_date(3), approx(-0.5), approx(-0.5)),
    ]
