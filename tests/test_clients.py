"""Test client portfolio reports against hand-calculated and NumPy reference values."""

from itertools import product

import numpy as np
import pytest

from barloom.functions.sessions import Sessions
from barloom.models.outlook import simulate_portfolio_values
from barloom.operators import clients
from barloom.operators.cleaning import clean_bars, filter_usable_bars
from barloom.operators.portfolio_vectors import compute_risk_contributions
from barloom.operators.return_vectors import build_recent_return_vectors
from barloom.operators.splits import adjust_for_splits
from barloom.operators.valuation import compute_value_history
from tests.builders import (
    build_input_df,
    make_price_history,
    make_holdings,
    raw_bars,
    get_session_date,
    make_history_from_returns,
)
from tests.compare import values


def build_holdings_df(spark, rows):
    return build_input_df(spark, "portfolio_holdings", rows)


def test_monthly_performance_includes_symbol_from_day_after_purchase(spark):
    rows = (
        make_history_from_returns("A", [0.1, 0.1, 0.1])
        + make_history_from_returns("B", [0.5, 0.5, 0.5]) * 2
    )
    initial_lot, later_lot = make_holdings({1: ["A", "B"]})
    holdings_df = build_holdings_df(
        spark, [initial_lot, later_lot | {"bought_on": get_session_date(1)}]
    )
    (month,) = clients.compute_monthly_performance(
        holdings_df, filter_usable_bars(raw_bars(spark, rows))
    ).collect()
    assert (month.sessions, month.stocks) == (3, 2)
    assert month.value_normalized == pytest.approx(150)


def test_lot_cost_basis_is_split_adjusted(spark):
    bars_df = clean_bars(raw_bars(spark, make_price_history("A", [40.0, None, 30.0])))
    split = {"symbol": "A", "ex_date": get_session_date(2), "split_ratio": 2.0}
    adjusted_df = adjust_for_splits(
        bars_df, build_input_df(spark, "stock_splits", [split])
    )
    holdings_df = build_holdings_df(
        spark,
        [
            lot | {"bought_on": get_session_date(1)}
            for lot in make_holdings({1: ["A", "GONE"]})
        ],
    )
    lot_values_df = clients.compute_lot_values(holdings_df, adjusted_df)
    assert values(
        lot_values_df, "symbol", "cost_date", "cost_value", "gain_pct", "weight"
    ) == [
        ("A", get_session_date(0), 200.0, 0.5, 1.0),
        ("GONE", None, None, None, None),
    ]


def test_value_at_risk_is_smallest_tail_loss(spark):
    bars_df = filter_usable_bars(
        raw_bars(spark, make_history_from_returns("A", [-0.5, -0.25, *[0.0] * 19]))
    )
    risk_df = clients.value_at_risk(
        build_holdings_df(spark, make_holdings({1: ["A"]})), bars_df
    )
    assert values(
        risk_df, "confidence", "scenarios", "value_at_risk", "expected_shortfall"
    ) == [
        (95, 21, 25.0, 37.5),
        (99, 21, 50.0, 50.0),
    ]


def test_risk_contributions_match_covariance_matrix_reference(spark):
    returns = np.random.default_rng(0).normal(0, 0.02, (5, 60))
    returns[2], returns[3], returns[4] = -0.5 * returns[0], 0, [0] * 59 + [0.1]
    rows = [
        row
        for symbol, series in zip("ABCD", returns)
        for row in make_history_from_returns(symbol, series)
    ]
    raw_df = raw_bars(
        spark, rows + make_history_from_returns("NEW", [0.1], get_session_date(59))
    )
    holdings_df = build_holdings_df(
        spark,
        make_holdings({1: ["A", "A", "B", "C", "D", "NEW", "UNPRICED"], 2: ["D"]}),
    )
    exposures_df = clients.compute_exposures(holdings_df, filter_usable_bars(raw_df))
    contributions_df = compute_risk_contributions(
        exposures_df, build_recent_return_vectors(raw_df, min_moves=0)
    )

    market_values = np.array([20, 10, 10, 10, 10]) * 10 * (1 + returns[:, -1])
    covariance = 252 * np.cov(returns)
    volatility = np.sqrt(market_values @ covariance @ market_values)
    *priced_rows, unpriced_row, zero_volatility_row = values(
        contributions_df.drop("market_value")
    )
    _, symbols, contributions, risk_shares = zip(*priced_rows)
    assert symbols == ("A", "B", "C", "D", "NEW")
    assert contributions == pytest.approx(
        market_values * (covariance @ market_values) / volatility
    )
    assert sum(contributions) == pytest.approx(volatility)
    assert sum(risk_shares) == pytest.approx(1) and risk_shares[2] < 0
    assert (unpriced_row, zero_volatility_row) == (
        (1, "UNPRICED", None, None),
        (2, "D", 0.0, None),
    )


def test_unpriced_portfolio_has_null_risk_contributions(spark):
    raw_df = raw_bars(spark, make_history_from_returns("A", [0.1, -0.1, 0.0]))
    holdings_df = build_holdings_df(
        spark, make_holdings({1: ["A"], 2: ["UNPRICED", "UNTRADED"]})
    )
    exposures_df = clients.compute_exposures(holdings_df, filter_usable_bars(raw_df))
    contributions_df = compute_risk_contributions(
        exposures_df, build_recent_return_vectors(raw_df, min_moves=0)
    )
    priced_row, *unpriced_rows = values(contributions_df)
    assert priced_row == pytest.approx((1, "A", 100.0, 10 * np.sqrt(252), 1.0))
    assert unpriced_rows == [
        (2, "UNPRICED", None, None, None),
        (2, "UNTRADED", None, None, None),
    ]


def test_purchases_are_excluded_from_returns_and_invested_in_benchmark_on_same_day(
    spark,
):
    rows = make_price_history("A", [10.0, 20.0, None, 30.0]) + make_price_history(
        "B", [5.0, 10.0], get_session_date(2)
    )
    bars_df = clean_bars(
        raw_bars(
            spark,
            rows + make_price_history("INDEX", [2.0, 4.0, 8.0], get_session_date(1)),
        )
    )
    early_lot, late_lot, pre_benchmark_lot = make_holdings({1: ["A", "B"], 2: ["A"]})
    holdings_df = build_holdings_df(
        spark,
        [early_lot | {"bought_on": get_session_date(1)}, late_lot, pre_benchmark_lot],
    )
    adjusted_df = adjust_for_splits(bars_df, build_input_df(spark, "stock_splits", []))
    actual = values(
        compute_value_history(holdings_df, adjusted_df, Sessions.of(bars_df), "INDEX")
    )
    assert actual[:4] == [
        (1, get_session_date(1), 200.0, 200.0, 100.0, 200.0),
        (1, get_session_date(2), 250.0, 50.0, 100.0, 450.0),
        (1, get_session_date(3), 400.0, 0.0, 160.0, 900.0),
        (2, get_session_date(0), 100.0, 100.0, 100.0, None),
    ]
    assert actual[-1] == (2, get_session_date(3), 300.0, 0.0, 300.0, None)


def test_portfolio_simulation_matches_exhaustive_path_enumeration(spark):
    historical_losses = [7.0, 4.0, 0.5, -2.0, -6.0]
    losses_df = spark.createDataFrame(
        [(1, 100.0, historical_losses)], ["portfolio_id", "market_value", "losses"]
    )
    value_paths = 100 - np.cumsum(list(product(historical_losses, repeat=6)), axis=1)
    outlook = values(simulate_portfolio_values(losses_df, horizons=(2, 6)))
    assert [row[1] for row in outlook] == [2, 6]
    for _, horizon, _, *percentiles, dip_probability in outlook:
        for level, estimate in zip((5, 50, 95), percentiles, strict=True):
            lower_bound, upper_bound = np.percentile(
                value_paths[:, horizon - 1], [level - 2, level + 2]
            )
            assert lower_bound <= estimate <= upper_bound
        assert dip_probability == pytest.approx(
            (value_paths[:, :horizon] < 90).any(axis=1).mean(), abs=0.02
        )
    assert values(simulate_portfolio_values(losses_df, horizons=(2, 6))) == outlook
