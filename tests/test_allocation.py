"""Test optimized portfolio weights against a brute-force search over all subsets of symbols."""

import math
from itertools import combinations

import numpy as np
import pytest

from barloom.models.allocation import (
    MAX_ENTERING_SYMBOLS,
    max_sharpe_weights,
    min_variance_weights,
)
from barloom.models.least_squares import solve_non_negative
from barloom.operators.return_vectors import build_recent_return_vectors
from tests.builders import (
    build_input_df,
    make_holdings,
    raw_bars,
    make_history_from_returns,
)

ANNUALIZATION_FACTOR = math.sqrt(252)


def make_synthetic_returns():
    rng = np.random.default_rng(4)
    market_returns = rng.normal(0, 0.01, 80)
    stock_returns = {
        f"S{n}": rng.uniform(-1, 2) * market_returns + rng.normal(0.001, 0.01, 80)
        for n in range(9)
    }
    return stock_returns | {
        "TWIN": stock_returns["S0"],
        "LOSER": rng.normal(-0.01, 0.01, 80),
    }


RETURNS = make_synthetic_returns()
PORTFOLIOS = {
    1: list(RETURNS),
    2: ["S0", "TWIN", "S1", "S1"],
    3: ["S2", "NOWHERE", "THIN"],
    4: ["LOSER"],
    5: ["NOWHERE"],
}


def get_portfolio_symbols(portfolio_id):
    return sorted(set(PORTFOLIOS[portfolio_id]) & set(RETURNS))


def compute_candidate_returns(portfolio_id, reward_fn):
    """Yield the daily returns of each symbol subset's unconstrained optimum, if it is long-only."""
    for size in range(1, len(get_portfolio_symbols(portfolio_id)) + 1):
        for subset in combinations(get_portfolio_symbols(portfolio_id), size):
            returns = np.array([RETURNS[symbol] for symbol in subset])
            weights = np.linalg.pinv(np.atleast_2d(np.cov(returns))) @ reward_fn(
                returns
            )
            if (weights > 0).all():
                yield weights @ returns / weights.sum()


def run_optimizer(spark, optimizer, max_entering_symbols):
    """Return each portfolio's first result row and its daily returns under the optimized weights."""
    rows = [
        row
        for symbol, returns in RETURNS.items()
        for row in make_history_from_returns(symbol, returns)
    ]
    vectors = build_recent_return_vectors(
        raw_bars(spark, rows + make_history_from_returns("THIN", [0.1] * 49))
    )
    weights_df = optimizer(
        build_input_df(spark, "portfolio_holdings", make_holdings(PORTFOLIOS)),
        vectors,
        max_entering_symbols,
    )
    results = {}
    for portfolio_id, group in weights_df.toPandas().groupby("portfolio_id"):
        assert sorted(group.symbol) == get_portfolio_symbols(portfolio_id)
        assert (group.weight >= 0).all() and group.weight.sum() == pytest.approx(1)
        results[portfolio_id] = group.iloc[0], group.weight @ np.array(
            [RETURNS[s] for s in group.symbol]
        )
    return results


@pytest.mark.parametrize(
    "entrants", [MAX_ENTERING_SYMBOLS, 3], ids=["whole", "in passes"]
)
def test_min_variance_weights_match_brute_force(spark, entrants):
    results = run_optimizer(spark, min_variance_weights, entrants)
    assert results.keys() == {1, 2, 3, 4}
    for portfolio_id, (row, daily_returns) in results.items():
        min_volatility = min(
            r.std(ddof=1)
            for r in compute_candidate_returns(portfolio_id, lambda r: np.ones(len(r)))
        )
        equal_weight_returns = np.mean(
            [RETURNS[symbol] for symbol in get_portfolio_symbols(portfolio_id)], axis=0
        )
        assert [
            row.annualized_volatility / ANNUALIZATION_FACTOR,
            daily_returns.std(ddof=1),
        ] == pytest.approx([min_volatility, min_volatility])
        assert row.equal_weight_volatility == pytest.approx(
            ANNUALIZATION_FACTOR * equal_weight_returns.std(ddof=1)
        )


@pytest.mark.parametrize(
    "entrants", [MAX_ENTERING_SYMBOLS, 3], ids=["whole", "in passes"]
)
def test_max_sharpe_weights_match_brute_force(spark, entrants):
    def compute_sharpe_ratio(daily_returns):
        return ANNUALIZATION_FACTOR * daily_returns.mean() / daily_returns.std(ddof=1)

    results = run_optimizer(spark, max_sharpe_weights, entrants)
    assert results.keys() == {
        p
        for p in PORTFOLIOS
        if any(RETURNS[s].mean() > 0 for s in get_portfolio_symbols(p))
    }
    for portfolio_id, (row, daily_returns) in results.items():
        max_sharpe = max(
            map(
                compute_sharpe_ratio,
                compute_candidate_returns(
                    portfolio_id, lambda returns: returns.mean(axis=1)
                ),
            )
        )
        assert [row.sharpe_ratio, compute_sharpe_ratio(daily_returns)] == pytest.approx(
            [max_sharpe, max_sharpe]
        )


@pytest.mark.parametrize("shape", [(30, 5), (30, 30), (10, 200)])
def test_non_negative_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=shape)
    target = rng.normal(size=shape[0])
    coefficients = solve_non_negative(matrix, target)
    negative_gradient = (target - matrix @ coefficients) @ matrix
    assert (coefficients >= 0).all() and (negative_gradient < 1e-7).all()
    np.testing.assert_allclose(negative_gradient[coefficients > 0], 0, atol=1e-7)
