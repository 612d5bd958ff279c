"""Test forecasts on held-out dates, and unsupervised models against brute force or ground truth."""

import numpy as np
import pandas as pd
import pytest

from barloom.errors import ConvergenceError
from barloom.models.direction import NEXT_SESSION_DIRECTION
from barloom.models.factors import compute_factor_loadings
from barloom.models.forecasting import fit_and_evaluate, predict
from barloom.models.kmeans import fit_kmeans
from barloom.models.segments import detect_market_regimes, cluster_risk_profiles
from barloom.models.volatility import NEXT_MONTH_VOLATILITY
from barloom.operators.cleaning import clean_bars
from barloom.operators.indicators import with_indicators
from barloom.operators.return_vectors import build_recent_return_vectors
from tests.builders import (
    START_DATE,
    make_bar,
    make_price_history,
    raw_bars,
    get_session_date,
    make_history_from_returns,
)
from tests.compare import to_sorted_records

CUTOFF = get_session_date(200)
EDGE_CASE_ROWS = [
    *make_price_history("FLAT", [10.0] * 300),
    *make_price_history("BLIND", [9.0, 11.0] * 150, open_price=None),
    *make_history_from_returns(
        "STRAY", [0.01, -0.02] * 140 + [9.0] + [0.01, -0.02] * 9
    ),
    *make_history_from_returns("NEW", [0.01, -0.02, 0.03] * 20, get_session_date(240)),
]


def make_autocorrelated_market():
    """Return bars with positively autocorrelated returns and per-stock volatility, plus edge cases."""
    rng, rows = np.random.default_rng(6), []
    for symbol_index in range(25):
        shocks = pd.Series(rng.normal(0, rng.uniform(0.02, 0.06), 300))
        rows += make_history_from_returns(
            f"S{symbol_index}", shocks.ewm(alpha=0.6, adjust=False).mean()
        )
    return rows + EDGE_CASE_ROWS


def build_technical_df(spark, rows):
    return with_indicators(clean_bars(raw_bars(spark, rows)))


def roc_area(scores, is_positive):
    num_positives = is_positive.sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (~is_positive).sum())


def test_direction_model_beats_chance_and_reports_roc_auc(spark, folder):
    technical_df = build_technical_df(spark, make_autocorrelated_market())
    result = fit_and_evaluate(
        NEXT_SESSION_DIRECTION, technical_df, CUTOFF, f"{folder}/model"
    )
    forecasts_pdf = result.forecasts.toPandas()
    assert (
        forecasts_pdf.trade_date.min() == CUTOFF
        and forecasts_pdf.prob_up.between(0, 1).all()
    )
    assert "NEW" in set(forecasts_pdf.symbol) and "BLIND" not in set(
        forecasts_pdf.symbol
    )
    roc_auc = roc_area(forecasts_pdf.prob_up, forecasts_pdf.label == 1)
    assert roc_auc > 0.64
    assert result.quality["roc_area"] == pytest.approx(roc_auc, abs=1e-3)


def test_volatility_model_beats_current_volatility_baseline(spark, folder):
    technical_df = build_technical_df(spark, make_autocorrelated_market())
    result = fit_and_evaluate(
        NEXT_MONTH_VOLATILITY, technical_df, CUTOFF, f"{folder}/model"
    )
    forecasts_pdf = result.forecasts.toPandas()
    assert (forecasts_pdf.forecast_volatility > 0).all() and "FLAT" not in set(
        forecasts_pdf.symbol
    )
    errors = [
        (np.log(forecasts_pdf[name] / forecasts_pdf.actual_volatility) ** 2).mean()
        for name in ("forecast_volatility", "current_volatility")
    ]
    assert list(result.quality.values()) == pytest.approx(errors)
    assert errors[0] < 0.9 * errors[1]


@pytest.mark.parametrize(
    "task", [NEXT_SESSION_DIRECTION, NEXT_MONTH_VOLATILITY], ids=lambda t: t.name
)
def test_saved_model_reproduces_forecasts_without_future_data(spark, folder, task):
    rows = make_autocorrelated_market()
    as_of_date = get_session_date(230)
    result = fit_and_evaluate(
        task, build_technical_df(spark, rows), CUTOFF, f"{folder}/all"
    )
    point_in_time_df = build_technical_df(
        spark, [row for row in rows if row["trade_date"] <= as_of_date]
    )
    fit_and_evaluate(task, point_in_time_df, CUTOFF, f"{folder}/known")
    live_forecasts_df = predict(
        task, task.load_model(f"{folder}/known"), task.examples(point_in_time_df)
    )

    def collect_as_of_forecasts(forecasts_df):
        condition = (
            forecasts_df.trade_date == as_of_date
        ) & forecasts_df.symbol.startswith("S")
        return {
            row.symbol: row[task.name]
            for row in forecasts_df.where(condition).collect()
        }

    assert collect_as_of_forecasts(live_forecasts_df) == pytest.approx(
        collect_as_of_forecasts(result.forecasts), rel=1e-6
    )


@pytest.mark.parametrize(
    ("task", "fallback"),
    [(NEXT_SESSION_DIRECTION, "0.5"), (NEXT_MONTH_VOLATILITY, "current_volatility")],
    ids=["direction", "volatility"],
)
def test_forecast_falls_back_to_baseline_without_training_data(
    spark, folder, task, fallback
):
    result = fit_and_evaluate(
        task, build_technical_df(spark, EDGE_CASE_ROWS), START_DATE, f"{folder}/model"
    )
    is_fallback_df = result.forecasts.selectExpr(f"{task.name} = {fallback}").distinct()
    assert result.model is None and is_fallback_df.collect() == [(True,)]


@pytest.mark.parametrize("stocks", [2, 90])
def test_factor_loadings_match_correlation_matrix_eigendecomposition(spark, stocks):
    rng = np.random.default_rng(7)
    factor_returns = rng.normal(0, 1, (3, 60)) * [[0.03], [0.02], [0.01]]
    returns = rng.normal(0.5, 1, (stocks, 3)) @ factor_returns / 2 + rng.normal(
        0, 0.005, (stocks, 60)
    )
    rows = [
        row
        for n, series in enumerate(returns)
        for row in make_history_from_returns(f"S{n:02}", series)
    ]
    rows += [
        *rows[:70],
        *make_history_from_returns("STEADY", [0.01] * 60),
        make_bar("ONCE", 0, 9.0),
    ]
    loadings_pdf = compute_factor_loadings(
        build_recent_return_vectors(raw_bars(spark, rows))
    ).toPandas()

    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(returns))
    assert set(loadings_pdf.factor) == set(range(1, min(stocks, 3) + 1))
    for factor, group in loadings_pdf.sort_values("symbol").groupby("factor"):
        expected = eigenvectors[:, -factor] * np.sqrt(eigenvalues[-factor])
        assert group.loading.sum() > -1e-9
        np.testing.assert_allclose(
            group.loading * np.sign(group.loading @ expected), expected, atol=1e-8
        )
        np.testing.assert_allclose(group.explained_share, eigenvalues[-factor] / stocks)


def test_factor_loadings_are_empty_for_empty_input(spark):
    assert (
        compute_factor_loadings(
            build_recent_return_vectors(raw_bars(spark, []))
        ).collect()
        == []
    )


def test_risk_profile_clusters_converge_and_beat_volatility_quintiles(spark):
    rng, rows = np.random.default_rng(8), []
    for symbol_index in range(103):
        returns = rng.normal(0, rng.uniform(0.005, 0.05), 60)
        rows += make_history_from_returns(
            f"S{symbol_index}", returns, volume=float(10 ** rng.integers(2, 8))
        )
    profiles_pdf = cluster_risk_profiles(
        clean_bars(raw_bars(spark, rows + EDGE_CASE_ROWS))
    ).toPandas()
    profiles_pdf = profiles_pdf.sort_values(
        ["annualized_volatility", "symbol"], ignore_index=True
    )
    assert len(profiles_pdf) == 106 and set(profiles_pdf.cluster) == {1, 2, 3, 4, 5}
    assert (
        profiles_pdf.groupby("cluster")
        .annualized_volatility.mean()
        .is_monotonic_increasing
    )

    features = profiles_pdf[
        ["annualized_return", "annualized_volatility", "log_volume"]
    ]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(profiles_pdf.cluster).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == profiles_pdf.cluster).mean() >= 0.95

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    assert compute_inertia(profiles_pdf.cluster) <= compute_inertia(
        np.repeat(range(5), [22, 21, 21, 21, 21])
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    amplitudes = {"A": 0.01, "B": 0.01, "C": 0.01, "D": 0.03, "E": 0.03, "F": 0.01}
    rows = [
        row
        for symbol, amplitude in amplitudes.items()
        for row in make_history_from_returns(symbol, [amplitude, -amplitude] * 25)
    ]
    profiles = to_sorted_records(
        cluster_risk_profiles(clean_bars(raw_bars(spark, rows))), "symbol"
    )
    assert [row["cluster"] for row in profiles] == [1, 1, 1, 2, 2, 1]


def test_regime_detection_recovers_ground_truth_without_lookahead(spark):
    regime_params = {
        "calm": (0.0, 0.003),
        "trending": (0.006, 0.003),
        "stressed": (0.0, 0.03),
    }
    true_regimes = np.repeat(["calm", "trending", "calm", "stressed", "calm"] * 2, 100)
    rng = np.random.default_rng(9)
    market_returns = np.array(
        [rng.normal(*regime_params[regime]) for regime in true_regimes]
    )
    rows = [
        row
        for n in range(8)
        for row in make_history_from_returns(f"S{n}", rng.normal(market_returns, 0.005))
    ]
    volatile_future_rows = make_history_from_returns(
        "S0", rng.normal(0.02, 0.1, 600), get_session_date(len(true_regimes))
    )

    def detect_regimes(rows):
        regimes_df = detect_market_regimes(
            clean_bars(raw_bars(spark, rows)), refit_dates=500
        )
        return regimes_df.toPandas().sort_values("trade_date")

    regimes_pdf = detect_regimes(rows + EDGE_CASE_ROWS[:600])
    assert list(regimes_pdf.in_sample) == [True] * 500 + [False] * 500
    is_past_warmup = np.arange(len(true_regimes)) % 100 >= 20
    assert (regimes_pdf.regime == true_regimes)[is_past_warmup].groupby(
        regimes_pdf.in_sample
    ).mean().min() > 0.9
    expected_start_dates = regimes_pdf.trade_date.where(
        regimes_pdf.regime != regimes_pdf.regime.shift()
    ).ffill()
    assert list(regimes_pdf.regime_start) == list(expected_start_dates)
    assert list(
        detect_regimes(rows + EDGE_CASE_ROWS[:600] + volatile_future_rows).regime[
            :1_000
        ]
    ) == list(regimes_pdf.regime)


def test_kmeans_raises_when_not_converged(spark):
    points_df = spark.range(100).selectExpr(
        "array(double(id)) as point", "int(id > 0) as start"
    )
    with pytest.raises(ConvergenceError):
        fit_kmeans(points_df, points_df.start, clusters=2, dimensions=1, max_steps=2)


def test_constant_prices_are_classified_as_calm(spark):
    regimes_df = detect_market_regimes(
        clean_bars(raw_bars(spark, make_price_history("FLAT", [10.0] * 30)))
    )
    assert {row.regime for row in regimes_df.collect()} == {"calm"}
