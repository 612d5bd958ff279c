"""Test correlations and approximate algorithms against brute-force results."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barloom.functions.vectors import normalize_rows
from barloom.operators import similarity
from barloom.operators.cleaning import clean_bars
from barloom.operators.correlation import (
    find_correlation_clusters,
    compute_industry_correlations,
)
from barloom.operators.dashboards import estimate_signal_symbol_counts
from barloom.operators.downside import estimate_return_quantiles
from barloom.operators.indicators import with_indicators
from barloom.operators.return_vectors import ReturnVectors, build_recent_return_vectors
from barloom.operators.similarity import Banding, find_correlated_pairs
from barloom.plans.lineage import materialize
from tests.builders import (
    make_bar,
    make_price_history,
    random_walk,
    raw_bars,
    get_session_date,
    make_history_from_returns,
)
from tests.compare import run_sql_on_rows


def make_chain_correlated_industry():
    """Return bars where each stock is highly correlated with the previously generated one.

    The data also includes missing dates, duplicates and periods of constant returns.
    """
    rng = np.random.default_rng(1)
    returns, rows = rng.normal(0, 0.02, 90), []
    for symbol_index in rng.permutation(20):
        returns = 0.85 * returns + 0.5 * rng.normal(0, 0.02, 90)
        rows += [
            row
            for row in make_history_from_returns(f"S{symbol_index:02}", returns)
            if rng.random() > 0.15
        ]
    return [
        *rows,
        *rows[:200],
        *make_history_from_returns("STALE", [0.01] * 60 + [0.5, -0.5] * 15),
        *make_history_from_returns("EARLY", returns[:60]),
        *make_history_from_returns("SHORT", returns[:49]),
        *make_history_from_returns("LOST", returns, industry="Unknown"),
        *make_history_from_returns("MOVED", returns),
        make_bar("MOVED", 90, 10.0, industry="Nails"),
    ]


def test_return_vectors_cover_latest_dates_of_active_symbols(spark):
    rows = [
        *make_history_from_returns("BUSY", [0.5, 0.1, 0.0, -0.1]) * 2,
        *make_history_from_returns("LATE", [0.1, 0.2], get_session_date(2)),
        *make_history_from_returns("QUIET", [0.1, 0.1, 0.0, 0.0]),
        make_bar("DIRTY", 9, None),
    ]
    vectors = build_recent_return_vectors(
        raw_bars(spark, rows), sessions=3, min_moves=2
    )
    assert dict(vectors.rows.collect()) == {
        "BUSY": pytest.approx([0.1, 0.0, -0.1]),
        "LATE": pytest.approx([0.0, 0.1, 0.2]),
    }


def test_pair_search_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(2)
    factor_returns = rng.normal(0, 0.02, (12, 60))
    returns_by_symbol = {
        f"S{n:03}": factor_returns[n % 12] + rng.normal(0, 0.006, 60)
        for n in range(150)
    }
    returns_by_symbol |= {f"COPY{n}": factor_returns[0] for n in range(20)}
    rows = [
        row
        for symbol, returns in returns_by_symbol.items()
        for row in make_history_from_returns(symbol, returns)
    ]
    vectors = build_recent_return_vectors(
        raw_bars(spark, rows + make_history_from_returns("STEADY", [0.01] * 60))
    )

    corr_matrix = pd.DataFrame(returns_by_symbol).corr()
    pairs = combinations(sorted(returns_by_symbol), 2)
    expected_pairs = {
        pair: corr_matrix.at[pair] for pair in pairs if corr_matrix.at[pair] >= 0.9
    }
    rows = find_correlated_pairs(vectors, bucket_series=4).collect()
    actual_pairs = {(row.symbol_a, row.symbol_b): row.correlation for row in rows}
    assert len(rows) == len(actual_pairs) >= 0.97 * len(expected_pairs) > 500
    assert actual_pairs == pytest.approx(
        {pair: expected_pairs[pair] for pair in actual_pairs}
    )


def make_market_with_correlated_pairs(num_series, twins):
    """Generate return series that share a market factor.

    The last `twins` series are noisy copies of the first `twins` series.
    """
    rng = np.random.default_rng(4)
    returns = rng.uniform(0, 1, (num_series, 1)) * rng.normal(size=252)
    returns += rng.normal(size=(num_series, 252))
    returns[-twins:] = returns[:twins] + rng.normal(0, 0.48, (twins, 252))
    return returns


def test_pair_search_generates_few_candidates_despite_common_market_factor(
    spark, monkeypatch
):
    returns = make_market_with_correlated_pairs(3_000, twins=300)
    table = pa.table(
        {"symbol": [f"{n:04}" for n in range(3_000)], "returns": list(returns)}
    )
    candidate_dfs = []
    original_candidate_pairs = similarity.candidate_pairs

    def spy_candidate_pairs(*args):
        candidate_dfs.append(materialize(original_candidate_pairs(*args)))
        return candidate_dfs[0]

    monkeypatch.setattr(similarity, "candidate_pairs", spy_candidate_pairs)
    pairs = find_correlated_pairs(
        ReturnVectors(spark.createDataFrame(table), 252)
    ).collect()
    actual_pairs = {(int(row.symbol_a), int(row.symbol_b)) for row in pairs}
    expected_pairs = set(
        map(tuple, np.argwhere(np.triu(np.corrcoef(returns), 1) >= 0.9).tolist())
    )
    assert (
        actual_pairs <= expected_pairs
        and len(actual_pairs) >= 0.97 * len(expected_pairs) > 200
    )
    assert candidate_dfs[0].count() < 0.001 * 3_000 * 2_999 / 2


@pytest.mark.parametrize(("series", "share"), [(50_000, 0.3), (5_000_000, 0.01)])
def test_lsh_bands_are_sized_by_observed_collision_rate(series, share):
    unit_vectors = normalize_rows(
        make_market_with_correlated_pairs(3_000, twins=1)[:-1]
    )
    banding = Banding.for_search(
        unit_vectors[:1_000], series, 256, threshold=0.9, miss_rate=0.005
    )
    hyperplanes = np.random.default_rng(5).normal(
        size=(banding.bands, 252, banding.bits)
    )
    buckets = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(banding.bits))
    bucket_sizes = np.concatenate([np.unique_counts(band).counts for band in buckets])
    assert bucket_sizes @ (bucket_sizes - 1) / len(unit_vectors) ** 2 < share


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = np.random.default_rng(3)
    rows = [
        row
        for n in range(60)
        for row in make_history_from_returns(f"S{n}", rng.normal(0, 0.02, 400))
    ]
    rows += [
        *rows[:500],
        make_bar("ONCE", 0, 11.0, sector=None),
        make_bar("BLIND", 0, 9.0, open_price=0.0),
    ]
    bars_pdf = (
        run_sql_on_rows("clean_bars", raw_bars=rows)
        .to_pandas()
        .dropna(subset="daily_return")
    )
    years = pd.to_datetime(bars_pdf.trade_date).dt.year
    returns_by_sector_year = dict(
        list(bars_pdf.daily_return.groupby([bars_pdf.sector.fillna("Unknown"), years]))
    )

    estimates = estimate_return_quantiles(
        clean_bars(raw_bars(spark, rows)).repartition(5)
    ).collect()
    assert len(estimates) == 7 * len(returns_by_sector_year) == 21
    for row in estimates:
        returns = returns_by_sector_year[row.sector, row.trade_year]
        rank = (returns <= row.return_quantile).sum()
        assert (
            row.observations == len(returns)
            and row.return_quantile in returns.to_numpy()
        )
        assert abs(rank - len(returns) * row.level / 100) <= 0.001 * len(returns) + 1


def test_signal_symbol_counts_approximate_exact_distinct_counts(spark):
    rows = [
        row
        for n in range(3_000)
        for row in make_price_history(
            f"S{n}", random_walk(4, n), get_session_date(n % 3 + 257)
        )
    ]
    rows += [*rows[:99], make_bar("EARLY", 0, 9.0)]
    technical_pdf = run_sql_on_rows("technical_dataset", raw_bars=rows).to_pandas()
    months = technical_pdf.trade_date.astype(str).str[:7]

    estimates = estimate_signal_symbol_counts(
        with_indicators(clean_bars(raw_bars(spark, rows)))
    ).collect()
    assert {row.period for row in estimates} == {*months, *months.str[:4], "all"}
    for row in estimates:
        period_pdf = technical_pdf[months.str.startswith(row.period.replace("all", ""))]
        zone_pdfs = [
            period_pdf[period_pdf.rsi_signal == zone]
            for zone in ("OVERSOLD", "OVERBOUGHT")
        ]
        assert row.bars == len(period_pdf)
        assert row[2:] == pytest.approx(
            [pdf.symbol.nunique() for pdf in (period_pdf, *zone_pdfs)], rel=0.03
        )
