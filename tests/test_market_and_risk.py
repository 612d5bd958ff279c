"""Tests for the portfolio, market summary and risk datasets and their derived reports."""

import math

import pyarrow as pa
import pytest

from barloom.operators import market, reports
from barloom.operators.cleaning import clean_bars
from barloom.operators.indicators import with_indicators
from barloom.operators.risk import (
    risk_metrics,
    compute_total_return_metrics,
    with_categories,
)
from barloom.operators.splits import adjust_for_splits
from barloom.settings import RiskSettings
from tests.builders import (
    make_bar,
    build_input_df,
    make_price_history,
    raw_bars,
    get_session_date,
    make_history_from_returns,
)
from tests.compare import to_sorted_records


@pytest.fixture(scope="module")
def days(spark):
    rows = [
        make_bar("A", 0, 10.0, open_price=None),
        make_bar("A", 1, 11.0),
        make_bar("B", 1, 13.0, volume=3_000.0),
        make_bar("A", 2, 9.0),
        make_bar("A", 3, 8.0, open_price=0.0),
    ]
    return market.aggregate_market_by_date(
        with_indicators(clean_bars(raw_bars(spark, rows)))
    )


def test_portfolio_performance_accumulates_non_null_returns(days):
    portfolio = (
        market.portfolio_performance(days).toArrow().sort_by("trade_date").to_pydict()
    )
    assert portfolio["avg_portfolio_price"] == [10.0, 12.0, 9.0, 8.0]
    assert portfolio["total_volume"] == [1_000, 4_000, 1_000, 1_000]
    assert portfolio["portfolio_volatility"] == pytest.approx(
        [None, math.sqrt(0.02), None, None]
    )
    assert portfolio["cumulative_return"] == pytest.approx([None, 0.2, 0.1, 0.1])
    assert portfolio["portfolio_value_normalized"] == pytest.approx(
        [None, 120, 110, 110]
    )


def test_market_summary_counts_signals(days):
    summary = (
        market.build_market_summary(days).toArrow().sort_by("trade_date").to_pydict()
    )
    assert summary["market_avg_volume"] == [1_000, 2_000, 1_000, 1_000]
    assert summary["buy_signals"] == [0, 1, 0, 0]
    assert summary["sell_signals"] == [0, 0, 1, 1]
    assert summary["overbought_count"] == [1, 2, 0, 0]
    assert summary["oversold_count"] == [0, 0, 0, 1]


@pytest.fixture(scope="module")
def risk(spark):
    rows = [
        *reversed(make_history_from_returns("MOVES", [0.01, 0.03, -0.01])),
        *make_history_from_returns("STEADY", [0.01] * 9),
        make_bar("ONCE", 0, 10.1),
        make_bar("BLIND", 0, 10.0, open_price=None),
        make_bar("STEADY", 9, 10.0, company_name=None),
    ]
    return risk_metrics(clean_bars(raw_bars(spark, rows)))


def test_risk_metrics_match_expected_values(risk):
    metrics_by_company = {row["company_name"]: row for row in to_sorted_records(risk)}
    volatile_row = metrics_by_company["MOVES Works"]
    assert volatile_row["current_price"] == 9.9
    assert volatile_row["annualized_return"] == pytest.approx(2.52)
    assert volatile_row["annualized_volatility"] == pytest.approx(0.02 * math.sqrt(252))
    assert volatile_row["sharpe_ratio"] == pytest.approx(math.sqrt(252) / 2)
    assert volatile_row["price_range_pct"] == pytest.approx(0.4 / 9.9)

    columns = ("volatility", "sharpe_ratio", "risk_category", "performance_category")
    assert {
        name: tuple(map(metrics_by_company[name].get, columns))
        for name in metrics_by_company
        if name != "MOVES Works"
    } == {
        "STEADY Works": (0.0, 0.0, "Low Risk", "High Performer"),
        "ONCE Works": (None, 0.0, "High Risk", "High Performer"),
        "BLIND Works": (None, 0.0, "High Risk", "Underperformer"),
        None: (None, 0.0, "High Risk", "Underperformer"),
    }


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (RiskSettings(), ["Low Under", "Medium Average", "High High"]),
        (
            RiskSettings(252, 0.3, 0.5, 0.0, 0.1),
            ["Low Average", "Low High", "Medium High"],
        ),
    ],
)
def test_metric_at_threshold_gets_worse_category(spark, settings, expected):
    metrics = {
        "annualized_volatility": [0.19, 0.2, 0.4],
        "annualized_return": [0.05, 0.15, 0.16],
    }
    categorized_rows = with_categories(
        spark.createDataFrame(pa.table(metrics)), settings
    ).collect()
    for row, labels in zip(categorized_rows, expected, strict=True):
        risk_label, performance_label = labels.split()
        assert row.risk_category == f"{risk_label} Risk"
        assert row.performance_category.startswith(performance_label)


def test_ranking_breaks_ties_by_symbol_and_sorts_null_returns_last(risk):
    ranking = to_sorted_records(reports.build_risk_ranking(risk), "place")
    assert [row["symbol"] for row in ranking] == [
        "MOVES",
        "ONCE",
        "STEADY",
        "STEADY",
        "BLIND",
    ]


def test_top_performers_report_returns_as_percentages(risk):
    (top_performer,) = to_sorted_records(reports.get_top_performers(risk, count=1))
    assert list(top_performer.values()) == [1, "MOVES", "MOVES Works", 252.0]


def test_latest_rows_fall_back_to_earlier_dates(spark):
    rows = [
        *make_price_history("b", [1.0] * 3),
        *make_price_history("Z", [1.0] * 3),
        *make_price_history("A", [1.0, 1.0, None]),
    ]
    raw_df = reports.filter_latest_traded_symbols(
        raw_bars(spark, [*rows, make_bar("OLD", 0, 1.0)]), 3
    )
    latest_rows = to_sorted_records(
        reports.get_latest_technical_rows(with_indicators(clean_bars(raw_df)), 3),
        "place",
    )
    actual = [(row["trade_date"], row["symbol"]) for row in latest_rows]
    assert actual == [
        (get_session_date(2), "Z"),
        (get_session_date(2), "b"),
        (get_session_date(1), "A"),
    ]


def test_dataset_totals_handle_empty_input(spark):
    (totals,) = to_sorted_records(
        reports.compute_dataset_totals(clean_bars(raw_bars(spark, [])))
    )
    assert list(totals.values()) == [0, 0, None, None]


def test_total_return_is_split_adjusted(spark):
    bars_df = clean_bars(
        raw_bars(spark, make_price_history("A", [20.0, 22.0, 11.0, 12.0]))
    )
    split = {"symbol": "A", "ex_date": get_session_date(2), "split_ratio": 2.0}
    (row,) = to_sorted_records(
        compute_total_return_metrics(
            adjust_for_splits(bars_df, build_input_df(spark, "stock_splits", [split]))
        )
    )
    assert row["total_return"] == pytest.approx(0.2)
    assert row["sortino_ratio"] is None
