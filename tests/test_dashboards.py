"""Tests for dashboard feeds and their physical plans on a bucketed table."""

from datetime import date

import pytest

from barloom.datasets import TECHNICAL
from barloom.operators import dashboards, downside, risk
from barloom.operators.cleaning import clean_bars
from barloom.operators.indicators import with_indicators
from barloom.sinks.warehouse import Warehouse
from tests.builders import (
    make_bar,
    make_price_history,
    random_walk,
    raw_bars,
    get_session_date,
)
from tests.compare import get_physical_plan, values

BARS = make_price_history("A", random_walk(300, seed=1)) + make_price_history(
    "B", [9.0, None, 11.0], sector=None
)


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory):
    warehouse = Warehouse(
        "feed_test", str(tmp_path_factory.mktemp("bucketed")), buckets=2
    )
    return warehouse.publish(
        TECHNICAL, with_indicators(clean_bars(raw_bars(spark, BARS)))
    )


@pytest.mark.parametrize(
    "feed",
    [
        dashboards.chart_points,
        dashboards.rsi_heatmap,
        dashboards.trend_streaks,
        risk.risk_metrics,
    ],
)
def test_per_symbol_feeds_avoid_shuffle_on_bucketed_table(bucketed, feed):
    assert "Exchange" not in get_physical_plan(feed(bucketed))


def test_weekly_resampling_spans_year_boundary(spark):
    rows = [
        make_bar("A", date(2024, 12, 31), 11.0, open_price=0.0),
        make_bar("A", date(2025, 1, 2), 12.0),
    ]
    weekly_df = dashboards.resample_bars(clean_bars(raw_bars(spark, rows)), ["week"])
    columns = ("period_start", "open_price", "close_price", "volume", "change_pct")
    assert values(weekly_df, *columns) == [
        (date(2024, 12, 30), 10.0, 12.0, 2_000, None)
    ]


def test_chart_downsampling_keeps_endpoints_and_earliest_extrema(spark):
    bars_df = clean_bars(
        raw_bars(
            spark, make_price_history("A", [10.0, 11.0, 30.0, 5.0, 30.0, 5.0, 12.0])
        )
    )
    points_df = dashboards.chart_points(bars_df, slots=1)
    assert values(points_df, "trade_date") == [
        (get_session_date(n),) for n in (0, 2, 3, 6)
    ]


def test_max_drawdown_spans_peak_to_recovery(spark):
    bars_df = clean_bars(
        raw_bars(
            spark, make_price_history("A", [8.0, 16.0, 12.0, 4.0, 4.0, 16.0, 12.0])
        )
    )
    drawdowns_df = downside.compute_max_drawdowns(
        bars_df.withColumnRenamed("close_price", "adj_close")
    )
    assert values(drawdowns_df) == [
        (
            "A",
            0.75,
            get_session_date(1),
            get_session_date(3),
            get_session_date(5),
            0.25,
            3,
        )
    ]
