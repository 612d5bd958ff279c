"""Publish all dashboard feeds in one run from a precomputed technical dataset."""

import logging

from pyspark.sql import DataFrame

from barloom.operators import dashboards, market, risk
from barloom.settings import DEFAULT_ANALYSIS, AnalysisSettings
from barloom.sinks.csv_folder import write_csv

_log = logging.getLogger(__name__)


def publish_feeds(
    technical_df: DataFrame, folder: str, settings: AnalysisSettings = DEFAULT_ANALYSIS
) -> dict[str, DataFrame]:
    """Write each feed as CSV to its own subfolder and return the written tables by name.

    Each feed rescans ``technical_df``. If it is a warehouse table bucketed by symbol, the scans
    benefit from column pruning and none of the feeds shuffles the bars.
    """
    feeds = {
        "stock_overview": dashboards.stock_overview(
            dashboards.filter_trailing_year(technical_df)
        ),
        "price_chart_points": dashboards.chart_points(technical_df),
        "rsi_heatmap": dashboards.rsi_heatmap(technical_df, settings.indicators),
        "trend_streaks": dashboards.trend_streaks(technical_df),
        "signal_distribution": dashboards.compute_signal_distribution(technical_df),
        "market_breadth": market.compute_market_breadth(technical_df),
        "sector_performance": market.compute_sector_performance(technical_df),
        "risk_return_matrix": risk.build_risk_return_matrix(
            risk.risk_metrics(technical_df, settings.risk)
        ),
    }
    published = {name: write_csv(df, f"{folder}/{name}") for name, df in feeds.items()}
    _log.info("%d dashboard feeds published in %s", len(published), folder)
    return published
