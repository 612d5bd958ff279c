"""Tests on real market data from spring 2025, with expected values obtained outside this library."""

import math
from datetime import date

import pytest

from barloom.operators import reports
from barloom.operators.cleaning import clean_bars
from barloom.operators.indicators import with_indicators
from barloom.operators.risk import risk_metrics
from tests.builders import make_price_history, raw_bars, make_history_from_returns

# Closing prices for the 20 sessions from 2025-04-28 to 2025-05-23.
CLOSES = {
    "AAPL": """210.14 211.21 212.5 213.32 205.35 198.89 198.51 196.25 197.49 198.53
        210.79 212.93 212.33 211.45 211.26 208.78 206.86 202.09 201.36 195.27""",
    "AMD": """96.39 96.06 97.35 96.65 98.8 100.59 98.62 100.36 101.7 102.84
        108.12 112.46 117.72 114.99 117.17 114.74 113.51 112.06 110.71 110.31""",
    "AMZN": """187.7 187.39 184.42 190.2 189.98 186.35 185.01 188.71 192.08 193.06
        208.64 211.37 210.25 205.17 205.59 206.16 204.07 201.12 203.1 200.99""",
}

# 20-bar moving average, RSI and their signals for the last of those sessions.
EXPECTED_INDICATORS = {
    "AAPL": (205.7655, 45.10546241211469, "SELL", "NEUTRAL"),
    "AMD": (106.0575, 64.79902557856272, "BUY", "NEUTRAL"),
    "AMZN": (197.068, 66.6288050885961, "BUY", "NEUTRAL"),
}

# Mean and standard deviation of session returns over each symbol's full history.
RETURN_MOMENTS = {
    "CRM": (9.192191340818917e-4, 0.022236663925997897),
    "AMZN": (5.189305891581347e-4, 0.0255846591357424),
    "AAPL": (4.586753422099361e-4, 0.019994126355627428),
    "AMD": (-5.873312432400365e-4, 0.03233289760240539),
}

# Sharpe ratio and categories derived from RETURN_MOMENTS, in descending order of return.
EXPECTED_RISK_RATINGS = {
    "CRM": (0.6562203495757557, "Medium Risk", "High Performer"),
    "AMZN": (0.32198074932300225, "High Risk", "Average Performer"),
    "AAPL": (0.3641692164249173, "Medium Risk", "Average Performer"),
    "AMD": (-0.2883624769929532, "High Risk", "Underperformer"),
}


def test_indicators_match_reference_values(spark):
    rows = [
        row
        for symbol, closes in CLOSES.items()
        for row in make_price_history(
            symbol, map(float, closes.split()), date(2025, 4, 28)
        )
    ]
    technical_df = with_indicators(clean_bars(raw_bars(spark, rows)))
    latest_rows = (
        reports.get_latest_technical_rows(technical_df, len(CLOSES))
        .orderBy("place")
        .collect()
    )
    assert [row.symbol for row in latest_rows] == list(EXPECTED_INDICATORS)
    for row in latest_rows:
        moving_average, rsi, *signals = EXPECTED_INDICATORS[row.symbol]
        assert [row.ma_20, row.rsi] == pytest.approx([moving_average, rsi], rel=1e-12)
        assert [row.ma_signal, row.rsi_signal] == signals


def test_risk_metrics_match_reference_values(spark):
    rows = []
    for symbol, (mean, stddev) in RETURN_MOMENTS.items():
        offset = stddev / math.sqrt(2)
        rows += make_history_from_returns(symbol, [mean - offset, mean + offset])
    risk_df = risk_metrics(clean_bars(raw_bars(spark, rows)))
    ranking = reports.build_risk_ranking(risk_df).orderBy("place").collect()
    assert [row.symbol for row in ranking] == list(EXPECTED_RISK_RATINGS)
    for row in risk_df.collect():
        sharpe_ratio, *categories = EXPECTED_RISK_RATINGS[row.symbol]
        assert row.sharpe_ratio == pytest.approx(sharpe_ratio, rel=1e-10)
        assert [row.risk_category, row.performance_category] == categories
