"""Tests for validating and loading period and threshold settings."""

import pytest

from barloom.settings import (
    DEFAULT_RISK,
    IndicatorSettings,
    RiskSettings,
    load_settings,
)


@pytest.mark.parametrize(
    "changes",
    [
        {"short_period": 0},
        {"mid_period": 50},
        {"volatility_period": 1},
        {"oversold_below": 80},
    ],
)
def test_rejects_invalid_indicator_settings(changes):
    with pytest.raises(ValueError):
        IndicatorSettings(**changes)


@pytest.mark.parametrize(
    "changes",
    [{"sessions_per_year": 0}, {"low_risk_below": 1}, {"high_performer_above": 0}],
)
def test_rejects_invalid_risk_settings(changes):
    with pytest.raises(ValueError):
        RiskSettings(**changes)


def test_lookback_covers_the_longest_period():
    assert IndicatorSettings().lookback == 49
    assert IndicatorSettings(volatility_period=60).lookback == 59
    assert IndicatorSettings(rsi_period=60).lookback == 60


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("[indicators]\nrsi_period = 9\n")
    settings = load_settings(str(path))
    assert (settings.indicators, settings.risk) == (
        IndicatorSettings(rsi_period=9),
        DEFAULT_RISK,
    )


def test_rejects_unknown_toml_table(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("[indicator]\nrsi_period = 9\n")
    with pytest.raises(ValueError, match="indicator"):
        load_settings(str(path))
