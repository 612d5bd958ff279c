"""Analysis configuration: indicator periods, thresholds and market conventions."""

import tomllib
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame

SESSIONS_PER_YEAR = 252
COMPACT_SESSIONS = 100

CustomIndicator = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BoundedIndicator:
    """A custom indicator with a declared lookback, so an incremental refresh can skip older bars.

    A bar's values may depend on at most ``lookback`` preceding bars, including indirectly through
    other indicators. ``totals`` lists the columns that are non-null cumulative sums of such values
    over the full history.
    """

    add: CustomIndicator
    lookback: int
    totals: tuple[str, ...] = ()

    def __call__(self, bars: DataFrame) -> DataFrame:
        return self.add(bars)


@dataclass(frozen=True)
class IndicatorSettings:
    """Indicator periods (in bars) and RSI thresholds. Column names are derived from the periods."""

    short_period: int = 5
    mid_period: int = 20
    long_period: int = 50
    volatility_period: int = 20
    rsi_period: int = 14
    oversold_below: float = 30.0
    overbought_above: float = 70.0

    def __post_init__(self) -> None:
        if not 0 < self.short_period < self.mid_period < self.long_period:
            raise ValueError(
                "moving-average periods must be positive and rise from short to long"
            )
        if self.volatility_period < 2 or self.rsi_period < 1:
            raise ValueError(
                "volatility needs a period of at least 2 bars, RSI of at least 1"
            )
        if not 0 <= self.oversold_below <= self.overbought_above <= 100:
            raise ValueError("RSI bounds must be in order and lie between 0 and 100")

    @property
    def average_columns(self) -> dict[str, int]:
        """Mapping of column name to period for the short, mid and long moving averages."""
        periods = (self.short_period, self.mid_period, self.long_period)
        return {f"ma_{period}": period for period in periods}

    @property
    def signal_average_column(self) -> str:
        """Name of the moving-average column compared with the price for BUY and SELL signals."""
        return f"ma_{self.mid_period}"

    @property
    def volatility_column(self) -> str:
        """Name of the column holding the rolling standard deviation of returns."""
        return f"volatility_{self.volatility_period}d"

    @property
    def gain_column(self) -> str:
        """Name of the column holding the average gain over the RSI period."""
        return f"avg_gain_{self.rsi_period}"

    @property
    def loss_column(self) -> str:
        """Name of the column holding the average loss over the RSI period."""
        return f"avg_loss_{self.rsi_period}"

    @property
    def lookback(self) -> int:
        """Maximum number of preceding bars that a bar's indicators depend on."""
        return max(self.long_period - 1, self.volatility_period - 1, self.rsi_period)


@dataclass(frozen=True)
class RiskSettings:
    """Annualisation factor and thresholds for the risk and performance categories."""

    sessions_per_year: int = SESSIONS_PER_YEAR
    low_risk_below: float = 0.2
    medium_risk_below: float = 0.4
    average_performer_above: float = 0.05
    high_performer_above: float = 0.15

    def __post_init__(self) -> None:
        if self.sessions_per_year < 1:
            raise ValueError("a year needs at least one session")
        if self.low_risk_below > self.medium_risk_below:
            raise ValueError("the low-risk bound must not exceed the medium-risk bound")
        if self.average_performer_above > self.high_performer_above:
            raise ValueError("the average-performer bound must not exceed the high one")


DEFAULT_INDICATORS = IndicatorSettings()
DEFAULT_RISK = RiskSettings()


@dataclass(frozen=True)
class AnalysisSettings:
    """All settings that determine the contents of the four dashboard datasets."""

    indicators: IndicatorSettings = DEFAULT_INDICATORS
    risk: RiskSettings = DEFAULT_RISK
    custom_indicators: tuple[CustomIndicator, ...] = ()


DEFAULT_ANALYSIS = AnalysisSettings()


def load_settings(path: str) -> AnalysisSettings:
    """Read a TOML file whose ``[indicators]`` and ``[risk]`` tables override the defaults."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown_keys := config.keys() - {"indicators", "risk"}:
        raise ValueError(
            f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
        )
    return AnalysisSettings(
        IndicatorSettings(**config.get("indicators", {})),
        RiskSettings(**config.get("risk", {})),
    )
