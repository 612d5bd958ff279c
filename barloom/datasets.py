"""Definitions of the four dashboard datasets and the protocol for sinks that store them."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from barloom.schemas import BAR_KEY


@dataclass(frozen=True)
class Dataset:
    """A published table. The sum of ``control_column`` is its control total for reconciliation."""

    name: str
    key: tuple[str, ...]
    control_column: str

    @property
    def is_dated(self) -> bool:
        """Whether the key includes ``trade_date``."""
        return "trade_date" in self.key

    @property
    def has_row_per_bar(self) -> bool:
        """Whether the dataset's grain is one row per bar rather than an aggregate."""
        return self.key == BAR_KEY


RAW = Dataset("raw_stock_data", BAR_KEY, "close_price")
TECHNICAL = Dataset("stock_technical_data", BAR_KEY, "rsi")
PORTFOLIO = Dataset(
    "portfolio_performance", ("trade_date",), "portfolio_value_normalized"
)
RISK = Dataset(
    "risk_metrics", ("symbol", "company_name", "sector"), "annualized_volatility"
)
SUMMARY = Dataset("daily_market_summary", ("trade_date",), "buy_signals")


class Destination(Protocol):
    """A sink for published datasets: a CSV folder, a warehouse or a database."""

    def publish(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads the stored dataset."""
