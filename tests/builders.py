"""Test data builders. All symbols, companies, prices and provider responses are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import INPUT_TABLES, to_ddl
from barloom.sources.responses import PROVIDER_FIELDS

Row = dict[str, Any]

START_DATE = date(2023, 1, 2)
BASE_TIMESTAMP = datetime(2024, 12, 16, 12)

_ARROW_TYPES = {
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(table_name: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table with an input table's schema; omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def build_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Row]
) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), to_ddl(INPUT_TABLES[table_name])
    )


def raw_bars(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return build_input_df(spark, "raw_bars", rows)


def get_session_date(offset: int, start: date = START_DATE) -> date:
    """Return the date ``offset`` weekdays after ``start``."""
    return np.busday_offset(start, offset, roll="forward").item()


def make_bar(
    symbol: str, day: date | int, close: float | None, /, **overrides: Any
) -> Row:
    """Build a default bar that opens at 10. An integer ``day`` is a session offset from ``START_DATE``."""
    close_or_default = close if close is not None else 10.0
    return {
        "trade_date": get_session_date(day) if isinstance(day, int) else day,
        "open_price": 10.0,
        "high_price": max(10.0, close_or_default) + 0.5,
        "low_price": min(10.0, close_or_default) - 0.5,
        "close_price": close,
        "volume": 1_000.0,
        "symbol": symbol,
        "company_name": f"{symbol} Works",
        "sector": "Tools",
        "industry": "Hammers",
    } | overrides


def make_price_history(
    symbol: str,
    closes: Iterable[float | None],
    start: date = START_DATE,
    /,
    **overrides: Any,
) -> list[Row]:
    """Build one bar per closing price, on consecutive weekdays."""
    return [
        make_bar(symbol, get_session_date(n, start), close, **overrides)
        for n, close in enumerate(closes)
    ]


def make_history_from_returns(
    symbol: str, returns: Iterable[float], start: date = START_DATE, /, **overrides: Any
) -> list[Row]:
    """Build a price history with the given open-to-close returns."""
    return make_price_history(
        symbol, (10.0 * (1 + float(r)) for r in returns), start, **overrides
    )


def random_walk(length: int, seed: int) -> list[float]:
    """Generate a geometric random walk of prices starting near 10, rounded to cents."""
    log_returns = np.random.default_rng(seed).normal(0, 0.02, length)
    return (10 * np.exp(log_returns.cumsum())).round(2).tolist()


def update(update_id: int, bar: Row, minute: int | None = None) -> Row:
    """Build a bar update fetched ``minute`` minutes after noon (default: ``update_id`` minutes)."""
    fetched_at = BASE_TIMESTAMP + timedelta(
        minutes=update_id if minute is None else minute
    )
    return bar | {"update_id": update_id, "fetched_at": fetched_at}


def make_response_body(
    bars: Sequence[Row], fields: Mapping[str, str] = PROVIDER_FIELDS
) -> str:
    """Serialize bars in the provider's JSON format, newest first."""
    daily = {
        row["trade_date"].isoformat(): {
            field: None if row[column] is None else f"{row[column]:.4f}"
            for column, field in fields.items()
        }
        for row in reversed(bars)
    }
    return json.dumps({"meta": {}, "daily": daily})


def make_response(response_id: int, symbol: str, body: str | None) -> Row:
    return {
        "response_id": response_id,
        "symbol": symbol,
        "attempt": 1,
        "fetched_at": BASE_TIMESTAMP + timedelta(seconds=response_id),
        "output_size": "full",
        "body": body,
    }


def make_symbol_universe(*symbols: str) -> list[Row]:
    """Build one symbol universe row per symbol."""
    return [
        {"entry_id": entry_id, "symbol": symbol}
        for entry_id, symbol in enumerate(symbols)
    ]


def make_trade(
    trade_id: int, symbol: str, minute: float, price: float | None, shares: int = 10
) -> Row:
    """Build a trade executed ``minute`` minutes after noon."""
    traded_at = BASE_TIMESTAMP + timedelta(minutes=minute)
    return {
        "trade_id": trade_id,
        "symbol": symbol,
        "traded_at": traded_at,
        "price": price,
        "shares": shares,
    }


def make_holdings(portfolios: Mapping[int, Iterable[str]]) -> list[Row]:
    """Build one undated lot of ten shares for each portfolio and symbol."""
    pairs = (
        (portfolio_id, symbol)
        for portfolio_id, symbols in portfolios.items()
        for symbol in symbols
    )
    return [
        {
            "holding_id": holding_id,
            "portfolio_id": portfolio_id,
            "symbol": symbol,
            "shares": 10.0,
        }
        for holding_id, (portfolio_id, symbol) in enumerate(pairs)
    ]
