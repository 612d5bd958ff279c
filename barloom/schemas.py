"""Input table schemas and schema utilities."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from barloom.errors import MissingColumnsError

Schema = dict[str, str]

BAR_KEY = ("symbol", "trade_date")
BAR_NUMERIC_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")
BAR_TAG_COLUMNS = ("company_name", "sector", "industry")
UNKNOWN = "Unknown"

RAW_BARS: Schema = {
    "trade_date": "date",
    **dict.fromkeys(BAR_NUMERIC_COLUMNS, "double"),
    "symbol": "string",
    **dict.fromkeys(BAR_TAG_COLUMNS, "string"),
}

# Maps each raw bar column to its CSV header, in file order.
RAW_CSV_HEADERS = {
    "trade_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "symbol": "Symbol",
    "company_name": "Company_Name",
    "sector": "Sector",
    "industry": "Industry",
}

# Sort key for the versions of a bar, most significant column first.
BAR_VERSION: Schema = {"fetched_at": "timestamp_ntz", "update_id": "bigint"}

INPUT_TABLES: dict[str, Schema] = {
    "raw_bars": RAW_BARS,
    "bar_updates": BAR_VERSION | RAW_BARS,
    "provider_responses": {
        "response_id": "bigint",
        "symbol": "string",
        "attempt": "int",
        "fetched_at": "timestamp_ntz",
        "output_size": "string",
        "body": "string",
    },
    "symbol_universe": {"entry_id": "bigint", "symbol": "string"},
    "symbol_metadata": {"symbol": "string", **dict.fromkeys(BAR_TAG_COLUMNS, "string")},
    "raw_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "trade_ticks": {
        "trade_id": "bigint",
        "symbol": "string",
        "traded_at": "timestamp_ntz",
        "price": "double",
        "shares": "bigint",
    },
    "portfolio_holdings": {
        "holding_id": "bigint",
        "portfolio_id": "bigint",
        "symbol": "string",
        "shares": "double",
        "bought_on": "date",
    },
    "stock_splits": {"symbol": "string", "ex_date": "date", "split_ratio": "double"},
    "trading_calendar": {"session_date": "date"},
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from unions and joins."""
    columns = (f"cast(null as {dtype}) as `{name}`" for name, dtype in schema.items())
    return spark.range(1).selectExpr(*columns).limit(0)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in schema order and cast to the declared types."""
    return df.selectExpr(
        *(f"cast(`{name}` as {dtype}) as `{name}`" for name, dtype in schema.items())
    )


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Fail fast with a ``MissingColumnsError`` listing all required columns missing from ``df``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"columns missing from {dataset_name}: {', '.join(missing_columns)}"
        )
