"""Readers for input tables and symbol lists."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barloom import storage
from barloom.errors import NoDataError
from barloom.schemas import INPUT_TABLES, conform_to_schema, require_columns

Symbols = DataFrame | Sequence[str]


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema; raise if the table or a column is missing."""
    schema = INPUT_TABLES[name]
    path = get_table_path(data_dir, name)
    if not storage.exists(spark, path):
        raise NoDataError(f"there is no table {name} at {path}")
    df = spark.read.parquet(path)
    require_columns(df, schema, name)
    return conform_to_schema(df, schema)


def get_distinct_symbols(spark: SparkSession, symbols: Symbols) -> DataFrame:
    """Return the distinct symbols from a Python list or a DataFrame with a ``symbol`` column."""
    if isinstance(symbols, DataFrame):
        return symbols.select("symbol").distinct()
    if isinstance(symbols, str):
        raise TypeError("expected a list of symbols, not one string")
    return spark.createDataFrame(
        pa.table({"symbol": pa.array(sorted(set(symbols)), pa.string())})
    )
