"""Readers for the preprocessed inputs shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.cleaning import clean_bars
from barloom.operators.indicators import with_indicators
from barloom.operators.return_vectors import ReturnVectors, build_recent_return_vectors
from barloom.operators.risk import RISK_TAGS, risk_metrics
from barloom.operators.splits import adjust_for_splits
from barloom.sources.tables import read_table


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bars table."""
    return read_table(spark, data_dir, "raw_bars")


def read_bars(spark: SparkSession, data_dir: str, *tag_columns: str) -> DataFrame:
    """Return cleaned bars, keeping only the requested tag columns."""
    return clean_bars(read_raw(spark, data_dir), tag_columns)


def read_technical(spark: SparkSession, data_dir: str, *tag_columns: str) -> DataFrame:
    """Return cleaned bars with the standard indicators and only the requested tag columns."""
    return with_indicators(read_bars(spark, data_dir, *tag_columns))


def read_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bars adjusted for stock splits."""
    return adjust_for_splits(
        read_bars(spark, data_dir), read_table(spark, data_dir, "stock_splits")
    )


def read_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk metrics for each stock."""
    return risk_metrics(read_bars(spark, data_dir, *RISK_TAGS))


def read_return_vectors(spark: SparkSession, data_dir: str) -> ReturnVectors:
    """Build the trailing-year return vector for each active symbol."""
    return build_recent_return_vectors(read_raw(spark, data_dir))
