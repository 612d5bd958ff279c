"""Queries that replay a stored table through a streaming job until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from barloom.queries.inputs import read_raw
from barloom.sources.tables import read_table
from barloom.storage import new_work_dir
from barloom.streaming import bars, responses, trades
from barloom.streaming.feeds import replay_table_as_stream


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest provider responses into the raw bars table."""
    stream_df, work_dir = _prepare_replay(spark, data_dir, "provider_responses")
    universe_df = read_table(spark, data_dir, "symbol_universe")
    metadata_df = read_table(spark, data_dir, "symbol_metadata")
    return responses.build_raw_bar_job(
        stream_df, universe_df, metadata_df, work_dir
    ).drain()


def stream_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest valid version of each bar from a stream of corrections and deletes."""
    stream_df, work_dir = _prepare_replay(spark, data_dir, "bar_updates")
    return bars.build_clean_bar_job(stream_df, work_dir).drain()


def stream_technical_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update indicators and signals as streamed bars are applied to the stored history."""
    stream_df, work_dir = _prepare_replay(spark, data_dir, "bar_updates")
    return bars.build_signal_job(stream_df, read_raw(spark, data_dir), work_dir).drain()


def stream_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily market summary from a stream of new and corrected bars."""
    stream_df, work_dir = _prepare_replay(spark, data_dir, "bar_updates")
    return bars.build_summary_job(
        stream_df, read_raw(spark, data_dir), work_dir
    ).drain()


def stream_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the risk dataset as raw bars arrive in micro-batches."""
    stream_df, work_dir = _prepare_replay(spark, data_dir, "raw_bars")
    return bars.build_risk_job(stream_df, work_dir).drain()


def stream_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly price bars from the trade stream."""
    stream_df, work_dir = _prepare_replay(spark, data_dir, "trade_ticks")
    return trades.build_intraday_bar_job(stream_df, work_dir).drain()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for trades that deviate by more than 5% from the last stored close."""
    stream_df, work_dir = _prepare_replay(spark, data_dir, "trade_ticks")
    return trades.build_price_alert_job(
        stream_df, read_raw(spark, data_dir), work_dir
    ).drain()


def stream_portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client portfolio's market value from the trade stream."""
    stream_df, work_dir = _prepare_replay(spark, data_dir, "trade_ticks")
    holdings_df = read_table(spark, data_dir, "portfolio_holdings")
    return trades.build_portfolio_value_job(
        stream_df, holdings_df, read_raw(spark, data_dir), work_dir
    ).drain()


def _prepare_replay(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, str]:
    """Return a stream that replays the table and a new work directory for the consuming job."""
    work_dir = new_work_dir(spark, "stream")
    return (
        replay_table_as_stream(spark, data_dir, table, f"{work_dir}/landing"),
        work_dir,
    )
