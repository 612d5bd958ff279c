"""Audits of the stored bars against the provider, the trade feed, corrections and splits."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.filters import traded_on
from barloom.operators import reconciliation, signal_changes, tagging, ticks
from barloom.operators.cleaning import clean_bar_subset
from barloom.queries.inputs import read_raw
from barloom.sources.tables import read_table


def provider_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between each symbol's stored bars and its first usable provider response."""
    responses_df = read_table(spark, data_dir, "provider_responses")
    return reconciliation.reconcile_with_provider(
        responses_df, read_raw(spark, data_dir)
    )


def trade_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades outside the stored bar's price range, per symbol and session."""
    ticks_df = read_table(spark, data_dir, "trade_ticks")
    raw_df = read_raw(spark, data_dir).filter(
        traded_on(ticks.collect_session_dates(ticks_df))
    )
    return reconciliation.reconcile_with_trades(
        ticks.deduplicate_trades(ticks_df), clean_bar_subset(raw_df, tags=())
    )


def restated_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published signals that were changed by later corrections."""
    updates_df = read_table(spark, data_dir, "bar_updates")
    return signal_changes.find_restated_signals(read_raw(spark, data_dir), updates_df)


def split_distorted_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published signals that are artefacts of a split in the unadjusted prices."""
    splits_df = read_table(spark, data_dir, "stock_splits")
    return signal_changes.find_split_distorted_signals(
        read_raw(spark, data_dir), splits_df
    )


def company_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name, sector and industry each symbol was loaded with, by date range."""
    return tagging.build_tag_history(read_raw(spark, data_dir))
