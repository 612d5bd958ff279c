"""Bar ingestion queries, load reports and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import cleaning, ingest
from barloom.operators import quality, recent, reports, splits, tagging
from barloom.queries.inputs import read_bars, read_raw
from barloom.sinks.parquet import write_parquet
from barloom.sources import csv_lines, responses
from barloom.sources.tables import get_distinct_symbols, read_table
from barloom.storage import new_work_dir

# Default tickers for the close price matrix.
WATCHLIST = (
    "QALDO",
    "QEBRI",
    "QIMTA",
    "QOSVE",
    "QURVO",
    "ZALPO",
    "ZEMVI",
    "ZIVTA",
    "ZOKNE",
    "ZUDVO",
)


def extract_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each configured symbol's first valid provider response to CSV as tagged raw bars."""
    return ingest.extract_bars(
        read_table(spark, data_dir, "provider_responses"),
        read_table(spark, data_dir, "symbol_universe"),
        read_table(spark, data_dir, "symbol_metadata"),
        new_work_dir(spark, "extract"),
    ).loaded


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate provider responses, report failure reasons and quarantine invalid responses."""
    responses_df = read_table(spark, data_dir, "provider_responses")
    return ingest.screen_responses(responses_df, new_work_dir(spark, "screening"))


def failed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the configured symbols that need a retry, with the outcome of their last attempt."""
    parsed_df = responses.parse_responses(
        read_table(spark, data_dir, "provider_responses")
    )
    symbols = get_distinct_symbols(
        spark, read_table(spark, data_dir, "symbol_universe")
    )
    return responses.get_failed_symbols(
        responses.summarize_outcomes_for_symbols(parsed_df, symbols)
    )


def wide_close_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the watchlist's last 100 closes into a date-by-ticker table and write it as CSV."""
    responses_df = read_table(spark, data_dir, "provider_responses")
    return ingest.export_close_matrix(
        responses_df, WATCHLIST, new_work_dir(spark, "closes")
    ).loaded


def load_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV lines into typed rows and quarantine malformed lines."""
    lines_df = read_table(spark, data_dir, "raw_csv_lines")
    return ingest.load_csv_lines(lines_df, new_work_dir(spark, "csv-load")).loaded


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landed file's lines by the reason they were loaded, skipped or rejected."""
    lines_df = read_table(spark, data_dir, "raw_csv_lines")
    return csv_lines.audit_files(csv_lines.classify_lines(lines_df))


def load_report_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's raw record count, distinct session count and date range."""
    return reports.summarize_load_by_symbol(read_raw(spark, data_dir))


def load_report_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load totals against the expected symbols; raise if the load is empty."""
    universe_df = read_table(spark, data_dir, "symbol_universe")
    return ingest.report_load(read_raw(spark, data_dir), universe_df)


def recent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars for each symbol's last 100 sessions."""
    return recent.get_recent_sessions(read_raw(spark, data_dir))


def aligned_close_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one array of closes per symbol, aligned to the market's last 100 trading dates."""
    return recent.build_close_vectors(read_raw(spark, data_dir))


def retag_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw bars with company name, sector and industry refreshed from current metadata."""
    metadata_df = read_table(spark, data_dir, "symbol_metadata")
    retagged_df = tagging.refresh_company_tags(read_raw(spark, data_dir), metadata_df)
    return write_parquet(retagged_df, new_work_dir(spark, "retagged"))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated valid bars with each session's return and price range."""
    return cleaning.write_clean_bars(
        read_raw(spark, data_dir), new_work_dir(spark, "clean")
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars dropped and retained by cleaning per symbol; quarantine the dropped bars."""
    return cleaning.audit_cleaning(
        read_raw(spark, data_dir), new_work_dir(spark, "quality")
    )


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing trading sessions in each symbol's history."""
    calendar_df = read_table(spark, data_dir, "trading_calendar")
    return quality.find_session_gaps(read_raw(spark, data_dir), calendar_df)


def price_jump_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List large close-to-close price jumps and flag those explained by a stock split."""
    splits_df = read_table(spark, data_dir, "stock_splits")
    return splits.find_price_jumps(read_bars(spark, data_dir), splits_df)
