"""Subcommand handlers. Each takes the SparkSession and the parsed arguments."""

from argparse import Namespace
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.datasets import PORTFOLIO, RISK, TECHNICAL, Dataset, Destination
from barloom.errors import NoDataError
from barloom.jobs import analysis, ingest
from barloom.jobs.dashboards import publish_feeds
from barloom.jobs.nightly import NightlyMarket
from barloom.jobs.resume import run_resumable
from barloom.jobs.technical_table import TechnicalTable
from barloom.operators import reports
from barloom.operators.cleaning import clean_bars
from barloom.operators.tagging import with_company_tags
from barloom.queries.catalog import get_all_queries
from barloom.sinks.csv_folder import CsvSink, read_raw_csv
from barloom.sinks.database import get_database
from barloom.sinks.warehouse import Warehouse
from barloom.sources.csv_lines import read_landed_lines
from barloom.sources.symbol_files import read_symbol_files
from barloom.sources.tables import read_table
from barloom.streaming import bars, responses, trades
from barloom.streaming.feeds import read_landing_stream
from barloom.streaming.job import StreamJob

# Maps each streaming job to the input table whose schema its landing files must match.
STREAM_SOURCE_TABLES = {
    "raw-bars": "provider_responses",
    "clean-bars": "bar_updates",
    "signals": "bar_updates",
    "summary": "bar_updates",
    "risk": "raw_bars",
    "intraday-bars": "trade_ticks",
    "price-alerts": "trade_ticks",
    "portfolio-values": "trade_ticks",
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Build the raw CSV and the four dashboard datasets from provider responses."""
    result = analysis.run_market(
        _read_input_table(spark, args, "provider_responses"),
        args.symbols or _read_input_table(spark, args, "symbol_universe"),
        _read_input_table(spark, args, "symbol_metadata"),
        raw_folder=args.raw_output or args.output,
        output_folder=args.output,
        output_size=args.output_size,
        settings=args.settings,
    )
    _show_table("Extraction", result.load.report.orderBy(F.desc("scope"), "symbol"))
    _show_reports(result.datasets, args)


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Build the four datasets from stored bars, as CSV, catalog tables or database tables."""
    raw_df = _read_raw_bars(spark, args)
    if args.symbols:
        raw_df = ingest.select_symbols(raw_df, args.symbols, args.output).loaded
    elif raw_df.isEmpty():
        raise NoDataError("there are no bars to analyse")

    if args.resume:
        datasets = run_resumable(raw_df, CsvSink(args.output), args.settings).datasets
    elif args.jdbc:
        database = get_database(spark, args.jdbc)
        datasets = analysis.export_datasets(
            clean_bars(raw_df), database, args.output, args.settings
        )
    else:
        clean_df = clean_bars(raw_df, partitions=args.buckets)
        datasets = analysis.publish_datasets(
            clean_df, _build_destination(args), args.settings
        )
    if args.feeds:
        publish_feeds(datasets[TECHNICAL], args.feeds, args.settings)
    _show_reports(datasets, args)


def closes(spark: SparkSession, args: Namespace) -> None:
    """Export the latest closing prices, with one row per date and one column per symbol."""
    responses_df = _read_input_table(spark, args, "provider_responses")
    matrix_df = ingest.export_close_matrix(
        responses_df, args.symbols, args.output, args.sessions
    ).loaded
    _show_table(
        "Latest closes", matrix_df.orderBy("trade_date", ascending=False).limit(5)
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Build the four datasets from landed CSV files, quarantining malformed lines."""
    lines_df = read_landed_lines(spark, args.files)
    _show_reports(
        analysis.run_landed_lines(lines_df, args.output, args.settings).datasets, args
    )


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Merge bar_updates into a store (initialised from raw_bars if new) and publish its datasets."""
    market = NightlyMarket(spark, args.store, CsvSink(args.output), args.settings)
    if not market.exists():
        market.load(_read_input_table(spark, args, "raw_bars"))
    _show_reports(market.update(_read_input_table(spark, args, "bar_updates")), args)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge bar_updates into a technical table, building it from raw_bars first if needed."""
    table = TechnicalTable(spark, args.table, args.settings.indicators)
    if not table.exists():
        table.build(_read_input_table(spark, args, "raw_bars"))
    rewritten_df = table.refresh(_read_input_table(spark, args, "bar_updates"))
    _show_table("Rows rewritten", reports.compute_dataset_totals(rewritten_df))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a date range of a technical table from raw_bars, preserving applied updates."""
    table = TechnicalTable(spark, args.table, args.settings.indicators)
    table.backfill(_read_input_table(spark, args, "raw_bars"), args.first, args.last)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream landing files into a table, resuming from the last checkpoint on restart."""
    job = _build_stream_job(spark, args)
    job.start(args.every).awaitTermination()
    _show_table(args.job, job.read())


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the predefined queries."""
    result_df = get_all_queries()[args.query](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_table(args.query, result_df)


def _read_input_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    if not args.data:
        raise NoDataError(f"name the folder that holds {name} with --data")
    return read_table(spark, args.data, name)


def _read_raw_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.raw_csv:
        return read_raw_csv(spark, args.raw_csv)
    if args.symbol_files:
        untagged_df = read_symbol_files(spark, args.symbol_files)
        return with_company_tags(
            untagged_df, _read_input_table(spark, args, "symbol_metadata")
        )
    return _read_input_table(spark, args, "raw_bars")


def _build_destination(args: Namespace) -> Destination:
    if args.warehouse:
        return Warehouse(args.warehouse, args.output, args.buckets)
    return CsvSink(args.output)


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    stream_df = read_landing_stream(spark, args.landing, STREAM_SOURCE_TABLES[args.job])
    folder = args.folder
    window = args.redelivery_window

    def read_static(name: str) -> DataFrame:
        return _read_input_table(spark, args, name)

    match args.job:
        case "raw-bars":
            universe_df = read_static("symbol_universe")
            metadata_df = read_static("symbol_metadata")
            return responses.build_raw_bar_job(
                stream_df, universe_df, metadata_df, folder
            )
        case "clean-bars":
            return bars.build_clean_bar_job(stream_df, folder)
        case "signals":
            return bars.build_signal_job(
                stream_df, read_static("raw_bars"), folder, args.settings.indicators
            )
        case "summary":
            return bars.build_summary_job(
                stream_df, read_static("raw_bars"), folder, args.settings.indicators
            )
        case "risk":
            return bars.build_risk_job(stream_df, folder, args.settings.risk)
        case "intraday-bars":
            return trades.build_intraday_bar_job(
                stream_df, folder, redelivery_window=window
            )
        case "price-alerts":
            return trades.build_price_alert_job(
                stream_df, read_static("raw_bars"), folder, redelivery_window=window
            )
        case _:
            holdings_df = read_static("portfolio_holdings")
            return trades.build_portfolio_value_job(
                stream_df, holdings_df, read_static("raw_bars"), folder
            )


def _show_reports(datasets: Mapping[Dataset, DataFrame], args: Namespace) -> None:
    """Print the end-of-run reports from the published datasets."""
    latest_df = reports.get_latest_technical_rows(
        datasets[TECHNICAL], settings=args.settings.indicators
    )
    _show_table("Latest technical rows", latest_df)
    _show_table(
        "Stocks by annualised return", reports.build_risk_ranking(datasets[RISK])
    )
    _show_table(
        "Latest portfolio days", reports.get_latest_portfolio_rows(datasets[PORTFOLIO])
    )


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.show(truncate=False)
