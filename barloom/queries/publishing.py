"""Queries for the four dashboard datasets, their publishing pipelines and end-of-run reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.datasets import PORTFOLIO, RAW, RISK, SUMMARY, TECHNICAL, Dataset
from barloom.jobs import analysis
from barloom.jobs.dashboards import publish_feeds
from barloom.operators import cleaning, indicators, market, reports
from barloom.plans.lookback import latest_dates
from barloom.plans.sizing import get_fixed_partition_count
from barloom.queries.inputs import read_bars, read_raw, read_risk, read_technical
from barloom.schemas import BAR_TAG_COLUMNS
from barloom.sinks.csv_folder import BarCount, CsvSink
from barloom.sinks.database import get_configured_database
from barloom.sinks.warehouse import Warehouse
from barloom.sources.tables import read_table
from barloom.storage import new_work_dir

_LATEST_ROW_COUNT = 5


def technical_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned bars with moving averages, momentum, volatility, RSI and signals."""
    count_bars = read_raw(spark, data_dir).count
    return _publish_csv(
        TECHNICAL, read_technical(spark, data_dir, *BAR_TAG_COLUMNS), count_bars
    )


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the equal-weight portfolio's daily performance, with its value indexed to 100."""
    daily_df = market.aggregate_market_by_date(read_technical(spark, data_dir))
    return _publish_csv(PORTFOLIO, market.portfolio_performance(daily_df))


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each stock's annualised return, volatility, Sharpe ratio and categories."""
    return _publish_csv(RISK, read_risk(spark, data_dir))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the market's daily average price, volume and RSI, along with signal counts."""
    daily_df = market.aggregate_market_by_date(read_technical(spark, data_dir))
    return _publish_csv(SUMMARY, market.build_market_summary(daily_df))


def full_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on provider responses and return control totals for all outputs."""
    run = _run_market(spark, data_dir, "full")
    return reports.compute_control_totals({RAW: run.load.loaded} | run.datasets)


def run_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return record and attempt counts for each configured symbol."""
    return _run_market(spark, data_dir, "full").load.report


def compact_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on each symbol's last 100 sessions and return the risk dataset."""
    return _run_market(spark, data_dir, "compact").datasets[RISK]


def custom_universe_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse stored bars for the configured symbols only and return the portfolio dataset."""
    universe_df = read_table(spark, data_dir, "symbol_universe")
    work_dir = new_work_dir(spark, "universe-run")
    return analysis.run_for_symbols(
        read_raw(spark, data_dir), universe_df, work_dir
    ).datasets[PORTFOLIO]


def landed_csv_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four datasets from landed CSV lines and return their control totals."""
    lines_df = read_table(spark, data_dir, "raw_csv_lines")
    run = analysis.run_landed_lines(lines_df, new_work_dir(spark, "landed-run"))
    return reports.compute_control_totals(run.datasets)


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four datasets to a new catalog database and return control totals by year."""
    tables = analysis.publish_datasets(
        read_bars(spark, data_dir, *BAR_TAG_COLUMNS), _create_warehouse(spark)
    )
    return reports.compute_control_totals(tables, by_year=True).drop(
        "first_date", "last_date"
    )


def dashboard_feeds_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard feeds from one bucketed technical table and return their row counts."""
    warehouse = _create_warehouse(spark, buckets=get_fixed_partition_count(spark))
    bars_df = cleaning.clean_bars(
        read_raw(spark, data_dir), partitions=warehouse.buckets
    )
    technical_df = warehouse.publish(TECHNICAL, indicators.with_indicators(bars_df))
    return reports.count_table_rows(
        publish_feeds(technical_df, new_work_dir(spark, "feeds"))
    )


def database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the four datasets into the configured database and return their control totals."""
    work_dir = new_work_dir(spark, "export")
    database = get_configured_database(spark, f"{work_dir}/database")
    tables = analysis.export_datasets(
        read_bars(spark, data_dir, *BAR_TAG_COLUMNS), database, work_dir
    )
    return reports.compute_control_totals(tables)


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, symbol count and date range of the cleaned bars."""
    return reports.compute_dataset_totals(
        cleaning.filter_usable_bars(read_raw(spark, data_dir))
    )


def latest_technical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent rows of the technical dataset."""
    raw_df = reports.filter_latest_traded_symbols(
        read_raw(spark, data_dir), _LATEST_ROW_COUNT
    )
    technical_df = indicators.with_indicators(
        cleaning.clean_bar_subset(raw_df, tags=())
    )
    return reports.get_latest_technical_rows(technical_df, _LATEST_ROW_COUNT)


def latest_portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio performance for the five most recent trading days."""
    raw_df = read_raw(spark, data_dir)
    dates = latest_dates(cleaning.filter_usable_bars(raw_df), _LATEST_ROW_COUNT) or [
        date.max
    ]
    technical_df = indicators.compute_indicators_between(
        raw_df, dates[0], dates[-1], tags=()
    )
    return reports.get_latest_portfolio_rows(
        market.aggregate_market_by_date(technical_df), _LATEST_ROW_COUNT
    )


def risk_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten stocks with the highest annualised return."""
    return reports.build_risk_ranking(read_risk(spark, data_dir))


def top_performers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stocks with their annualised return as a percentage."""
    return reports.get_top_performers(read_risk(spark, data_dir))


def _publish_csv(
    dataset: Dataset, rows: DataFrame, expected_bars: BarCount | None = None
) -> DataFrame:
    work_dir = new_work_dir(rows.sparkSession, "dashboard")
    return CsvSink(work_dir, expected_bars).publish(dataset, rows)


def _create_warehouse(spark: SparkSession, buckets: int | None = None) -> Warehouse:
    """Create a warehouse whose database is unique to this run and named after its directory."""
    location = new_work_dir(spark, "market")
    return Warehouse(location.rpartition("/")[2].replace("-", "_"), location, buckets)


def _run_market(
    spark: SparkSession, data_dir: str, output_size: str
) -> analysis.MarketRun:
    work_dir = new_work_dir(spark, "market-run")
    return analysis.run_market(
        read_table(spark, data_dir, "provider_responses"),
        read_table(spark, data_dir, "symbol_universe"),
        read_table(spark, data_dir, "symbol_metadata"),
        raw_folder=f"{work_dir}/raw",
        output_folder=f"{work_dir}/dashboard",
        output_size=output_size,
    )
