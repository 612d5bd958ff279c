"""Streaming jobs that maintain tables from daily bars and their corrections."""

from pyspark.sql import DataFrame

from barloom.datasets import RISK
from barloom.functions.signals import SIGNAL_COLUMNS
from barloom.jobs.daily_table import DailyTable
from barloom.jobs.technical_table import TechnicalTable
from barloom.operators.cleaning import (
    is_usable,
    filter_usable_bars,
    with_session_metrics,
)
from barloom.operators.revisions import newest_versions
from barloom.operators.running_risk import (
    RISK_TOTALS,
    update_risk_totals,
    compute_risk_from_totals,
)
from barloom.schemas import BAR_KEY, RAW_BARS
from barloom.settings import (
    DEFAULT_INDICATORS,
    DEFAULT_RISK,
    IndicatorSettings,
    RiskSettings,
)
from barloom.sinks.keyed_table import DELETED, KeyedTable
from barloom.streaming.job import StreamJob, build_upsert_job


def build_clean_bar_job(updates_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that upserts each bar's latest version, cleaned, or deletes it if unusable."""
    latest_df = with_session_metrics(
        newest_versions(updates_df).withColumn(DELETED, ~is_usable())
    )
    metric_columns = ("daily_return", "price_range", "price_range_pct")
    return build_upsert_job(
        latest_df.select(*RAW_BARS, *metric_columns, "update_id", DELETED),
        BAR_KEY,
        job_dir,
    )


def build_risk_job(
    raw_df: DataFrame, job_dir: str, settings: RiskSettings = DEFAULT_RISK
) -> StreamJob:
    """Build a job that updates the risk dataset from raw bars, even if out of order or duplicated.

    The state is one row per symbol. Its processed dates are committed atomically with its totals,
    so replaying a batch after a restart is idempotent.
    """
    table = KeyedTable(raw_df.sparkSession, f"{job_dir}/table", RISK_TOTALS, RISK.key)
    return StreamJob(
        job_dir,
        raw_df,
        apply_batch=lambda batch_df, _: table.apply(
            update_risk_totals(table.read(), filter_usable_bars(batch_df))
        ),
        read=lambda: compute_risk_from_totals(table.read(), settings),
    )


def build_technical_job(
    updates_df: DataFrame, table: TechnicalTable, job_dir: str
) -> StreamJob:
    """Build a job that refreshes all columns of an existing technical table from streamed bars."""
    return StreamJob(
        job_dir, updates_df, lambda batch_df, _: table.refresh(batch_df), table.read
    )


def build_signal_job(
    updates_df: DataFrame,
    history_df: DataFrame,
    job_dir: str,
    settings: IndicatorSettings = DEFAULT_INDICATORS,
) -> StreamJob:
    """Build a job that maintains indicators and signals for the streamed bars.

    The raw bars in ``history_df`` seed the table and are read only on the first run in ``job_dir``.
    """
    columns = [
        "close_price",
        *settings.average_columns,
        settings.volatility_column,
        "rsi",
        *SIGNAL_COLUMNS,
    ]
    table = TechnicalTable(
        updates_df.sparkSession, f"{job_dir}/table", settings, columns
    )
    if not table.exists():
        table.seed(history_df)
    return StreamJob(
        job_dir,
        updates_df,
        apply_batch=lambda batch_df, _: table.refresh(batch_df),
        read=lambda: table.read_updated().select(*BAR_KEY, *columns),
    )


def build_summary_job(
    updates_df: DataFrame,
    history_df: DataFrame,
    job_dir: str,
    settings: IndicatorSettings = DEFAULT_INDICATORS,
) -> StreamJob:
    """Build a job that incrementally updates the daily market summary from streamed bars.

    The raw bars in ``history_df`` seed the table and are read only on the first run in ``job_dir``.
    """
    table = DailyTable(updates_df.sparkSession, f"{job_dir}/table", settings)
    if not table.exists():
        table.build(history_df)
    return StreamJob(
        job_dir,
        updates_df,
        apply_batch=lambda batch_df, _: table.refresh(batch_df),
        read=table.read_summary,
    )
