"""Standalone cleaning jobs that write clean bars and audit the dropped ones."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.sessions import Sessions
from barloom.operators.cleaning import clean_bars, is_usable
from barloom.operators.quality import get_dropped_bars, summarize_quality_by_symbol
from barloom.operators.repair import repair_price_history, with_outlier_flag
from barloom.operators.splits import adjust_for_splits
from barloom.plans.lineage import materialize, observe_metrics
from barloom.schemas import BAR_KEY
from barloom.sinks.parquet import write_parquet

_log = logging.getLogger(__name__)


def write_clean_bars(raw_df: DataFrame, folder: str) -> DataFrame:
    """Write ``clean_bars`` under ``folder``, log the row count and return the written table."""
    clean_df, observation = observe_metrics(clean_bars(raw_df), records=F.count("*"))
    written_df = write_parquet(clean_df, f"{folder}/clean_bars")
    _log.info("%(records)d records after cleaning", observation.get)
    return written_df


def audit_cleaning(raw_df: DataFrame, folder: str) -> DataFrame:
    """Quarantine dropped bars with reasons in ``dropped_bars``; return per-symbol quality metrics."""
    write_parquet(get_dropped_bars(raw_df), f"{folder}/dropped_bars")
    return summarize_quality_by_symbol(raw_df)


def write_repaired_history(
    raw_df: DataFrame, splits_df: DataFrame, calendar_df: DataFrame, folder: str
) -> DataFrame:
    """Write gap-filled, split-adjusted closes to ``repaired_prices``, outliers to ``stray_bars``."""
    adjusted_df = adjust_for_splits(clean_bars(raw_df, tags=()), splits_df)
    flagged_df = materialize(
        with_outlier_flag(adjusted_df.select(*BAR_KEY, "adj_close", "adj_volume"))
    )
    write_parquet(
        flagged_df.filter("is_stray").drop("is_stray"), f"{folder}/stray_bars"
    )
    dropped_keys_df = raw_df.filter(~is_usable()).select(*BAR_KEY).distinct()
    repaired_df = repair_price_history(
        flagged_df, dropped_keys_df, Sessions.of(calendar_df, "session_date")
    )
    return write_parquet(repaired_df, f"{folder}/repaired_prices")
