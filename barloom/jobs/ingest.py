"""Ingest provider responses or landed CSV lines as raw bars, quarantining rejected records."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.datasets import RAW
from barloom.errors import NoDataError
from barloom.operators.recent import build_close_matrix
from barloom.operators.reports import build_extraction_report, summarize_load
from barloom.operators.tagging import with_company_tags
from barloom.plans.joins import filter_by_keys
from barloom.plans.lineage import materialize, materialize_with_metrics
from barloom.plans.overlap import run_concurrently
from barloom.schemas import RAW_CSV_HEADERS
from barloom.settings import COMPACT_SESSIONS
from barloom.sinks.csv_folder import write_csv, write_raw_csv, write_report_csv
from barloom.sinks.parquet import write_parquet
from barloom.sources import csv_lines
from barloom.sources.responses import (
    OK,
    response_summary_columns,
    parse_responses,
    get_failed_symbols,
    summarize_outcomes_for_symbols,
    explode_bars,
)
from barloom.sources.tables import Symbols, get_distinct_symbols

# Number of most recent sessions kept per symbol for each output size; None keeps all.
OUTPUT_SIZES = {"full": None, "compact": COMPACT_SESSIONS}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The ``loaded`` and ``rejected`` rows of an ingestion job, read back from storage.

    ``records`` is the loaded row count, or None if the job did not compute it.
    """

    loaded: DataFrame
    rejected: DataFrame
    records: int | None = field(default=None, kw_only=True)


@dataclass(frozen=True)
class Extraction(LoadResult):
    """The result of loading provider responses, with the raw CSV ``path`` and load ``report``."""

    path: str
    report: DataFrame


def extract_bars(
    responses_df: DataFrame,
    symbols: Symbols,
    metadata_df: DataFrame,
    folder: str,
    output_size: str = "full",
) -> Extraction:
    """Write each requested symbol's first valid response as raw CSV, enriched with company metadata.

    Under ``folder``, bars go to ``raw_stock_data``, symbols with no valid response to
    ``failed_symbols`` and a per-symbol report to ``load_report``. If no symbol loads, raise
    ``NoDataError`` and leave the existing bars in place.
    """
    if output_size not in OUTPUT_SIZES:
        raise ValueError(f"output size must be one of {', '.join(OUTPUT_SIZES)}")
    symbols_df = get_distinct_symbols(responses_df.sparkSession, symbols)
    parsed_df = parse_responses(filter_by_keys(responses_df, symbols_df))
    # Join the metadata before exploding the bars, while there is still one row per symbol.
    tagged_df = with_company_tags(
        summarize_outcomes_for_symbols(parsed_df, symbols_df), metadata_df
    )
    outcomes_df, metrics = materialize_with_metrics(
        tagged_df.withColumns(response_summary_columns(OUTPUT_SIZES[output_size])),
        expected=F.count("*"),
        loaded=F.count("response_id"),
        records=F.sum("records"),
    )
    write_failed_symbols = partial(
        write_csv, get_failed_symbols(outcomes_df), f"{folder}/failed_symbols"
    )
    _log.info("%(loaded)d of %(expected)d symbols loaded", metrics)
    if not metrics["loaded"]:
        write_failed_symbols()
        raise NoDataError(f"no symbol has a usable answer; see {folder}/failed_symbols")
    path = f"{folder}/{RAW.name}"
    loaded_df, failed_df, report_df = run_concurrently(
        responses_df.sparkSession,
        lambda: write_raw_csv(
            explode_bars(outcomes_df, latest=OUTPUT_SIZES[output_size]), path
        ),
        write_failed_symbols,
        lambda: write_csv(
            build_extraction_report(outcomes_df, responses_df), f"{folder}/load_report"
        ),
    )
    _log.info(
        "%d records with %s in %s",
        metrics["records"],
        ", ".join(RAW_CSV_HEADERS.values()),
        path,
    )
    return Extraction(loaded_df, failed_df, path, report_df, records=metrics["records"])


def select_symbols(raw_df: DataFrame, symbols: Symbols, folder: str) -> LoadResult:
    """Filter the stored bars to the requested symbols and report symbols that have no bars.

    Those go to ``missing_symbols`` under ``folder``. Raise ``NoDataError`` if no symbol has bars.
    """
    bar_counts_df = raw_df.groupBy("symbol").agg(F.count("*").alias("records"))
    requested_df, metrics = materialize_with_metrics(
        get_distinct_symbols(raw_df.sparkSession, symbols).join(
            bar_counts_df, "symbol", "left"
        ),
        chosen=F.count("*"),
        found=F.count("records"),
        records=F.sum("records"),
    )
    unmatched_df = requested_df.filter("records is null").select("symbol")
    missing_df = write_csv(unmatched_df, f"{folder}/missing_symbols")
    _log.info("%(found)d of %(chosen)d chosen symbols have bars", metrics)
    if not metrics["found"]:
        raise NoDataError("none of the chosen symbols has any bars")
    return LoadResult(
        filter_by_keys(raw_df, requested_df.select("symbol")),
        missing_df,
        records=metrics["records"],
    )


def export_close_matrix(
    responses_df: DataFrame,
    tickers: Sequence[str],
    folder: str,
    sessions: int = COMPACT_SESSIONS,
) -> LoadResult:
    """Write the latest closes to ``closing_prices`` as CSV, pivoted to one column per ticker.

    A ticker with no valid response is reported as failed and its column is left empty.
    """
    filtered_df = responses_df.filter(F.col("symbol").isin(*tickers))
    parsed_df = parse_responses(filtered_df, required=["close_price"])
    outcomes_df, metrics = materialize_with_metrics(
        summarize_outcomes_for_symbols(
            parsed_df, get_distinct_symbols(responses_df.sparkSession, tickers)
        ),
        failed=F.collect_list(F.when(F.col("response_id").isNull(), F.col("symbol"))),
    )
    if metrics["failed"]:
        _log.warning("no closes for %s", ", ".join(sorted(metrics["failed"])))
    matrix_df = build_close_matrix(explode_bars(outcomes_df, latest=sessions), tickers)
    written_df = write_report_csv(matrix_df, f"{folder}/closing_prices", ["trade_date"])
    return LoadResult(written_df, get_failed_symbols(outcomes_df))


def screen_responses(responses_df: DataFrame, folder: str) -> DataFrame:
    """Give every answer its status, and quarantine ``rejected_responses`` in ``folder``."""
    is_rejected = F.col("status") != OK
    parsed_df = materialize(
        parse_responses(responses_df)
        .drop("daily")
        .withColumn("body", F.when(is_rejected, F.col("body")))
    )
    write_parquet(parsed_df.filter(is_rejected), f"{folder}/rejected_responses")
    return parsed_df.select(
        "response_id", "symbol", "status", "entries", "missing_columns"
    )


def load_csv_lines(lines_df: DataFrame, folder: str) -> LoadResult:
    """Write valid lines to ``raw_bars`` and malformed lines to ``quarantine``."""
    text_if_invalid = F.when(F.col("outcome") != csv_lines.GOOD, F.col("line_text"))
    classified_df = materialize(
        csv_lines.classify_lines(lines_df).withColumn("line_text", text_if_invalid)
    )
    return LoadResult(
        write_parquet(csv_lines.get_valid_lines(classified_df), f"{folder}/raw_bars"),
        write_parquet(
            csv_lines.get_malformed_lines(classified_df), f"{folder}/quarantine"
        ),
    )


def report_load(raw_df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Log a load's row count and columns and return its totals. Raise ``NoDataError`` if empty."""
    totals_df, metrics = materialize_with_metrics(
        summarize_load(raw_df, universe_df), records=F.max("total_records")
    )
    if not metrics["records"]:
        raise NoDataError("the load holds no records")
    _log.info(
        "%d records loaded with columns %s",
        metrics["records"],
        ", ".join(raw_df.columns),
    )
    return totals_df
