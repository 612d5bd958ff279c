"""Tests for how many times each job scans its input."""

import pytest
from barloom.datasets import TECHNICAL
from barloom.jobs.resume import run_resumable
from barloom.operators.reports import compute_control_totals
from barloom.queries.publishing import technical_dataset
from barloom.sinks import csv_folder
from barloom.sinks.csv_folder import CsvSink
from barloom.sinks.parquet import write_parquet
from barloom.sources.tables import get_table_path
from tests.builders import (
    make_bar,
    make_price_history,
    random_walk,
    raw_bars,
    get_session_date,
)
from tests.compare import assert_same_rows, run_sql_on_rows
from tests.event_log import task_metrics

MARKET_BARS = [
    row
    for n in range(3)
    for row in make_price_history(f"S{n}", random_walk(1_000, seed=n))
]
# Synthetic data quality issues: a duplicated history, a long trading halt, missing tags and a null close.
EDGE_CASE_BARS = [
    *MARKET_BARS,
    *MARKET_BARS[:1_000],
    *make_price_history("HALT", random_walk(60, seed=3), company_name=None, sector=""),
    make_bar("HALT", 990, 12.0, company_name=None, sector=""),
    make_bar("HALT", 991, None),
]
NULL_KEY_BARS = [
    make_bar(None, 990, 1.0),
    make_bar("S0", 990, 2.0) | {"trade_date": None},
]
DATE_RANGE = get_session_date(988), get_session_date(992)


def write_raw_bars(spark, folder, rows):
    return write_parquet(
        raw_bars(spark, rows).coalesce(1), get_table_path(folder, "raw_bars")
    )


def count_full_scans(tasks, rows):
    """Count the full scans of a single file containing the given rows."""
    return sum(task["Input Metrics"]["Records Read"] == len(rows) for task in tasks)


def test_run_reusing_technical_csv_scans_raw_bars_once(spark, folder):
    raw_df = write_raw_bars(spark, folder, EDGE_CASE_BARS)
    sink = CsvSink(f"{folder}/out")
    run_resumable(raw_df, sink)
    with task_metrics(spark, folder) as tasks:
        reused_df = run_resumable(raw_df, sink).datasets[TECHNICAL]
    assert_same_rows(
        reused_df, run_sql_on_rows("technical_dataset", raw_bars=EDGE_CASE_BARS)
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) == len(
        EDGE_CASE_BARS
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_BARS + NULL_KEY_BARS * 2, []], ids=["odd", "empty"]
)
def test_describe_does_not_rescan_technical_csv(spark, folder, rows):
    raw_df = raw_bars(spark, rows)
    first_run, second_run = (run_resumable(raw_df, CsvSink(folder)) for _ in range(2))
    expected = (
        compute_control_totals(first_run.datasets)
        .drop("first_date", "last_date")
        .toArrow()
    )
    for run in (first_run, second_run):
        assert_same_rows(run.describe().drop("finished_in_run"), expected)
    assert not [
        path for path in first_run.describe().inputFiles() if TECHNICAL.name in path
    ]


def test_codec_selection_skips_row_count_for_large_source_files(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(csv_folder, "_PLAIN_SOURCE_BYTES", 1_000)
    write_raw_bars(spark, folder, EDGE_CASE_BARS)
    with task_metrics(spark, folder) as tasks:
        published_df = technical_dataset(spark, folder)
    assert all(path.endswith(".csv.gz") for path in published_df.inputFiles())
    assert_same_rows(
        published_df, run_sql_on_rows("technical_dataset", raw_bars=EDGE_CASE_BARS)
    )
    assert count_full_scans(tasks, EDGE_CASE_BARS) == 2
