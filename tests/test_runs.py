"""End-to-end tests of what the batch jobs write, overwrite and reject."""

import logging
import os
from pathlib import Path

import pytest

from barloom.datasets import PORTFOLIO, RISK, SUMMARY, TECHNICAL
from barloom.errors import NoDataError
from barloom.jobs import ingest
from barloom.jobs.resume import run_resumable
from barloom.settings import AnalysisSettings, RiskSettings
from barloom.sinks.csv_folder import CsvSink
from tests.builders import (
    make_response_body,
    build_input_df,
    make_price_history,
    make_symbol_universe,
    random_walk,
    raw_bars,
    make_response,
)
from tests.compare import to_sorted_records, values

DATASETS = (TECHNICAL, PORTFOLIO, RISK, SUMMARY)
BARS = make_price_history("A", random_walk(130, seed=1)) + make_price_history(
    "B", [9.0, None, 11.0]
)
RESPONSES = [
    make_response(1, "A", None),
    make_response(2, "A", make_response_body(BARS[:130])),
    make_response(3, "B", make_response_body(BARS[130:])),
    make_response(4, "C", '{"daily":{}}'),
]
METADATA = [
    {"symbol": "A", "company_name": ' Ünï, "A" ', "sector": None, "industry": "Nails"}
]


def list_csv_paths(folder, dataset):
    return sorted(Path(folder, dataset.name).glob("*.csv"))


def test_close_matrix_export_logs_failed_tickers_and_continues(spark, folder, caplog):
    close_only_response = make_response(
        5,
        "D",
        make_response_body(
            make_price_history("D", [-1.0]), {"close_price": "4. close"}
        ),
    )
    responses_df = build_input_df(
        spark, "provider_responses", [*RESPONSES, close_only_response]
    )
    with caplog.at_level(logging.WARNING, "barloom"):
        ingest.export_close_matrix(responses_df, ["D", "C", "B"], folder, sessions=2)
    assert "no closes for C" in caplog.text
    (path,) = Path(folder, "closing_prices").glob("*.csv")
    assert path.read_text().splitlines() == [
        "trade_date,d,c,b",
        "2023-01-02,-1.0,,",
        "2023-01-03,,,",
        "2023-01-04,,,11.0",
    ]


def test_invalid_responses_are_quarantined_with_full_body(spark, folder):
    ingest.screen_responses(
        build_input_df(spark, "provider_responses", RESPONSES), folder
    )
    quarantined = to_sorted_records(
        spark.read.parquet(f"{folder}/rejected_responses"), "response_id"
    )
    assert [(row["status"], row["body"]) for row in quarantined] == [
        ("unreadable", None),
        ("empty", '{"daily":{}}'),
    ]


def test_empty_load_raises_no_data_error(spark):
    with pytest.raises(NoDataError):
        ingest.report_load(
            raw_bars(spark, []),
            build_input_df(spark, "symbol_universe", make_symbol_universe("A")),
        )


class SimulatedFailure(Exception):
    pass


class RiskWriteFailingSink(CsvSink):
    """Sink that fails after writing a partial risk dataset that looks complete."""

    def publish(self, dataset, df):
        if dataset != RISK:
            return super().publish(dataset, df)
        super().publish(dataset, df.limit(1))
        raise SimulatedFailure


def test_changed_bars_or_settings_invalidate_completed_run(spark, folder):
    def run_and_get_run_numbers(rows, settings):
        result = run_resumable(raw_bars(spark, rows), CsvSink(folder), settings)
        return set(result.finished_in_run.values())

    default = AnalysisSettings()
    weekly = AnalysisSettings(risk=RiskSettings(sessions_per_year=52))
    assert [
        run_and_get_run_numbers(BARS, default),
        run_and_get_run_numbers(BARS[1:], default),
        run_and_get_run_numbers(BARS[1:], weekly),
    ] == [{1}, {2}, {3}]
