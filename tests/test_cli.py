"""End-to-end CLI tests against a small file-based market dataset."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barloom.cli import main
from barloom.sources.csv_lines import HEADER_LINE
from barloom.sources.tables import get_table_path
from tests.builders import (
    make_response_body,
    build_arrow_table,
    make_bar,
    make_price_history,
    make_symbol_universe,
    make_response,
    make_trade,
    update,
)

BARS = make_price_history("AAA", [9.0, 11.0, 12.0]) + make_price_history(
    "BBB", [20.0, 19.0]
)
DATASETS = {
    "stock_technical_data",
    "portfolio_performance",
    "risk_metrics",
    "daily_market_summary",
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    tables = {
        "raw_bars": BARS,
        "bar_updates": [update(1, make_bar("BBB", 2, 18.0))],
        "provider_responses": [make_response(1, "AAA", make_response_body(BARS[:3]))],
        "symbol_universe": make_symbol_universe("AAA", "BBB"),
        "symbol_metadata": [],
        "trade_ticks": [make_trade(1, "AAA", 0, 99.0)],
    }
    data_dir = str(tmp_path_factory.mktemp("data"))
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), get_table_path(data_dir, name))
    return data_dir


def barloom(command):
    return main(command.split())


def list_file_names(directory):
    return {path.name for path in Path(directory).iterdir()}


def test_run_publishes_datasets_and_raw_csv_reproduces_reports(data, folder, capsys):
    assert barloom(f"run --data {data} --output {folder}/first") == 0
    extraction_datasets = {"raw_stock_data", "failed_symbols", "load_report"}
    assert list_file_names(f"{folder}/first") == DATASETS | extraction_datasets
    extraction_output, _, reports = capsys.readouterr().out.partition("\n\n")
    assert "|total |(all) |2 " in extraction_output
    assert "ma_20" in reports and "sharpe_ratio" in reports and "avg_rsi" in reports

    assert (
        barloom(
            f"analyse --raw-csv {folder}/first/raw_stock_data --output {folder}/second"
        )
        == 0
    )
    assert capsys.readouterr().out == reports


def test_analyse_applies_symbol_filter_and_settings(data, folder, capsys):
    Path(folder, "settings.toml").write_text("[indicators]\nmid_period = 30\n")
    options = f"--symbols BBB --settings {folder}/settings.toml --resume"
    assert barloom(f"analyse --data {data} --output {folder}/out {options}") == 0
    reports = capsys.readouterr().out
    assert "ma_30" in reports and "BBB" in reports and "AAA" not in reports


def test_analyse_publishes_symbol_files_as_tables(spark, data, folder):
    header = "date,1. open,2. high,3. low,4. close,5. volume"
    Path(folder, "CCC.csv").write_text(f"{header}\n2024-01-02,1,2,1,2,100\n")
    options = f"--symbol-files {folder} --warehouse cli_test --buckets 2 --feeds {folder}/feeds"
    assert barloom(f"analyse --data {data} --output {folder}/out {options}") == 0
    (row,) = spark.table("cli_test.risk_metrics").collect()
    assert (row.symbol, row.sector, row.current_price) == ("CCC", "Unknown", 2.0)
    assert "stock_overview" in list_file_names(f"{folder}/feeds")


def test_load_quarantines_malformed_lines(spark, data, folder):
    Path(folder, "a.csv").write_text(
        f"{HEADER_LINE}\n2024-01-02,1,2,1,2,100,AAA,,,\nbroken\n"
    )
    assert barloom(f"load {folder}/a.csv --output {folder}/out") == 0
    assert list_file_names(f"{folder}/out") == DATASETS | {"raw_bars", "quarantine"}
    assert [
        row.line_no for row in spark.read.parquet(f"{folder}/out/quarantine").collect()
    ] == [3]


def test_closes_prints_close_prices_by_symbol(data, folder, capsys):
    assert (
        barloom(
            f"closes --data {data} --symbols AAA BBB --sessions 1 --output {folder}"
        )
        == 0
    )
    assert "|2023-01-04|12.0|NULL|" in capsys.readouterr().out


def test_nightly_loads_store_and_applies_updates(data, folder, capsys):
    assert (
        barloom(f"nightly --data {data} --store {folder}/store --output {folder}/out")
        == 0
    )
    assert list_file_names(f"{folder}/out") == DATASETS
    assert "|18.0 " in capsys.readouterr().out


def test_stream_processes_files_in_landing_directory(data, folder, capsys):
    landing_dir = Path(folder, "landing")
    landing_dir.mkdir()
    pq.write_table(
        pq.read_table(get_table_path(data, "trade_ticks")),
        landing_dir / "trades.parquet",
    )
    assert (
        barloom(
            f"stream price-alerts --landing {landing_dir} --data {data} --folder {folder}"
        )
        == 0
    )
    assert "|UP " in capsys.readouterr().out


def test_query_writes_result(spark, data, folder):
    assert barloom(f"query dataset_totals --data {data} --output {folder}/totals") == 0
    assert spark.read.parquet(f"{folder}/totals").first().total_records == 5


def test_query_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        barloom("query --help")
    assert "Rank the ten stocks" in capsys.readouterr().out


def test_run_fails_when_no_symbols_are_loaded(data, folder, caplog):
    assert barloom(f"run --data {data} --symbols BBB --output {folder}") == 1
    assert "no symbol has a usable answer" in caplog.text


def test_missing_table_error_includes_table_name(spark, folder, caplog):
    assert barloom(f"query dataset_totals --data {folder}") == 1
    assert "there is no table raw_bars" in caplog.text


def test_invalid_settings_exit_with_validation_error(folder, capsys):
    Path(folder, "settings.toml").write_text("[indicators]\nmid_period = 3\n")
    with pytest.raises(SystemExit):
        barloom(f"analyse --output {folder} --settings {folder}/settings.toml")
    assert "rise from short to long" in capsys.readouterr().err
