"""Tests for cleaning raw bars and auditing dropped rows."""

import logging
import math

import pytest

from barloom.errors import MissingColumnsError
from barloom.jobs.cleaning import audit_cleaning, write_clean_bars
from barloom.operators import cleaning
from barloom.operators.cleaning import clean_bars, clean_bar_subset
from tests.builders import make_bar, make_price_history, raw_bars
from tests.compare import assert_same_rows, to_sorted_records, run_sql_on_rows, values


def test_drops_bars_without_positive_close_and_volume(spark):
    invalid_bars = [
        *make_price_history("CLOSE", [None, 0.0, -1.0, math.nan]),
        *(
            make_bar("VOLUME", day, 1.0, volume=v)
            for day, v in enumerate([None, 0.0, -1.0, math.nan])
        ),
    ]
    valid_bar = make_bar(
        "KEPT", 0, 1.0, open_price=None, high_price=None, low_price=-1.0
    )
    assert values(
        clean_bars(raw_bars(spark, [*invalid_bars, valid_bar])), "symbol"
    ) == [("KEPT",)]


def test_computes_session_metrics(spark):
    rows = [
        make_bar("A", 0, 11.0, high_price=12.0, low_price=9.0, volume=5e9),
        make_bar("A", 1, 11.0, open_price=0.0, high_price=9.0, low_price=12.0),
    ]
    normal_row, edge_case_row = to_sorted_records(
        clean_bars(raw_bars(spark, rows)), "trade_date"
    )
    metric_columns = ("daily_return", "price_range", "price_range_pct", "volume")
    assert [normal_row[column] for column in metric_columns] == [
        0.1,
        3.0,
        0.3,
        5_000_000_000,
    ]
    assert [edge_case_row[column] for column in metric_columns] == [
        None,
        -3.0,
        None,
        1_000,
    ]


@pytest.mark.parametrize(
    "listed", [cleaning.MAX_HOT_SYMBOLS, 0], ids=["few hot", "many hot"]
)
def test_removes_duplicates_for_hot_and_cold_symbols(spark, monkeypatch, listed):
    monkeypatch.setattr(cleaning, "MAX_HOT_SYMBOLS", listed)
    cold_symbol_rows = [make_bar(symbol, 0, 9.0) for symbol in ("A", "A", "a", "A ")]
    rows = (
        cold_symbol_rows
        + make_price_history("HOT", [9.0, 11.0], sector=None) * cleaning.HOT_SYMBOL_ROWS
    )
    assert_same_rows(
        clean_bars(raw_bars(spark, rows)), run_sql_on_rows("clean_bars", raw_bars=rows)
    )


def test_clean_bar_subset_applies_same_cleaning_rules(spark):
    rows = (
        make_price_history("A", [9.0, None, 11.0], sector=None)
        + make_price_history("a", [0.0, 5.0])
    ) * 3
    assert_same_rows(
        clean_bar_subset(raw_bars(spark, rows)),
        run_sql_on_rows("clean_bars", raw_bars=rows),
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="open_price, volume"):
        clean_bars(raw_bars(spark, []).drop("volume", "open_price"))


def test_write_clean_bars_logs_record_count(spark, folder, caplog):
    raw_df = raw_bars(spark, make_price_history("A", [9.0, None, 11.0]) * 2)
    with caplog.at_level(logging.INFO, "barloom"):
        assert write_clean_bars(raw_df, folder).count() == 2
    assert "2 records after cleaning" in caplog.text


def test_dropped_bars_are_quarantined_once_with_first_failure_reason(spark, folder):
    rows = [
        make_bar("A", 0, None, volume=0.0),
        make_bar("A", 1, 9.0, volume=0.0),
        make_bar("A", 2, 9.0),
    ] * 2
    (report,) = to_sorted_records(audit_cleaning(raw_bars(spark, rows), folder))
    quarantined_rows = to_sorted_records(
        spark.read.parquet(f"{folder}/dropped_bars"), "trade_date"
    )
    assert [row["reason"] for row in quarantined_rows] == ["bad_close", "bad_volume"]
    assert (report["raw_rows"], report["repeated_rows"], report["kept_rows"]) == (
        6,
        3,
        1,
    )
