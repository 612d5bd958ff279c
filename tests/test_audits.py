"""Tests for audit reports on stored bars, using inputs small enough to verify by hand."""

from datetime import date, timedelta

from barloom.jobs.cleaning import write_repaired_history
from barloom.operators import quality, reconciliation, reports, signal_changes, tagging
from barloom.operators.cleaning import clean_bars
from barloom.operators.splits import find_price_jumps
from tests.builders import (
    BASE_TIMESTAMP,
    make_response_body,
    make_bar,
    build_input_df,
    make_price_history,
    raw_bars,
    make_response,
    get_session_date,
    make_trade,
    update,
)
from tests.compare import values


def split(symbol, session_index, ratio):
    return {
        "symbol": symbol,
        "ex_date": get_session_date(session_index),
        "split_ratio": ratio,
    }


def test_distinct_session_count_is_exact_across_unix_epoch(spark):
    days = [date(1969, 9, 1) + timedelta(n) for n in range(260)]
    raw_df = raw_bars(spark, [make_bar("A", day, None) for day in days + days[::2]])
    assert values(reports.summarize_load_by_symbol(raw_df)) == [
        ("A", 390, 260, days[0], days[-1])
    ]


def test_gaps_skip_non_trading_days_and_count_dropped_bars(spark):
    calendar = [{"session_date": get_session_date(n)} for n in range(12) if n != 4]
    rows = [
        make_bar("A", 1, 9.0),
        make_bar("A", 3, None),
        make_bar("A", 3, None),
        make_bar("A", 6, 9.0),
    ]
    gaps_df = quality.find_session_gaps(
        raw_bars(spark, rows), build_input_df(spark, "trading_calendar", calendar)
    )
    assert values(gaps_df) == [("A", get_session_date(2), get_session_date(5), 3, 1)]


def test_price_jump_is_attributed_to_split_only_when_ratio_matches(spark):
    bars_df = clean_bars(
        raw_bars(spark, make_price_history("A", [40.0, 20.0, 20.0, 2.0, 20.0]))
    )
    splits_df = build_input_df(
        spark, "stock_splits", [split("A", 1, 2.0), split("A", 3, 2.0)]
    )
    assert values(
        find_price_jumps(bars_df, splits_df), "trade_date", "split_ratio", "verdict"
    ) == [
        (get_session_date(1), 2.0, "split"),
        (get_session_date(3), 2.0, "unexplained"),
        (get_session_date(4), None, "unexplained"),
    ]


def test_detects_signals_distorted_by_unadjusted_split(spark):
    raw_df = raw_bars(
        spark,
        make_price_history("A", [20.0, 22.0, 12.0])
        + make_price_history("B", [20.0, 22.0, 12.0]),
    )
    splits_df = build_input_df(
        spark, "stock_splits", [split("A", 2, 2.0), split("B", 9, 2.0)]
    )
    assert values(signal_changes.find_split_distorted_signals(raw_df, splits_df)) == [
        ("A", get_session_date(2), "ma_signal", "SELL", "BUY"),
        ("A", get_session_date(2), "rsi_signal", "OVERSOLD", "OVERBOUGHT"),
    ]


def test_correction_restates_signals_of_later_bars(spark):
    raw_df = raw_bars(spark, make_price_history("A", [10.0, 11.0, 12.0]))
    updates_df = build_input_df(
        spark, "bar_updates", [update(1, make_bar("A", 0, 12.0))]
    )
    assert values(signal_changes.find_restated_signals(raw_df, updates_df)) == [
        ("A", get_session_date(1), "ma_signal", "BUY", "SELL"),
        ("A", get_session_date(1), "rsi_signal", "OVERBOUGHT", "OVERSOLD"),
        ("A", get_session_date(2), "rsi_signal", "OVERBOUGHT", "NEUTRAL"),
    ]


def test_repaired_history_forward_fills_outlier_dropped_and_missing_sessions(
    spark, folder
):
    closes = {0: None, 1: 10.0, 2: 110.0, 3: 12.0, 4: None, 6: 13.0, 8: 14.0, 9: None}
    raw_df = raw_bars(
        spark, [make_bar("A", day, close) for day, close in closes.items()] * 2
    )
    calendar = [{"session_date": get_session_date(n)} for n in range(12) if n != 6]
    reference_dfs = build_input_df(spark, "stock_splits", []), build_input_df(
        spark, "trading_calendar", calendar
    )
    assert values(
        write_repaired_history(raw_df, *reference_dfs, folder).drop("symbol")
    ) == [
        (get_session_date(1), "observed", get_session_date(1), 0, 10.0, 1_000.0),
        (get_session_date(2), "stray", get_session_date(1), 1, 10.0, 0.0),
        (get_session_date(3), "observed", get_session_date(3), 0, 12.0, 1_000.0),
        (get_session_date(4), "dropped", get_session_date(3), 1, 12.0, 0.0),
        (get_session_date(5), "missing", get_session_date(3), 2, 12.0, 0.0),
        (get_session_date(7), "missing", get_session_date(6), 1, 13.0, 0.0),
        (get_session_date(8), "observed", get_session_date(8), 0, 14.0, 1_000.0),
    ]
    assert values(spark.read.parquet(f"{folder}/stray_bars"), "adj_close") == [(110.0,)]


def test_reverted_tag_starts_new_history_interval(spark):
    sectors = ["Tools", "Tools", None, "Tools"]
    raw_df = raw_bars(
        spark,
        [make_bar("A", n, 9.0, sector=sector) for n, sector in enumerate(sectors)] * 2,
    )
    assert values(
        tagging.build_tag_history(raw_df),
        "stretch_no",
        "sector",
        "sessions",
        "is_latest",
    ) == [
        (1, "Tools", 2, False),
        (2, None, 1, False),
        (3, "Tools", 1, True),
    ]


def run_reconciliation(spark, responses, stored_bars):
    responses = build_input_df(spark, "provider_responses", responses)
    return values(
        reconciliation.reconcile_with_provider(responses, raw_bars(spark, stored_bars))
    )


def test_full_response_is_reconciled_against_all_sessions_up_to_fetch_date(spark):
    response = make_response(
        1, "A", make_response_body([make_bar("A", day, 10.0) for day in (1, 2, 3, 5)])
    )
    closes = {0: 7.0, 1: 10.0, 2: 10.5, 4: 10.0, 5: 10.0, 6: 9.0, 7: 9.0, 900: 9.0}
    stored_bars = [make_bar("A", day, close) for day, close in closes.items()] * 2
    assert run_reconciliation(spark, [response], stored_bars) == [
        ("A", "ok", None, BASE_TIMESTAMP.date(), 2, 1, 1, 4, 0.5)
    ]


def test_compact_responses_may_omit_early_sessions_and_failed_symbols_are_reported(
    spark,
):
    stored_bars = (
        make_price_history("A", [9.0] * 111)
        + make_price_history("B", [9.0] * 3)
        + make_price_history("UNASKED", [9.0])
    )
    compact_response = make_response(
        1, "A", make_response_body(stored_bars[10:110])
    ) | {"output_size": "compact"}
    assert run_reconciliation(
        spark,
        [compact_response, make_response(2, "B", "{}"), make_response(3, "C", None)],
        stored_bars,
    ) == [
        ("A", "ok", get_session_date(10), BASE_TIMESTAMP.date(), 100, 0, 0, 1, 0.0),
        ("B", "refused", None, BASE_TIMESTAMP.date(), 0, 0, 0, 3, None),
        ("C", "unreadable", None, BASE_TIMESTAMP.date(), 0, 0, 0, 0, None),
    ]


def test_counts_trades_outside_bar_price_range(spark):
    trades_by_id = {1: ("A", 10.5), 2: ("A", 99.0), 3: ("A", 99.0), 4: ("B", 1.0)}
    trades_df = build_input_df(
        spark,
        "trade_ticks",
        [
            make_trade(n, symbol, n, price)
            for n, (symbol, price) in trades_by_id.items()
        ],
    )
    bars_df = clean_bars(raw_bars(spark, [make_bar("A", BASE_TIMESTAMP.date(), 10.0)]))
    assert values(reconciliation.reconcile_with_trades(trades_df, bars_df)) == [
        ("A", BASE_TIMESTAMP.date(), 3, 30, 0.03, 2),
        ("B", BASE_TIMESTAMP.date(), 1, 10, None, None),
    ]
