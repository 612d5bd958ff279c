"""Jobs that pick symbols by a shuffle, on bars of which one symbol holds a third."""

import pytest
from barloom.operators.cleaning import clean_bars_for_symbols
from barloom.operators.reconciliation import reconcile_with_provider
from barloom.operators.signal_changes import (
    find_restated_signals,
    find_split_distorted_signals,
)
from barloom.sinks.parquet import write_parquet
from tests.builders import (
    make_response_body,
    make_bar,
    build_input_df,
    make_price_history,
    make_symbol_universe,
    random_walk,
    make_response,
    get_session_date,
    update,
)
from tests.compare import assert_same_rows, run_sql_on_rows
from tests.event_log import task_metrics

SYMBOLS = ["HOT", *(f"S{number}" for number in range(60))]
HISTORIES = [
    make_price_history(symbol, random_walk(100, seed))
    for seed, symbol in enumerate(SYMBOLS)
]
HOT_KEY_ROWS = HISTORIES[0] * 30
TABLES = {
    "raw_bars": HOT_KEY_ROWS + [row for rows in HISTORIES[1:] for row in rows],
    "symbol_universe": make_symbol_universe(*SYMBOLS[:5]),
    "stock_splits": [
        {"symbol": s, "ex_date": get_session_date(50), "split_ratio": 2}
        for s in SYMBOLS[:5]
    ],
    "bar_updates": [
        update(n, make_bar(symbol, 50, 99.0)) for n, symbol in enumerate(SYMBOLS[:5])
    ],
    "provider_responses": [
        make_response(n, SYMBOLS[n], make_response_body(HISTORIES[n][9:]))
        for n in range(5)
    ],
}


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    for limit in ("BROADCAST_BYTES", "_FILTER_BYTES"):
        monkeypatch.setattr(f"barloom.plans.joins.{limit}", 0)
    monkeypatch.setattr("barloom.plans.joins.ROWS_PER_LANE", 150)
    monkeypatch.setattr("barloom.operators.cleaning.HOT_SYMBOL_ROWS", 150)


def test_picking_and_cleaning_shuffle_fewer_rows_than_the_table_has(
    uncoalesced, folder
):
    rows = TABLES["raw_bars"]
    raw = write_parquet(build_input_df(uncoalesced, "raw_bars", rows), f"{folder}/raw")
    symbols = build_input_df(uncoalesced, "symbol_universe", TABLES["symbol_universe"])
    chosen = [row for row in rows if row["symbol"] in SYMBOLS[:5]]
    with task_metrics(uncoalesced, folder) as tasks:
        assert_same_rows(
            clean_bars_for_symbols(raw, symbols),
            run_sql_on_rows("clean_bars", raw_bars=chosen),
        )
    shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert shuffled < len(rows)
