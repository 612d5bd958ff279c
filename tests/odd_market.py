"""Sample market data extended with edge-case rows. The data quality issues are synthetic."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from barloom.operators.cleaning import HOT_SYMBOL_ROWS
from barloom.schemas import INPUT_TABLES
from barloom.sources.csv_lines import HEADER_LINE
from barloom.sources.tables import get_table_path
from tests.builders import (
    Row,
    make_response_body,
    build_arrow_table,
    make_bar,
    make_price_history,
    random_walk,
    make_response,
    get_session_date,
    make_trade,
    update,
)

_START_DATE = date(2023, 11, 1)
_SATURDAY = date(2024, 6, 15)
_SPECIAL_CHARS_NAME = ' Ünï, "the" \\ Co '
# Larger than every ID in the sample data, to avoid key collisions.
_BASE_ID = 10**9


def write_edge_case_tables(sample_dir: str, output_dir: str) -> None:
    """Copy the sample tables to ``output_dir``, appending each table's edge-case rows."""
    edge_case_rows = {
        "raw_bars": _make_bars(),
        "bar_updates": _make_updates(),
        "provider_responses": _make_responses(),
        "symbol_universe": _make_universe(),
        "symbol_metadata": [
            {
                "symbol": "ODD",
                "company_name": _SPECIAL_CHARS_NAME,
                "industry": "Oddities",
            }
        ],
        "raw_csv_lines": _make_csv_lines(),
        "trade_ticks": _make_trades(),
        "portfolio_holdings": _make_holdings(),
        "stock_splits": _make_splits(),
    }
    for table_name, schema in INPUT_TABLES.items():
        edge_case_table = build_arrow_table(
            table_name, edge_case_rows.get(table_name, [])
        )
        sample_table = pq.read_table(
            get_table_path(sample_dir, table_name), columns=list(schema)
        )
        pq.write_table(
            pa.concat_tables(
                [sample_table.cast(edge_case_table.schema), edge_case_table]
            ),
            get_table_path(output_dir, table_name),
        )


def _get_session_date(session_index: int) -> date:
    return get_session_date(session_index, _START_DATE)


def _make_bars() -> list[Row]:
    base_bars = make_price_history(
        "ODD", random_walk(290, seed=1), _START_DATE, company_name=_SPECIAL_CHARS_NAME
    )
    halted_bars = make_price_history(
        "HALT", random_walk(290, seed=2), _START_DATE, sector=None, industry=None
    )
    lowercase_symbol_bars = make_price_history(
        "odd", random_walk(290, seed=1)[:200], _START_DATE
    )
    return [
        *base_bars,
        *lowercase_symbol_bars,
        *halted_bars[:70],
        *halted_bars[150:],
        *make_price_history("ODD ", [10.1] * 70, _START_DATE),
        *make_price_history(
            "NOOPEN",
            random_walk(60, seed=3),
            _START_DATE,
            open_price=None,
            high_price=None,
        ),
        *make_price_history(
            "ZERO", [9.0, 11.0, 0.0, -1.0, None, 12.0], _START_DATE, open_price=0.0
        ),
        *make_price_history("IDLE", [10.0, 11.0], _START_DATE, volume=0.0),
        make_bar("ONCE", _get_session_date(3), 12.0, company_name=None, volume=5e9),
        make_bar(
            "ODD",
            _SATURDAY,
            10.0,
            company_name="Renamed",
            high_price=1.0,
            low_price=20.0,
        ),
        *base_bars[:100] * (HOT_SYMBOL_ROWS // 100),
    ]


def _make_updates() -> list[Row]:
    versions = [
        (make_bar("ODD", _get_session_date(5), 55.0), 0),
        (make_bar("ODD", _get_session_date(200), None, volume=0.0), 9),
        (make_bar("ODD", _get_session_date(200), 13.0), 1),
        (make_bar("HALT", _get_session_date(151), 12.0), 2),
        (make_bar("HALT", _get_session_date(151), 12.5), 2),
        (make_bar("HALT", _get_session_date(151), 12.5), 3),
        (make_bar("ZERO", _get_session_date(2), 10.5), 4),
        (make_bar("ONCE", _get_session_date(3), 0.0), 5),
        (make_bar("NEW", date(2024, 12, 16), 20.0), 6),
    ]
    updates = [
        update(_BASE_ID + i, version, minute)
        for i, (version, minute) in enumerate(versions)
    ]
    return updates + updates[:4]


def _make_responses() -> list[Row]:
    valid_body = make_response_body(
        make_price_history("ODD", [*random_walk(120, seed=4), None, 0.0], _START_DATE)
    )
    bodies = [
        None,
        "<html>busy</html>",
        valid_body[:-2],
        valid_body + "}",
        "[]",
        '{"daily":{}}',
        valid_body,
    ]
    late_body = make_response_body(make_price_history("ODD", [1.0], _START_DATE))
    return [
        *(
            make_response(_BASE_ID + i, "ODD", body)
            for i, body in enumerate([*bodies, late_body])
        ),
        make_response(_BASE_ID + 20, "odd", valid_body.replace("4. close", "4. Close")),
        make_response(
            _BASE_ID + 21, "HALT", valid_body.replace("2023-11-01", "2023-11-31")
        ),
        make_response(_BASE_ID + 22, "ODD ", late_body.replace("1.0000", "n/a")),
    ]


def _make_universe() -> list[Row]:
    symbols = ["ODD", "ODD", "odd", "ODD ", "HALT", "IDLE", "NOWHERE"]
    return [
        {"entry_id": _BASE_ID + i, "symbol": symbol} for i, symbol in enumerate(symbols)
    ]


def _make_csv_lines() -> list[Row]:
    lines = [
        None,
        HEADER_LINE,
        "",
        '2024-01-02,1,2,0.5,1.5,100.0,ODD," A, ""B"" ",,',
        "2024-01-02,1,2,0.5,1.75,100,ODD,A,B,C",
        "2024-01-03,,,,-3.5,,ODD ,A,B,C",
        "2024-02-30,1,2,0.5,1.5,100,ODD,A,B,C",
        "2024-01-04,1,2,0.5,1.5,100,,A,B,C",
        '2024-01-05,1,2,0.5,1.5,"1,204",ODD,A,B,C',
        "2024-01-08,1,2,0.5,1.5,100,ODD,A,B",
        "2024-01-08,1,2,0.5,1.5,100,ODD,A,B,C,",
    ]
    return [
        {"file_name": "odd.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_trades() -> list[Row]:
    trades = [
        make_trade(_BASE_ID + 1, "ODD", 0, 30.0),
        make_trade(_BASE_ID + 2, "ODD", 0, 2.0),
        make_trade(_BASE_ID + 3, "ODD", -0.001, 31.0),
        make_trade(_BASE_ID + 4, "ODD", 1, None),
        make_trade(_BASE_ID + 5, "ODD", 2, 9.0, shares=-5),
        make_trade(_BASE_ID + 6, "NOWHERE", 3, 9.0),
        make_trade(_BASE_ID + 7, "ODD", 0, 11.0)
        | {"traded_at": datetime(2023, 11, 1, 10)},
    ]
    return trades + trades[:2]


def _make_holdings() -> list[Row]:
    holdings = [
        (1, "ODD", 10.0, None),
        (1, "ODD", 2.5, _SATURDAY),
        (1, "HALT", 5.0, _get_session_date(100)),
        (1, "NOWHERE", 5.0, _get_session_date(1)),
        (2, "ONCE", 1.0, date(2000, 1, 1)),
        (2, "odd", -4.0, _get_session_date(1)),
        (3, "NOOPEN", 7.0, date(2030, 1, 1)),
        (4, "ODD", None, None),
    ]
    return [
        {
            "holding_id": _BASE_ID + i,
            "portfolio_id": _BASE_ID + portfolio_offset,
            "symbol": symbol,
            "shares": shares,
            "bought_on": bought_on,
        }
        for i, (portfolio_offset, symbol, shares, bought_on) in enumerate(holdings)
    ]


def _make_splits() -> list[Row]:
    splits = [
        ("HALT", _get_session_date(80), 2.0),
        ("HALT", _get_session_date(80), 2.0),
        ("HALT", _get_session_date(90), 0.25),
        ("ODD", _get_session_date(10), None),
        ("ODD", date(2030, 1, 1), 3.0),
        ("NOWHERE", _get_session_date(1), 2.0),
    ]
    return [
        {"symbol": symbol, "ex_date": ex_date, "split_ratio": ratio}
        for symbol, ex_date, ratio in splits
    ]
