"""Tests for reading provider responses, landed CSV lines, per-symbol files and stored tables."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from barloom.errors import MissingColumnsError
from barloom.sources import csv_lines, responses
from barloom.sources.symbol_files import read_symbol_files
from barloom.sources.tables import get_distinct_symbols, read_table, get_table_path
from tests.builders import (
    make_response_body,
    build_input_df,
    make_price_history,
    make_response,
    get_session_date,
)
from tests.compare import to_sorted_records

VALID_BODY = make_response_body(make_price_history("A", [9.0, 11.0]))
SYMBOL_CSV = "date,4. close,1. open,2. high,3. low,5. volume,note\n2023-01-02,9.5,n/a,2,3,100,x\n"
FIELDS = '"1. open":"1","2. high":"1","3. low":"1","4. close":"1","5. volume":"1"'

# Synthetic response bodies, most deliberately malformed, mapped to (status, entries, missing columns).
RESPONSE_CASES = {
    VALID_BODY: ("ok", 2, None),
    f" {VALID_BODY}\n": ("ok", 2, None),
    '{"daily":{"2024-01-02":{%s,"extra":[1,{}]},"2024-01-03":null}}'
    % FIELDS: ("ok", 2, None),
    '{"daily":{"2024-01-02":{%s},"2024-01-03":7}}' % FIELDS: ("ok", 2, None),
    '{"daily":{"2024-01-02":{%s}}}' % FIELDS.replace('"1"', "null"): ("ok", 1, None),
    None: ("unreadable", None, None),
    "": ("unreadable", None, None),
    "<html>Bad gateway</html>": ("unreadable", None, None),
    VALID_BODY[:-1]: ("unreadable", None, None),
    VALID_BODY + "x": ("unreadable", None, None),
    f"{VALID_BODY},{VALID_BODY}": ("unreadable", None, None),
    f"[{VALID_BODY}]": ("unreadable", None, None),
    "null": ("unreadable", None, None),
    VALID_BODY.replace('"', "'"): ("unreadable", None, None),
    "{}": ("refused", None, None),
    '{"note":"try again later"}': ("refused", None, None),
    '{"daily":[]}': ("refused", None, None),
    '{"daily":"none"}': ("refused", None, None),
    VALID_BODY.replace("daily", "Daily"): ("refused", None, None),
    '{"daily":{}}': ("empty", 0, None),
    VALID_BODY.replace("5. volume", "vol").replace("1. open", "1. Open"): (
        "missing_columns",
        2,
        "Open,Volume",
    ),
    '{"daily":{"soon":{}}}': ("missing_columns", 1, "Open,High,Low,Close,Volume"),
    VALID_BODY.replace("2023-01-02", "2023-02-30"): ("bad_date", 2, None),
    VALID_BODY.replace("2023-01-02", "2023-1-2"): ("bad_date", 2, None),
}


def run_response_checks(spark, rows):
    return responses.parse_responses(build_input_df(spark, "provider_responses", rows))


def test_response_status_reports_first_failed_check(spark):
    rows = [
        make_response(response_id, "A", body)
        for response_id, body in enumerate(RESPONSE_CASES)
    ]
    parsed_rows = (
        run_response_checks(spark, rows)
        .select("body", "status", "entries", "missing_columns")
        .collect()
    )
    assert {row.body: row[1:] for row in parsed_rows} == RESPONSE_CASES


def test_uses_first_valid_response(spark):
    later_body = make_response_body(make_price_history("A", [1.0]))
    rows = [
        make_response(3, "A", later_body),
        make_response(2, "A", VALID_BODY),
        make_response(1, "A", None),
    ]
    bars_df = responses.explode_bars(
        responses.summarize_fetch_outcomes(run_response_checks(spark, rows))
    )
    assert [row["close_price"] for row in to_sorted_records(bars_df, "trade_date")] == [
        9.0,
        11.0,
    ]


def test_non_numeric_values_become_null(spark):
    entry = '"1. open":"n/a","2. high":"","3. low":null,"4. close":9.5'
    body = '{"daily":{"2024-01-02":{%s},"2024-01-01":{%s}}}' % (entry, FIELDS)
    (row,) = to_sorted_records(
        responses.explode_bars(
            run_response_checks(spark, [make_response(1, "A", body)]), latest=1
        )
    )
    numbers = [row[name] for name in responses.PROVIDER_FIELDS]
    assert (row["trade_date"], numbers) == (
        date(2024, 1, 2),
        [None, None, None, 9.5, None],
    )


@pytest.mark.parametrize(
    "other_entry", ["{%s}" % FIELDS, "[]"], ids=["usual", "odd shape"]
)
def test_quoted_and_unquoted_numbers_parse_identically(spark, other_entry):
    numbers = ["25000000.0", "12345678.5", "0.0001", "-0.00000001", "1.5", "5000000000"]
    expected_closes = {
        fmt % text: float(text) for text in numbers for fmt in ("%s", '"%s"')
    }
    expected_closes |= {"2.5e7": 25e6} | dict.fromkeys(
        ['"n/a"', '"1,204"', '"2.5E7"', "true", "1e999"]
    )
    entry_template = (
        '"%s":{"1. open":1,"2. high":1,"3. low":1,"4. close":%s,"5. volume":1}'
    )
    entries = ",".join(
        entry_template % (date(2024, 1, day), text)
        for day, text in enumerate(expected_closes, 1)
    )
    body = '{"daily":{%s,"2024-02-01":%s}}' % (entries, other_entry)
    bars = to_sorted_records(
        responses.explode_bars(
            run_response_checks(spark, [make_response(1, "A", body)])
        ),
        "trade_date",
    )
    assert [row["close_price"] for row in bars[:-1]] == list(expected_closes.values())


def test_failed_symbols_report_last_failure_reason(spark):
    rows = [
        make_response(1, "A", None),
        make_response(2, "A", "{}"),
        make_response(3, "B", VALID_BODY),
    ]
    symbols_df = get_distinct_symbols(spark, ["A", "A", "B", "b"])
    failed_df = responses.get_failed_symbols(
        responses.summarize_outcomes_for_symbols(
            run_response_checks(spark, rows), symbols_df
        )
    )
    assert sorted(row[:3] for row in failed_df.collect()) == [
        ("A", 2, "refused"),
        ("b", 0, "not_asked"),
    ]


def test_deduplication_keeps_last_line_of_lexicographically_last_file(spark):
    closes = {("bars_10.csv", 5): 1, ("bars_9.csv", 2): 2, ("bars_9.csv", 1): 3}
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": f"2024-01-02,1,1,1,{close},1,A,,,",
        }
        for (name, line_no), close in closes.items()
    ]
    valid_df = csv_lines.get_valid_lines(
        csv_lines.classify_lines(build_input_df(spark, "raw_csv_lines", lines))
    )
    assert [
        row["close_price"]
        for row in to_sorted_records(csv_lines.deduplicate_landed_bars(valid_df))
    ] == [2.0]


def test_classifies_every_line(spark):
    # Synthetic lines, most deliberately malformed.
    expected_outcomes = {
        '2024-01-02,1,2,-3.5,,51200.0, a ," B, ""C"" ",,': "good",
        None: "blank",
        "": "blank",
        csv_lines.HEADER_LINE: "header",
        " ": "bad_field_count",
        "2024-01-02,1,2,3,4,5,A,B,C": "bad_field_count",
        "2024-01-02,1,2,3,4,5,A,B,C,D,": "bad_field_count",
        "02/01/2024,n/a,2,3,4,5,,B,C,D": "bad_date",
        "2024-01-02,n/a,2,3,4,5,,B,C,D": "bad_symbol",
        '2024-01-02,1,2,3,4,5,"",B,C,D': "bad_symbol",
        '2024-01-02,1,2,3,4,"1,204",A,B,C,D': "bad_number",
    }
    rows = [
        {"file_name": "f", "line_no": n, "line_text": text}
        for n, text in enumerate(expected_outcomes)
    ]
    classified_df = csv_lines.classify_lines(
        build_input_df(spark, "raw_csv_lines", rows)
    )
    assert {
        row.line_text: row.outcome for row in classified_df.collect()
    } == expected_outcomes
    (valid_row,) = csv_lines.get_valid_lines(classified_df).collect()
    assert valid_row[3:] == (
        1.0,
        2.0,
        -3.5,
        None,
        51200.0,
        " a ",
        ' B, "C" ',
        None,
        None,
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {n}" * (n % 4) for n in range(1, 400)]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    rows = csv_lines.read_landed_lines(small_split_session, str(tmp_path)).collect()
    assert sorted((row.file_name[-5:], row.line_no, row.line_text) for row in rows) == [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
    ]


def test_symbol_files_are_unioned_with_symbol_from_file_name(spark, tmp_path):
    symbols = ["A", "B.X", "C +%"]
    for symbol in symbols:
        (tmp_path / f"{symbol}.csv").write_text(SYMBOL_CSV)
    (tmp_path / "notes.txt").write_text("not a history")
    bars = to_sorted_records(read_symbol_files(spark, str(tmp_path)), "symbol")
    assert [tuple(row.values()) for row in bars] == [
        (get_session_date(0), None, 2.0, 3.0, 9.5, 100.0, symbol) for symbol in symbols
    ]


def test_symbol_files_require_all_columns(spark, tmp_path):
    (tmp_path / "A.csv").write_text(SYMBOL_CSV.replace("5. volume", "shares"))
    with pytest.raises(MissingColumnsError, match="5. volume"):
        read_symbol_files(spark, str(tmp_path))


def test_invalid_date_error_includes_file_name(spark, tmp_path):
    (tmp_path / "A.csv").write_text(SYMBOL_CSV.replace("2023-01-02", "yesterday"))
    with pytest.raises(PySparkException, match="bad date yesterday in A.csv"):
        read_symbol_files(spark, str(tmp_path)).collect()


def test_read_table_enforces_declared_schema(spark, folder):
    arrow_table = pa.table(
        {"note": ["x"], "symbol": ["A"], "entry_id": pa.array([1], pa.int32())}
    )
    for name in ("symbol_universe", "stock_splits"):
        pq.write_table(arrow_table, get_table_path(folder, name))
    universe_df = read_table(spark, folder, "symbol_universe")
    assert universe_df.dtypes == [("entry_id", "bigint"), ("symbol", "string")]
    with pytest.raises(MissingColumnsError, match="stock_splits: ex_date, split_ratio"):
        read_table(spark, folder, "stock_splits")


def test_rejects_single_string_as_symbol_list(spark):
    with pytest.raises(TypeError):
        get_distinct_symbols(spark, "QALDO")
