"""Tests for the CSV, warehouse, database and keyed table sinks."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from barloom.datasets import RISK, TECHNICAL
from barloom.sinks import csv_folder
from barloom.sinks.database import (
    CONNECTIONS_KEY,
    URL_KEY,
    Database,
    _Session,
    get_configured_database,
)
from barloom.sinks.warehouse import Warehouse
from tests.builders import make_bar, make_price_history, raw_bars, get_session_date
from tests.compare import assert_same_rows

# Synthetic names that CSV dialects and databases often corrupt.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    'a "b", c',
    "a\\",
    '\\"',
    "Ünï 株",
    "a\nb",
    "#a",
    "null",
    "long " * 1_000,
]


def read_csv_files(folder):
    """Return the rows of each CSV file in a folder, ordered by file name."""
    paths = sorted(Path(folder).glob("*.csv"))
    return [list(csv.reader(path.open(newline="", encoding="utf-8"))) for path in paths]


def test_raw_csv_round_trips_all_values(spark, folder):
    rows = [
        make_bar(
            "A ",
            day,
            0.0001,
            company_name=text,
            industry=text,
            volume=5e9,
            low_price=None,
        )
        for day, text in enumerate(EDGE_CASE_TEXTS)
    ]
    raw_df = raw_bars(spark, rows)
    assert_same_rows(csv_folder.write_raw_csv(raw_df, folder), raw_df)


def test_raw_csv_has_header_and_is_sorted_by_date(spark, folder):
    raw_df = raw_bars(
        spark, reversed(make_price_history("A", [9.0, 11.0], volume=5e9))
    ).coalesce(1)
    csv_folder.write_raw_csv(raw_df, folder)
    ((header, *lines),) = read_csv_files(folder)
    assert (
        ",".join(header)
        == "Date,Open,High,Low,Close,Volume,Symbol,Company_Name,Sector,Industry"
    )
    assert [(line[0], line[5]) for line in lines] == [
        ("2023-01-02", "5000000000.0"),
        ("2023-01-03", "5000000000.0"),
    ]


def test_report_is_single_sorted_file_regardless_of_max_records_per_file(spark, folder):
    limited_session = spark.newSession()
    limited_session.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    csv_folder.write_report_csv(limited_session.range(99, -1, -1, 5), folder, ["id"])
    ((_, *lines),) = read_csv_files(folder)
    assert [int(line[0]) for line in lines] == list(range(100))


def test_write_csv_limits_rows_per_file(spark, folder):
    csv_folder.write_csv(spark.range(100, numPartitions=1), folder, file_rows=40)
    assert [len(lines) - 1 for lines in read_csv_files(folder)] == [40, 40, 20]


def test_warehouse_partitions_by_year_and_overwrites_all_partitions(spark, folder):
    warehouse = Warehouse("sink_test", folder)
    warehouse.publish(
        TECHNICAL, raw_bars(spark, [make_bar("A", 0, 9.0), make_bar("A", 300, 9.0)])
    )
    assert spark.sql(f"SHOW PARTITIONS {warehouse.table_name(TECHNICAL)}").count() == 2
    replacement_df = raw_bars(spark, [make_bar("B", 300, 9.0, sector=None)])
    assert_same_rows(warehouse.publish(TECHNICAL, replacement_df), replacement_df)

    # If the catalog is lost when its session ends, the table is recreated over the same files.
    spark.sql(f"DROP TABLE {warehouse.table_name(TECHNICAL)}")
    assert_same_rows(warehouse.publish(TECHNICAL, replacement_df), replacement_df)


def test_warehouse_rejects_invalid_database_names(folder):
    with pytest.raises(ValueError):
        Warehouse("a; b", folder)


@pytest.fixture
def database(spark, folder):
    return get_configured_database(spark, f"{folder}/database")


def build_bars_with_company_names(spark, names, close):
    return raw_bars(
        spark, [make_bar("A", 0, close, company_name=name) for name in names]
    )


def test_database_upserts_by_exact_key(spark, database):
    database.upsert(RISK, build_bars_with_company_names(spark, EDGE_CASE_TEXTS, 1.0))
    updates_df = build_bars_with_company_names(spark, [None, " ", "A"], 2.0)
    unchanged_df = build_bars_with_company_names(
        spark, [text for text in EDGE_CASE_TEXTS if text not in (None, " ")], 1.0
    )
    assert_same_rows(database.upsert(RISK, updates_df), unchanged_df.union(updates_df))
    assert_same_rows(database.upsert(RISK, updates_df), unchanged_df.union(updates_df))


def test_upsert_writes_only_new_and_changed_rows(spark, database, monkeypatch):
    database.upsert(
        TECHNICAL, raw_bars(spark, make_price_history("A", [1.0, 2.0, 3.0]))
    )
    written_dates = []
    original_append = Database._append

    def spy_append(self, df, *args, **kwargs):
        written_dates.extend(row.trade_date for row in df.collect())
        original_append(self, df, *args, **kwargs)

    monkeypatch.setattr(Database, "_append", spy_append)
    updated_df = raw_bars(spark, make_price_history("A", [1.0, None, 3.0, 4.0]))
    assert_same_rows(database.upsert(TECHNICAL, updated_df), updated_df)
    assert sorted(written_dates) == [get_session_date(1), get_session_date(3)]


def test_upsert_deduplicates_rows_staged_twice_by_task_retry(
    spark, database, monkeypatch
):
    original_append = Database._append
    monkeypatch.setattr(
        Database,
        "_append",
        lambda self, df, *args, **kwargs: original_append(
            self, df.union(df), *args, **kwargs
        ),
    )
    bars_df = build_bars_with_company_names(
        spark, [None, "a", "a ", "long " * 1_000], 1.0
    )
    assert_same_rows(database.upsert(RISK, bars_df), bars_df)


def inject_transaction_failure(patch, sql_prefix, after=0):
    """Fail transactions with a statement starting with `sql_prefix` once `after` such statements succeed."""
    original_run, seen = _Session.run, []

    def failing_run(connection, *statements):
        seen.extend(
            matches := [sql for sql in statements if sql.startswith(sql_prefix)]
        )
        original_run(
            connection,
            *statements,
            *["no such command"] * (bool(matches) and len(seen) > after),
        )

    patch.setattr(_Session, "run", failing_run)


def test_interrupted_upsert_keeps_committed_ranges_and_can_be_rerun(
    spark, database, monkeypatch
):
    database = replace(database, rows_per_transaction=25)
    stored_df = database.upsert(
        TECHNICAL, raw_bars(spark, make_price_history("A", [1.0] * 100))
    )
    corrected_df = raw_bars(spark, make_price_history("A", [2.0] * 100))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Syntax error"):
        inject_transaction_failure(patch, "INSERT", after=1)
        database.upsert(TECHNICAL, corrected_df)
    assert (
        stored_df.count() == 100
        and 10 < stored_df.filter("close_price = 2").count() < 40
    )
    assert_same_rows(database.upsert(TECHNICAL, corrected_df), corrected_df)


def test_retry_after_failed_initial_load_writes_rows_and_creates_index(
    spark, database, monkeypatch
):
    bars_df = build_bars_with_company_names(spark, ["a"], 2.0)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Syntax error"):
        inject_transaction_failure(patch, "CREATE UNIQUE INDEX")
        database.upsert(RISK, bars_df)
    assert_same_rows(database.upsert(RISK, bars_df), bars_df)
    with database._session(spark) as connection:
        assert connection.is_ready(RISK.name)


def test_configured_database_takes_precedence(spark, folder):
    configured_session = spark.newSession()
    configured_session.conf.set(URL_KEY, "jdbc:example:markets")
    configured_session.conf.set(CONNECTIONS_KEY, 64)
    assert get_configured_database(configured_session, folder) == Database(
        "jdbc:example:markets", {}, 64
    )
