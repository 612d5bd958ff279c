"""Tests for the column expressions used by the operators."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.functions import signals
from barloom.functions.filters import traded_on
from barloom.functions.groupings import align_to_dates
from barloom.functions.measures import stable_stddev
from barloom.functions.rolling import (
    rolling_max,
    rolling_mean,
    rolling_min,
    rolling_sum,
)
from barloom.functions.text import format_decimal, parse_date, parse_decimal
from barloom.functions.windows import SYMBOL_WINDOW
from tests.builders import make_price_history, random_walk, raw_bars, get_session_date


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def test_parse_decimal_accepts_only_plain_decimals(spark):
    valid = {"51200": 51200.0, "51200.0": 51200.0, "-3.5": -3.5, "+.5": 0.5, "7.": 7.0}
    invalid = [
        "",
        "n/a",
        "1,204",
        "NaN",
        "Infinity",
        "7d",
        "1e3",
        " 1",
        "1\n",
        "-",
        None,
    ]
    assert evaluate(spark, parse_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "05-01-2024",
        "2024-01-05 10:00",
        "2024",
        "0000-01-01",
        "",
    ]
    parsed = evaluate(spark, parse_date, ["2024-02-29", *invalid])
    assert parsed == [date(2024, 2, 29), *[None] * len(invalid)]


def test_format_decimal_round_trips_exactly(spark):
    numbers = [0.0, 0.0001, -0.00012, 12.3456, 5e9, 123456789012.0, 0.1 + 0.2, None]
    assert (
        evaluate(spark, lambda col: parse_decimal(format_decimal(col)), numbers)
        == numbers
    )


def test_rsi_zone_is_neutral_at_thresholds(spark):
    zones = evaluate(
        spark, signals.rsi_zone, [29.99, 30 - 1e-12, 30.0, 70.0, 70 + 1e-12, 70.01]
    )
    assert zones == ["OVERSOLD", *["NEUTRAL"] * 4, "OVERBOUGHT"]


def test_stable_stddev_of_constant_values_is_exactly_zero(spark):
    stddev_df = spark.range(1_000, numPartitions=7).agg(
        stable_stddev(F.lit(0.1) + 0 * F.col("id"))
    )
    assert stddev_df.first()[0] == 0.0


@pytest.mark.parametrize("period", [1, 19, 20, 23, 252])
def test_rolling_aggregates_match_pandas(spark, period):
    closes = random_walk(300, seed=period)
    bars_df = raw_bars(
        spark, make_price_history("A", closes) + make_price_history("B", [1e6])
    )
    rolling_fns = {
        "sum": rolling_sum,
        "mean": rolling_mean,
        "max": rolling_max,
        "min": rolling_min,
    }
    rolling_df = bars_df.withColumns(
        {
            name: fn("close_price", SYMBOL_WINDOW, period)
            for name, fn in rolling_fns.items()
        }
    )
    actual = rolling_df.toPandas().query("symbol == 'A'").sort_values("trade_date")
    for name in rolling_fns:
        expected = pd.Series(closes).rolling(period, min_periods=1).agg(name)
        np.testing.assert_allclose(actual[name], expected, rtol=1e-12)


def test_run_number_increments_when_value_changes(spark):
    bars_df = raw_bars(spark, make_price_history("A", [1.0, 1.0, 2.0, None, None, 1.0]))
    runs = bars_df.select(
        "trade_date", SYMBOL_WINDOW.run_number("close_price").alias("run")
    ).collect()
    assert [row.run for row in sorted(runs)] == [1, 1, 2, 3, 3, 4]


def test_align_to_dates_orders_values_and_fills_missing_dates(spark):
    dates = [get_session_date(index) for index in (0, 2, 3, 9)]
    points = F.collect_list(F.struct("trade_date", F.col("close_price").alias("value")))
    bars_df = raw_bars(
        spark, reversed(make_price_history("A", [1.0, 2.0, 3.0, 4.0]))
    ).where(traded_on(dates))
    vector_df = bars_df.agg(points.alias("points")).select(
        align_to_dates(dates, F.col("points"), 0.0)
    )
    assert vector_df.first()[0] == [1.0, 3.0, 4.0, 0.0]
