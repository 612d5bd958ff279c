"""Tests for jobs whose tasks fail partway and are retried, as happens after executor loss."""

import logging

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from barloom.jobs.cleaning import write_clean_bars
from barloom.operators.cleaning import clean_bars
from barloom.plans.lineage import materialize_with_metrics
from tests.builders import make_price_history, random_walk, raw_bars
from tests.compare import assert_same_rows, run_sql_on_rows

BARS = [
    row
    for seed in range(4)
    for row in make_price_history(f"S{seed}", random_walk(60, seed))
]


@pytest.fixture
def unreliable(spark):
    """Return bars from tasks that emit all their rows and then fail on the first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionResetError

    raw_df = raw_bars(spark, BARS).repartition(2)
    return raw_df.mapInArrow(fail_first_attempt, raw_df.schema)


def test_checkpoint_and_metrics_do_not_double_count_retried_rows(unreliable):
    df, metrics = materialize_with_metrics(unreliable, count=F.count("*"))
    assert metrics["count"] == df.count() == len(BARS)


def test_cleaning_logs_correct_row_count_after_retry(unreliable, folder, caplog):
    with caplog.at_level(logging.INFO, "barloom"):
        stored_df = write_clean_bars(unreliable, folder)
    assert f"{len(BARS)} records" in caplog.text
    assert_same_rows(stored_df, run_sql_on_rows("clean_bars", raw_bars=BARS))
