"""Temporary staging tables for multi-pass operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from barloom.sinks.parquet import write_parquet
from barloom.storage import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that stages a DataFrame in the shared scratch folder and reads it back.

    A staged table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    Spark also knows its actual size and can split skewed keys in a join between two staged tables,
    which it can't do when a join side is an aggregation. The tables are deleted when the context
    exits, so checkpoint any result that is needed afterwards.
    """
    with scratch_folder(spark, "corpus") as folder:
        table_ids = count()

        def stage(df: DataFrame) -> DataFrame:
            previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            try:
                return write_parquet(df, f"{folder}/{next(table_ids)}")
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

        yield stage
