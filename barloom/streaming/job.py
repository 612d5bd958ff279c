"""Runner for streaming queries that incrementally update a table."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.plans.sizing import SHUFFLE_PARTITIONS_KEY, get_fixed_partition_count
from barloom.sinks.keyed_table import DELETED, KeyedTable

# Late rows are never dropped, so state has no watermark and must be kept on disk, not on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``changes``, its micro-batch handler and a function to ``read`` the result.

    Checkpoints and state are stored in ``folder``. A job restarted on the same directory replays
    the unfinished batch, so ``apply_batch`` must be idempotent.
    """

    folder: str
    changes: DataFrame
    apply_batch: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` like "10 seconds", else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            self.apply_batch
        )
        spark = self.changes.sparkSession
        with _use_default_config(
            spark,
            _ROCKSDB_STATE_CONFIG
            | {SHUFFLE_PARTITIONS_KEY: get_fixed_partition_count(spark)},
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )

    def drain(self) -> DataFrame:
        """Process all available data and return the resulting table."""
        self.start().awaitTermination()
        return self.read()


def build_upsert_job(
    aggregated_df: DataFrame, key_columns: tuple[str, ...], job_dir: str
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregation into a keyed table."""
    schema = {name: dtype for name, dtype in aggregated_df.dtypes if name != DELETED}
    table = KeyedTable(
        aggregated_df.sparkSession, f"{job_dir}/table", schema, key_columns
    )
    return StreamJob(
        job_dir, aggregated_df, lambda batch_df, _: table.apply(batch_df), table.read
    )


def rebind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a stateful stream's micro-batch to the ``spark`` session.

    The stream's own session disables adaptive query execution, which downstream joins benefit from.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _use_default_config(
    spark: SparkSession, settings: dict[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are unset. A query copies the config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
