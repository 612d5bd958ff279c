"""Partition counts for the few cases where Spark's automatic sizing is unavailable or inadequate."""

import math

from pyspark.sql import SparkSession

from barloom.storage import is_local_mode

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_MIN_BARS_PER_TASK = 100_000
_MAX_BARS_PER_TASK = 4_000_000
# Each bucket is sorted on write with all its indicator columns, at about 700 bytes per row.
_MAX_BARS_PER_BUCKET = 500_000
# Beyond this many partitions, tracking shuffle blocks costs more than spilling does.
_MAX_TASKS = 100_000


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where Spark won't coalesce, as for buckets and state.

    This is the shuffle partition count, or one per core if it is unset in a local session.
    """
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_bucket_count(spark: SparkSession, bar_count: int) -> int:
    """Estimate the bucket count at which each bucket of technical rows can be sorted in memory."""
    return max(
        get_fixed_partition_count(spark),
        min(math.ceil(bar_count / _MAX_BARS_PER_BUCKET), _MAX_TASKS),
    )


def estimate_window_task_count(spark: SparkSession, bar_count: int) -> int | None:
    """Estimate the task count for windows over ``bar_count`` bars; None if Spark may coalesce.

    AQE coalesces partitions by compressed size, which leaves a few long-running window tasks, and
    it never splits them. The result is at least the session's shuffle partition count, since
    downstream joins would otherwise shuffle again.
    """
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    if bar_count < shuffle_partitions * _MIN_BARS_PER_TASK:
        return None
    return max(
        shuffle_partitions, min(math.ceil(bar_count / _MAX_BARS_PER_TASK), _MAX_TASKS)
    )
