"""Stream deduplication that handles heavily redelivered rows without skew."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream_df: DataFrame, key_column: str, redelivery_window: str | None = None
) -> DataFrame:
    """Keep the first row for each value of the integer ``key_column``. No row is dropped as late.

    By default, keys stay in state indefinitely. With a ``redelivery_window`` such as "3 days", each
    key expires that long after it arrived, which bounds the state size in long-running jobs.
    """
    prefiltered_df = stream_df.filter(
        F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()(key_column)
    )
    if redelivery_window is None:
        return prefiltered_df.dropDuplicates([key_column])
    return (
        prefiltered_df.withColumn("arrived_at", F.current_timestamp())
        .withWatermark("arrived_at", redelivery_window)
        .dropDuplicatesWithinWatermark([key_column])
        .drop("arrived_at")
    )


def _is_first_in_batch(keys: pa.Array) -> pa.Array:
    """Flag the first occurrence of each key in an Arrow batch. Only the keys leave the JVM.

    Spark does no map-side deduplication on streams, so it would otherwise shuffle every duplicate
    of a key to one task.
    """
    is_first = np.zeros(len(keys), bool)
    is_first[np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]] = (
        True
    )
    return pa.array(is_first)
