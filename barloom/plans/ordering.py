"""Row numbers, ranks and sliding windows over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import SeriesWindow
from barloom.plans.lineage import materialize

SortOrder = Sequence[Column | str]


def with_row_index(df: DataFrame, sort_order: SortOrder) -> DataFrame:
    """Add a global, zero-based ``row_index`` in the given sort order."""
    sorted_df = _range_partition_and_sort(df, sort_order)
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets_df = F.broadcast(_compute_partition_offsets(sorted_df, group=()))
    row_index = (F.col("_row") + F.col("_offset")).alias("row_index")
    return sorted_df.join(offsets_df, "_slice").select(*df.columns, row_index)


def with_group_row_number(
    df: DataFrame, group: Sequence[str], sort_order: SortOrder
) -> DataFrame:
    """Add ``place``, the one-based row number within each group, and ``group_size``.

    Equivalent to ``row_number`` over a window, except that a group is sorted across many tasks. The
    group columns must not be null. Ties in ``sort_order`` are broken arbitrarily.
    """
    sorted_df = _range_partition_and_sort(df, [*group, *sort_order])
    row_number = (F.col("_row") + F.col("_offset") + 1).alias("place")
    joined_df = sorted_df.join(
        _compute_partition_offsets(sorted_df, group), [*group, "_slice"]
    )
    return joined_df.select(*df.columns, row_number, "group_size")


def split_into_overlapping_chunks(
    indexed_df: DataFrame, chunk_rows: int, overlap: int
) -> DataFrame:
    """Split rows by ``row_index`` into chunks that each repeat the end of the previous chunk.

    A window partitioned by ``chunk`` that looks back at most ``overlap`` rows gives the same values
    as one over the unchunked rows. Repeated rows are flagged ``is_overlap``; drop them afterwards.
    """
    if overlap > chunk_rows:
        raise ValueError(
            f"chunks of {chunk_rows} rows can't supply an overlap of {overlap}"
        )
    primary_chunk = F.expr(f"row_index div {chunk_rows}")
    last_chunk = F.expr(f"(row_index + {overlap}) div {chunk_rows}")
    chunked_df = indexed_df.withColumn(
        "chunk", F.explode(F.sequence(primary_chunk, last_chunk))
    )
    return chunked_df.withColumn("is_overlap", F.col("chunk") != primary_chunk)


def _range_partition_and_sort(df: DataFrame, sort_order: SortOrder) -> DataFrame:
    """Range-partition and sort, then checkpoint to keep the sampled range boundaries stable."""
    sorted_df = df.repartitionByRange(*sort_order).sortWithinPartitions(*sort_order)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def _compute_partition_offsets(sorted_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the offset per group and partition that turns ``_row`` into a zero-based index."""
    group_window = SeriesWindow(keys=tuple(group), order=("_slice",))
    preceding_row_count = F.coalesce(
        F.sum("rows").over(group_window.earlier()), F.lit(0)
    )
    return (
        sorted_df.groupBy(*group, "_slice")
        .agg(F.count("*").alias("rows"), F.min("_row").alias("first_row"))
        .select(
            *group,
            "_slice",
            (preceding_row_count - F.col("first_row")).alias("_offset"),
            F.sum("rows").over(group_window.whole()).alias("group_size"),
        )
    )
