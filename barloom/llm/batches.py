"""Split Arrow batches into blocks to bound memory usage."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BLOCK_BYTES = 1 << 18
# Fixed per-row overhead, so that a block of empty texts also has a bounded row count.
_ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def iter_block_slices(
    texts: pa.Array, block_bytes: int = _BLOCK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``block_bytes`` plus one text, never splitting a text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return iter_run_slices(np.cumsum(sizes) // block_bytes)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        slice(*bounds)
        for bounds in pairwise([0, *boundaries, len(values)])
        if len(values)
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks by applying :func:`iter_block_slices` to its ``text`` column."""
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"]):
            yield batch[block_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key`` so that no key is split across batches."""
    buffer, buffer_bytes = [], 0
    for block in iter_text_blocks(batches):
        keys = block[key].to_numpy()
        if buffer_bytes >= min_bytes:
            boundary = int(
                np.searchsorted(keys, buffer[-1][key][-1].as_py(), side="right")
            )
            if boundary < len(keys):
                yield pa.concat_batches([*buffer, block[:boundary]])
                buffer = []
                buffer_bytes = 0
                block = block[boundary:]
        buffer.append(block)
        buffer_bytes += block.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_batches(
    df: DataFrame, transform: Callable, schema: str, **options
) -> DataFrame:
    """Stream each partition through an Arrow batch generator, passing it ``options``."""
    return _limit_arrow_batch_size(df).mapInArrow(partial(transform, **options), schema)


def map_records(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a row generator. The input must have a ``text`` column."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in transform(
            row for block in iter_text_blocks(batches) for row in block.to_pylist()
        ):
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + sum(
                len(value) for value in row if isinstance(value, str)
            )
            if buffer_bytes >= _BLOCK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return map_batches(df, transform_batches, schema)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Mapping],
    schema: Mapping[str, str],
    *columns: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to blocks of the input ``columns``.

    Only those columns are serialized to Python. The first must be the text column, in which invalid
    UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in schema.items()))
    def compute_blocks(*arrays: pa.Array) -> pa.Array:
        results = (
            compute(*(array[block] for array in arrays))
            for block in iter_block_slices(arrays[0])
        )
        fields = ([result[name] for name in schema] for result in results)
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(part, list(schema)) for part in fields]
        )

    result = compute_blocks(F.make_valid_utf8(columns[0]), *columns[1:])
    return _limit_arrow_batch_size(df).withColumns(
        {name: result[name] for name in schema}
    )


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless a limit is already configured.

    A task holds several off-heap copies of a batch, and Spark's default allows 64 MB per batch.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df
