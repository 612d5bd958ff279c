"""CSV sink for dashboard tools, using a dialect that round-trips every value losslessly."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom import storage
from barloom.datasets import Dataset
from barloom.functions.text import format_decimal
from barloom.schemas import (
    BAR_KEY,
    BAR_NUMERIC_COLUMNS,
    RAW_BARS,
    RAW_CSV_HEADERS,
    to_ddl,
)

COMPRESSION_KEY = "spark.barloom.csv.compression"

BarCount = int | Callable[[], int]

# Multiline CSV is not splittable (one task reads each file), so cap the bars per file.
_BARS_PER_FILE = 500_000
# Either threshold (bar count or raw bar Parquet size) corresponds to over 1 GB of technical CSV.
_MAX_UNCOMPRESSED_BARS = 3_000_000
_PLAIN_SOURCE_BYTES = 50_000_000
# Skipping short, coincidental matches in numeric data beats the default level on speed and size.
_GZIP_OPTIONS = {"zlib.compress.level": "FOUR", "zlib.compress.strategy": "FILTERED"}

_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = _DIALECT | {
    "multiLine": True,
    "mode": "FAILFAST",
    # Unquoted empty fields are read as null regardless of nullValue. Using a sentinel that never
    # occurs in the data keeps a quoted "" as an empty string.
    "nullValue": "\uffff",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by :func:`write_csv`."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def write_csv(
    rows: DataFrame,
    path: str,
    file_rows: int = _BARS_PER_FILE,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite ``path`` with CSV files that include headers, and read the result back.

    Each task writes at most ``file_rows`` rows per file; 0 means no limit.
    """
    writer = rows.write.options(
        **_WRITE_OPTIONS, **_GZIP_OPTIONS, maxRecordsPerFile=file_rows
    )
    writer.csv(path, mode="overwrite", compression=compression)
    return read_csv(rows.sparkSession, path, rows.schema)


def write_report_csv(rows: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write a summary as one sorted file. Only the final sort and write run in a single task."""
    return write_csv(
        rows.repartition(1).sortWithinPartitions(*order), path, file_rows=0
    )


def write_raw_csv(bars: DataFrame, path: str) -> DataFrame:
    """Write raw bars with the raw CSV headers and read the result back.

    Rows are sorted by symbol and date within each partition.
    """
    formatted_columns = {
        name: format_decimal(F.col(name)) for name in BAR_NUMERIC_COLUMNS
    }
    formatted_df = (
        bars.sortWithinPartitions(*BAR_KEY)
        .withColumns(formatted_columns)
        .select(*RAW_CSV_HEADERS)
    )
    write_csv(formatted_df.toDF(*RAW_CSV_HEADERS.values()), path)
    return read_raw_csv(bars.sparkSession, path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed raw CSV with an explicit schema and map headers to internal column names."""
    schema = {header: RAW_BARS[name] for name, header in RAW_CSV_HEADERS.items()}
    return read_csv(spark, path, to_ddl(schema)).toDF(*RAW_CSV_HEADERS)


@dataclass(frozen=True)
class CsvSink:
    """Publishes each dataset to a subdirectory: one file for summaries, many for bar-level data.

    Bar-level data is gzipped above three million bars or 50 MB of source files. To use the same
    codec at any size, set ``spark.barloom.csv.compression`` to ``gzip`` or ``none``. Summaries are
    never compressed. Passing a row count estimate as ``expected_bars`` avoids an extra count job.
    It may be a callable, which is invoked only if neither the config nor the source file size
    determines the codec.
    """

    folder: str
    expected_bars: BarCount | None = None

    def path(self, dataset: Dataset) -> str:
        """Return the dataset's output directory."""
        return f"{self.folder}/{dataset.name}"

    def publish(self, dataset: Dataset, rows: DataFrame) -> DataFrame:
        """Overwrite the dataset's files and read the result back."""
        if dataset.has_row_per_bar:
            compression = _choose_compression(rows, self.expected_bars)
            return write_csv(rows, self.path(dataset), compression=compression)
        return write_report_csv(rows, self.path(dataset), dataset.key)


def _choose_compression(bars: DataFrame, expected: BarCount | None) -> str:
    """Return the configured compression codec, or choose one based on data size.

    Large source files select gzip without a row count. Small ones are inconclusive: Parquet can
    store several bars per byte, and cached or database-backed DataFrames have no input files.
    """
    spark = bars.sparkSession
    if configured_codec := spark.conf.get(COMPRESSION_KEY, None):
        return configured_codec
    cumulative_sizes = accumulate(
        storage.get_dir_size_bytes(spark, unquote(uri)) for uri in bars.inputFiles()
    )
    if any(size > _PLAIN_SOURCE_BYTES for size in cumulative_sizes):
        return "gzip"
    if callable(expected):
        expected = expected()
    bar_count = bars.count() if expected is None else expected
    return "gzip" if bar_count > _MAX_UNCOMPRESSED_BARS else "none"
