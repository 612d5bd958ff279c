"""Streaming sources that read a Parquet landing directory or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.schemas import INPUT_TABLES, to_ddl
from barloom.sources.tables import read_table, get_table_path

FILES_PER_BATCH = 1_000


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` with the declared schema of the input ``table``."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(landing_dir)


def replay_table_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches, or more if it is very large.

    A table with enough files is streamed in place. Otherwise its rows are first written
    round-robin, unchanged and without a shuffle, to files in ``staging_dir``, which must not exist
    yet. Row order is not guaranteed.
    """
    source_path = get_table_path(data_dir, table)
    files = _list_streamable_files(spark.read.parquet(source_path), table)
    if len(files) < max(num_batches, 2):
        batch_index = F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))
        staged_df = read_table(spark, data_dir, table).withColumn("turn", batch_index)
        staged_df.write.parquet(staging_dir, partitionBy="turn")
        source_path = staging_dir
        files = spark.read.schema(staged_df.schema).parquet(staging_dir).inputFiles()
    files_per_batch = min(math.ceil(max(len(files), 1) / num_batches), FILES_PER_BATCH)
    return read_landing_stream(spark, source_path, table, files_per_batch)


def _list_streamable_files(df: DataFrame, table: str) -> list[str]:
    """Return the table's files if they share a directory and match its schema, else ``[]``."""
    files = df.inputFiles()
    in_single_dir = len({path.rpartition("/")[0] for path in files}) == 1
    matches_schema = INPUT_TABLES[table].items() <= set(df.dtypes)
    return files if in_single_dir and matches_schema else []
