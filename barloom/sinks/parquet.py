"""Parquet file sink."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.datasets import Dataset


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame over the written files."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class ParquetSink:
    """Publishes each dataset as Parquet in its own subdirectory."""

    folder: str

    def publish(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite the dataset and return a DataFrame over the written files."""
        return write_parquet(df, f"{self.folder}/{dataset.name}")
