"""Sink that writes typed tables to the Spark catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.datasets import Dataset
from barloom.functions.groupings import trade_year


@dataclass(frozen=True)
class Warehouse:
    """Publishes each dataset as the Parquet table ``database.name``, stored under ``location``.

    Bar-level tables are partitioned by an added ``trade_year`` column. If ``buckets`` is set, they
    are also bucketed by symbol, so per-symbol windows and aggregations avoid a shuffle. To get one
    file per bucket and year, clean the bars with a partition count equal to ``buckets``.
    """

    database: str
    location: str
    buckets: int | None = None

    def __post_init__(self) -> None:
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} is not a plain database name")

    def table_name(self, dataset: Dataset) -> str:
        """Return the dataset's qualified table name."""
        return f"{self.database}.{dataset.name}"

    def publish(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite the dataset's table and return it read back from the catalog."""
        spark = df.sparkSession
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :location",
            args={"location": self.location},
        )
        if dataset.has_row_per_bar:
            writer = df.select("*", trade_year()).write.partitionBy("trade_year")
            if self.buckets:
                writer.bucketBy(self.buckets, "symbol").sortBy(*dataset.key)
        else:
            writer = df.write
        # Static overwrite mode also drops year partitions that no longer have rows.
        writer.options(
            path=f"{self.location}/{dataset.name}", partitionOverwriteMode="static"
        )
        writer.saveAsTable(self.table_name(dataset), format="parquet", mode="overwrite")
        return spark.table(self.table_name(dataset)).select(*df.columns)
