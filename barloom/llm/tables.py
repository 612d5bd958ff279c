"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import conform_to_schema, require_columns
from barloom.sources.tables import get_table_path

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns (all declared columns by default), cast to their declared types."""
    table_schema = CORPUS_TABLES[name]
    schema = {column: table_schema[column] for column in columns or table_schema}
    df = spark.read.parquet(get_table_path(data_dir, name))
    require_columns(df, schema, name)
    return conform_to_schema(df, schema)
