"""Helpers to reference documents by key instead of by text, and to join results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids may be null or duplicated, so the document key includes a hash of the text.
DOCUMENT_KEY = ["doc_id", "text_hash"]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def select_with_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key and the given columns."""
    return documents.select(*_key_columns(), *columns)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct alongside its :func:`composite_key`."""
    return select_with_key(documents, F.struct("*").alias("document")).select(
        composite_key(), "document"
    )


def composite_key() -> Column:
    """Concatenate the document key into a null-safe string join key named ``key``."""
    return F.concat_ws(":", *reversed(DOCUMENT_KEY)).alias("key")


def unpack_documents(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``document`` struct and append ``extra_columns``, replacing same-named fields."""
    fields = df.schema["document"].dataType.names
    document_columns = (
        F.col("document")[name].alias(name)
        for name in fields
        if name.lower() not in extra_columns
    )
    return df.select(*document_columns, *extra_columns)


def join_annotations(
    documents: DataFrame, annotations: DataFrame, /, **defaults: Column
) -> DataFrame:
    """Left join the columns named in ``defaults`` from ``annotations`` onto the documents.

    ``annotations`` must have at most one row per key. Unmatched documents get the default values.
    """
    hash_name = _unique_column_name(documents, "text_hash")
    struct_name = _unique_column_name(documents, "found")
    annotation = F.col(struct_name)
    join_condition = F.col("doc_id").eqNullSafe(annotation.doc_id) & (
        F.col(hash_name) == annotation.text_hash
    )
    return (
        documents.withColumn(hash_name, F.xxhash64("text"))
        .join(
            annotations.select(F.struct(*DOCUMENT_KEY, *defaults).alias(struct_name)),
            join_condition,
            "left",
        )
        .withColumns(
            {
                name: F.coalesce(annotation[name], value)
                for name, value in defaults.items()
            }
        )
        .drop(hash_name, struct_name)
    )


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
