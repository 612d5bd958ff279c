"""Ingest landed raw CSV files line by line so that every line can be audited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.text import parse_date, parse_decimal
from barloom.functions.windows import SeriesWindow
from barloom.plans.lineage import materialize
from barloom.schemas import (
    BAR_KEY,
    BAR_NUMERIC_COLUMNS,
    BAR_TAG_COLUMNS,
    RAW_BARS,
    RAW_CSV_HEADERS,
    to_ddl,
)

HEADER_LINE = ",".join(RAW_CSV_HEADERS.values())

GOOD, BLANK, HEADER = "good", "blank", "header"
REJECT_REASONS = ("bad_field_count", "bad_date", "bad_symbol", "bad_number")

_RAW_FIELDS_DDL = to_ddl(dict.fromkeys([*RAW_BARS, "misshapen"], "string"))
_DIALECT = {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel blocks, with line numbers continuing across blocks.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line_text"),
        )
    )
    block_window = SeriesWindow(keys=("file_name",), order=("block",))
    offsets_df = lines_df.groupBy("file_name", "block").agg(
        (F.sum(F.count("*")).over(block_window.so_far()) - F.max("row")).alias("offset")
    )
    line_no = (F.col("row") + F.col("offset")).alias("line_no")
    return lines_df.join(offsets_df, ["file_name", "block"]).select(
        "file_name", line_no, "line_text"
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add the ten typed bar columns and ``outcome``: good, blank, header or first failed check."""
    text, fields = F.col("line_text"), F.col("fields")
    typed_df = lines_df.withColumn(
        "fields", F.from_csv(text, _RAW_FIELDS_DDL, _DIALECT)
    ).withColumns(
        {
            "trade_date": parse_date(fields["trade_date"]),
            **{name: parse_decimal(fields[name]) for name in BAR_NUMERIC_COLUMNS},
            **{name: fields[name] for name in ("symbol", *BAR_TAG_COLUMNS)},
        }
    )
    parse_failures = (
        fields[name].isNotNull() & F.col(name).isNull() for name in BAR_NUMERIC_COLUMNS
    )
    outcome = (
        F.when(text.isNull() | (text == ""), BLANK)
        .when(text == HEADER_LINE, HEADER)
        .when(fields["misshapen"].isNotNull(), "bad_field_count")
        .when(F.col("trade_date").isNull(), "bad_date")
        .when(F.col("symbol").isNull(), "bad_symbol")
        .when(F.greatest(*parse_failures), "bad_number")
        .otherwise(GOOD)
    )
    return typed_df.withColumn("outcome", outcome).drop("fields")


def get_valid_lines(classified_df: DataFrame) -> DataFrame:
    """Return the valid lines as raw bars with their source file and line number."""
    return classified_df.filter(F.col("outcome") == GOOD).select(
        "file_name", "line_no", *RAW_BARS
    )


def deduplicate_landed_bars(valid_df: DataFrame) -> DataFrame:
    """Deduplicate raw bars by symbol and date, keeping the last line of the last file.

    File names are sorted lexicographically, so ``bars_9.csv`` comes after ``bars_10.csv``. Use ISO
    dates or zero-padded numbers in file names.
    """
    values = F.struct(*BAR_NUMERIC_COLUMNS, *BAR_TAG_COLUMNS)
    latest_values = F.max_by(values, F.struct("file_name", "line_no")).alias("last")
    return (
        valid_df.groupBy(*BAR_KEY)
        .agg(latest_values)
        .select(*BAR_KEY, "last.*")
        .select(*RAW_BARS)
    )


def get_malformed_lines(classified_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their reject reason."""
    malformed_df = classified_df.filter(F.col("outcome").isin(*REJECT_REASONS))
    return malformed_df.select(
        "file_name", "line_no", "line_text", F.col("outcome").alias("reason")
    )


def audit_files(classified_df: DataFrame) -> DataFrame:
    """Count each file's skipped, rejected (by reason) and valid lines."""
    outcome = F.col("outcome")
    return classified_df.groupBy("file_name").agg(
        F.count("*").alias("total_lines"),
        F.count_if(outcome == BLANK).alias("blank_lines"),
        F.count_if(outcome == HEADER).alias("header_lines"),
        *(F.count_if(outcome == reason).alias(reason) for reason in REJECT_REASONS),
        F.count_if(outcome == GOOD).alias("good_lines"),
        F.min_by(outcome == HEADER, "line_no").alias("starts_with_header"),
    )
