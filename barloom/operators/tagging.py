"""Company name, sector and industry for each symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import SYMBOL_WINDOW
from barloom.operators.cleaning import deduplicate_bars
from barloom.operators.reports import date_range_aggregates
from barloom.schemas import BAR_TAG_COLUMNS, RAW_BARS, UNKNOWN


def with_company_tags(df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Set company name, sector and industry from the symbol's metadata, including null values.

    Without metadata, the name defaults to the symbol and the sector and industry to ``UNKNOWN``.
    Metadata grows with the market, so broadcasting is left to Spark's size threshold.
    """
    lookup_df = metadata_df.select("symbol", F.struct(*BAR_TAG_COLUMNS).alias("listed"))
    defaults = {"company_name": F.col("symbol"), "sector": UNKNOWN, "industry": UNKNOWN}
    tag_cols = {
        tag: F.when(F.col("listed").isNull(), default).otherwise(F.col("listed")[tag])
        for tag, default in defaults.items()
    }
    return df.join(lookup_df, "symbol", "left").withColumns(tag_cols).drop("listed")


def refresh_company_tags(raw_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Deduplicate the raw bars and apply the current metadata; ``retagged`` flags changed tags."""
    tags = F.struct(*BAR_TAG_COLUMNS)
    tagged_df = with_company_tags(
        deduplicate_bars(raw_df).withColumn("stored_tags", tags), metadata_df
    )
    return tagged_df.select(*RAW_BARS, (tags != F.col("stored_tags")).alias("retagged"))


def build_tag_history(raw_df: DataFrame) -> DataFrame:
    """Return one row per run of a symbol's consecutive raw bars with the same three tags.

    A name or sector change splits a stock into several rows of the risk dataset; this history shows
    when each change happened.
    """
    run_cols = {
        "stretch_no": SYMBOL_WINDOW.run_number("tags"),
        "is_last": SYMBOL_WINDOW.lead("trade_date").isNull(),
    }
    return (
        deduplicate_bars(raw_df)
        .withColumn("tags", F.struct(*BAR_TAG_COLUMNS))
        .withColumns(run_cols)
        .groupBy("symbol", "stretch_no", *BAR_TAG_COLUMNS)
        .agg(
            *date_range_aggregates(),
            F.count("*").alias("sessions"),
            F.bool_or("is_last").alias("is_latest")
        )
    )
