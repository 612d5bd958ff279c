"""Streaming ingestion of provider responses into the raw bar table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.tagging import with_company_tags
from barloom.plans.lineage import materialize
from barloom.schemas import RAW_BARS, Schema
from barloom.sinks.keyed_table import KeyedTable
from barloom.sinks.parquet import write_parquet
from barloom.sources.responses import OK, parse_responses, explode_bars
from barloom.sources.tables import Symbols, get_distinct_symbols
from barloom.streaming.job import StreamJob

_ACTIVE_RESPONSES_SCHEMA: Schema = {"symbol": "string", "response_id": "bigint"}


def build_raw_bar_job(
    responses_df: DataFrame, symbols: Symbols, metadata_df: DataFrame, job_dir: str
) -> StreamJob:
    """Build a job that loads each given symbol's earliest valid response, even if it arrives late.

    Invalid responses are written with their status to ``quarantine`` under ``job_dir``.
    """
    spark = responses_df.sparkSession
    symbols_df = get_distinct_symbols(spark, symbols)
    # Keyed by symbol only, so that an earlier response replaces all bars from a later one.
    bars_table = KeyedTable(spark, f"{job_dir}/raw_bars", RAW_BARS, ("symbol",))
    # Tracks each symbol's active response, so that a batch never has to read the stored bars.
    active_table = KeyedTable(
        spark, f"{job_dir}/answers_in_use", _ACTIVE_RESPONSES_SCHEMA, ("symbol",)
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = F.col("status") != OK
        parsed_df = materialize(
            parse_responses(batch_df).withColumn(
                "body", F.when(is_invalid, F.col("body"))
            )
        )
        write_parquet(
            parsed_df.filter(is_invalid).drop("daily"),
            f"{job_dir}/quarantine/batch_id={batch_id}",
        )
        superseding_df = materialize(
            _find_superseding_responses(
                parsed_df.filter(~is_invalid), active_table.read(), symbols_df
            )
        )
        tagged_df = parsed_df.join(
            with_company_tags(superseding_df, metadata_df),
            list(_ACTIVE_RESPONSES_SCHEMA),
        )
        bars_table.apply(explode_bars(tagged_df))
        # Commit this last: if the job fails earlier, the retry just rewrites the same bars.
        active_table.apply(superseding_df)

    return StreamJob(job_dir, responses_df, ingest_batch, bars_table.read)


def _find_superseding_responses(
    valid_df: DataFrame, active_df: DataFrame, symbols_df: DataFrame
) -> DataFrame:
    """Return each given symbol's first valid response, unless it or an earlier one is active."""
    first_response_id = F.min("response_id").alias("response_id")
    return (
        valid_df.select(*_ACTIVE_RESPONSES_SCHEMA)
        .unionByName(active_df.toDF("symbol", "used_id"), allowMissingColumns=True)
        .groupBy("symbol")
        .agg(first_response_id, F.min("used_id").alias("used_id"))
        .filter("used_id is null or response_id < used_id")
        .join(symbols_df, "symbol", "left_semi")
        .drop("used_id")
    )
