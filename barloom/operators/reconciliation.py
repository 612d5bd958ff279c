"""Reconciliation of stored bars against provider responses and trade data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.plans.joins import filter_by_keys, salted_join
from barloom.plans.lineage import materialize
from barloom.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS
from barloom.settings import COMPACT_SESSIONS
from barloom.sources import responses


def reconcile_with_provider(raw_responses: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Compare each requested symbol's stored bars with its first valid provider response.

    A response should contain every session up to its fetch date. Only a full-length ``compact``
    response may omit earlier ones. Stored bars outside that range, ``expected_from`` to
    ``expected_to``, are not compared. A symbol without a valid response gets the ``status`` of its
    last attempt, and all its bars count as missing at the provider. No cleaning is applied, and
    comparisons are null-safe.
    """
    parsed = responses.parse_responses(raw_responses)
    summary = responses.response_summary_columns()
    outcomes = materialize(
        responses.summarize_fetch_outcomes(parsed, "output_size", "fetched_at")
    )
    is_truncated = (F.col("output_size") == "compact") & (
        summary["records"] >= COMPACT_SESSIONS
    )
    fetch_date = F.coalesce("fetched_at", "last_fetched_at").cast("date")
    expected_ranges = outcomes.select(
        "symbol",
        F.nvl2("response_id", F.lit(responses.OK), "last_status").alias("status"),
        F.when(is_truncated, summary["first_date"]).alias("expected_from"),
        F.greatest(fetch_date, summary["last_date"]).alias("expected_to"),
    )
    bar_values = F.struct(*BAR_NUMERIC_COLUMNS)
    provider_bars = responses.explode_bars(outcomes).select(
        *BAR_KEY, bar_values.alias("theirs")
    )
    stored_bars = filter_by_keys(raw_bars, expected_ranges.select("symbol")).select(
        *BAR_KEY, bar_values.alias("ours")
    )
    joined_bars = stored_bars.distinct().join(provider_bars, list(BAR_KEY), "full")

    trade_date = F.col("trade_date")
    provider = F.col("theirs")
    stored = F.col("ours")
    is_expected = trade_date.between(
        F.coalesce("expected_from", trade_date), F.col("expected_to")
    )
    return (
        expected_ranges.join(joined_bars, "symbol", "left")
        .groupBy(*expected_ranges.columns)
        .agg(
            F.count_if(provider == stored).alias("matching_bars"),
            F.count_if(provider != stored).alias("differing_bars"),
            F.count_if(is_expected & stored.isNull()).alias("missing_in_store"),
            F.count_if(is_expected & provider.isNull()).alias("missing_at_provider"),
            F.max(F.abs(provider["close_price"] - stored["close_price"])).alias(
                "largest_close_gap"
            ),
        )
    )


def reconcile_with_trades(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare deduplicated trades with the daily bar for each symbol and session.

    A trade outside the bar's range indicates a bad price in one of the two sources. ``bars`` must
    have one row per symbol and date. Comparisons are null when the bar or its range is missing.
    """
    price = F.col("price")
    # Prices repeat within a session, so pre-aggregate trades by price to reduce the join input.
    price_levels = materialize(
        trades.groupBy(
            "symbol", F.col("traded_at").cast("date").alias("trade_date"), price
        ).agg(F.count("*").alias("trades"), F.sum("shares").alias("shares"))
    )
    bar_ranges = bars.select(*BAR_KEY, "low_price", "high_price", "volume")
    low = F.col("low_price")
    high = F.col("high_price")
    out_of_range_count = F.when(price.between(low, high), 0).when(
        (high - low).isNotNull(), F.col("trades")
    )
    return (
        salted_join(price_levels, bar_ranges, BAR_KEY, spread_by="price", how="left")
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("shares").alias("traded_shares"),
            (F.sum("shares") / F.max("volume")).alias("volume_share"),
            F.sum(out_of_range_count).alias("trades_outside_range"),
        )
    )
