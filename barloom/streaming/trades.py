"""Streaming jobs that maintain tables from the real-time trade feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import SYMBOL_WINDOW
from barloom.operators import clients, ticks
from barloom.operators.cleaning import clean_bars, filter_usable_bars
from barloom.plans.joins import filter_by_keys
from barloom.plans.lineage import materialize, materialize_with_metrics
from barloom.schemas import BAR_KEY, Schema
from barloom.sinks.keyed_table import KeyedTable
from barloom.streaming.job import StreamJob, rebind_to_session, build_upsert_job
from barloom.streaming.repeats import deduplicate_stream

_CLOSES_SCHEMA: Schema = {
    "symbol": "string",
    "trade_date": "date",
    "close_price": "double",
    "next_date": "date",
}
_ALERTS_SCHEMA: Schema = {
    "symbol": "string",
    "trade_date": "date",
    "direction": "string",
    "previous_close": "double",
    "trades": "bigint",
    "first_trade_id": "bigint",
    "first_traded_at": "timestamp_ntz",
    "first_price": "double",
    "largest_move": "double",
    "batch_id": "bigint",
}
_POSITIONS_SCHEMA: Schema = {
    "portfolio_id": "bigint",
    "symbol": "string",
    "lots": "bigint",
    "shares": "double",
}
_PRICES_SCHEMA: Schema = {
    "symbol": "string",
    "price": "double",
    "traded_at": "timestamp_ntz",
}
_VALUES_SCHEMA: Schema = {
    "portfolio_id": "bigint",
    "live_lots": "bigint",
    "stale_lots": "bigint",
    "unpriced_lots": "bigint",
    "market_value": "double",
    "last_traded_at": "timestamp_ntz",
}


def build_intraday_bar_job(
    feed_df: DataFrame,
    job_dir: str,
    width: str = "1 hour",
    redelivery_window: str | None = None,
) -> StreamJob:
    """Build a job that aggregates trades into bars of ``width``. Late trades update their bar."""
    bars_df = ticks.build_intraday_bars(
        _deduplicate_valid_trades(feed_df, redelivery_window), width
    )
    return build_upsert_job(bars_df, ("symbol", "bar_start"), job_dir)


def build_price_alert_job(
    feed_df: DataFrame,
    history_df: DataFrame,
    job_dir: str,
    threshold: float = 0.05,
    redelivery_window: str | None = None,
) -> StreamJob:
    """Build a job that alerts on trades that move beyond ``threshold`` from the previous close.

    Alerts are aggregated by symbol, date and direction. The closes from the raw ``history_df`` are
    stored once, each with the date of the next close, so a batch reads only those effective on its
    trade dates.
    """
    spark = feed_df.sparkSession
    alerts_table = KeyedTable(
        spark, f"{job_dir}/table", _ALERTS_SCHEMA, ticks.ALERT_KEY
    )
    closes_table = KeyedTable(
        spark, f"{job_dir}/closes", _CLOSES_SCHEMA, BAR_KEY, by_year=True
    )
    if not closes_table.exists():
        closes_table.replace(
            clean_bars(history_df, tags=()).withColumn(
                "next_date", SYMBOL_WINDOW.lead("trade_date")
            )
        )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = materialize_with_metrics(
            batch_df, first_date=F.min("traded_at").cast("date")
        )
        if (first_date := metrics["first_date"]) is None:
            return
        trades_df = rebind_to_session(batch_df, spark)
        next_date = F.col("next_date")
        effective_closes_df = closes_table.read().filter(
            next_date.isNull() | (next_date >= first_date)
        )
        existing_df = alerts_table.read().filter(F.col("trade_date") >= first_date)
        # Counts are additive, so skip a replayed batch that was committed before a restart.
        if existing_df.filter(F.col("batch_id") == batch_id).isEmpty():
            new_alerts_df = materialize(
                ticks.compute_price_alerts(trades_df, effective_closes_df, threshold)
            )
            matched_df = existing_df.drop("batch_id").join(
                new_alerts_df, list(ticks.ALERT_KEY), "left_semi"
            )
            combined_df = ticks.combine_alerts(new_alerts_df.unionByName(matched_df))
            alerts_table.apply(combined_df.withColumn("batch_id", F.lit(batch_id)))

    deduplicated_df = _deduplicate_valid_trades(feed_df, redelivery_window)
    return StreamJob(
        job_dir,
        deduplicated_df,
        upsert_alerts,
        lambda: alerts_table.read().drop("batch_id"),
    )


def build_portfolio_value_job(
    feed_df: DataFrame, holdings_df: DataFrame, history_df: DataFrame, job_dir: str
) -> StreamJob:
    """Build a job that marks portfolios to market at the latest trade prices.

    Symbols without trades fall back to their last close in ``history_df``. Each batch revalues only
    the portfolios that hold one of its symbols. Holdings and history are read only on the first run
    in ``job_dir``.
    """
    spark = feed_df.sparkSession
    positions_table = KeyedTable(
        spark, f"{job_dir}/positions", _POSITIONS_SCHEMA, ("portfolio_id", "symbol")
    )
    prices_table = KeyedTable(spark, f"{job_dir}/prices", _PRICES_SCHEMA, ("symbol",))
    values_table = KeyedTable(
        spark, f"{job_dir}/table", _VALUES_SCHEMA, ("portfolio_id",)
    )
    if not values_table.exists():
        positions_table.replace(clients.aggregate_positions(holdings_df))
        prices_table.replace(
            clients.get_latest_closes(filter_usable_bars(history_df)).withColumn(
                "traded_at", F.lit(None)
            )
        )
        values_table.replace(
            clients.mark_to_market(positions_table.read(), prices_table.read())
        )

    def revalue_portfolios(batch_df: DataFrame, _: int) -> None:
        traded_symbols_df = prices_table.apply(batch_df).select("symbol")
        positions_df = positions_table.read()
        affected_ids_df = (
            positions_df.join(traded_symbols_df, "symbol", "left_semi")
            .select("portfolio_id")
            .distinct()
        )
        values_table.apply(
            clients.mark_to_market(
                filter_by_keys(positions_df, affected_ids_df), prices_table.read()
            )
        )

    return StreamJob(
        job_dir,
        ticks.get_latest_prices(ticks.filter_valid_trades(feed_df)),
        revalue_portfolios,
        values_table.read,
    )


def _deduplicate_valid_trades(
    feed_df: DataFrame, redelivery_window: str | None
) -> DataFrame:
    return deduplicate_stream(
        ticks.filter_valid_trades(feed_df), "trade_id", redelivery_window
    )
