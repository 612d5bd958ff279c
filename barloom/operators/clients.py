"""Client portfolio analytics: monthly performance, position valuation and value at risk.

Holdings can be heavily skewed: half of all portfolios may hold the same fund, and one portfolio may
hold much of the market. Joins are therefore salted, and no window runs over a portfolio's lots.
``bars`` arguments must contain only usable bars but may include duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.groupings import month_start
from barloom.functions.measures import annualized_volatility, pct_change, rebase_to_100
from barloom.functions.windows import SeriesWindow
from barloom.operators.cleaning import filter_known_returns
from barloom.plans.joins import get_latest_bar_as_of, salted_join
from barloom.plans.lineage import materialize

_DAY_COLUMNS = {day: f"day_{day}" for day in range(1, 32)}
# Each holder row fans out to every month of the symbol's history, so keep salt buckets small.
_HOLDERS_PER_SALT = 1_000


def filter_open_lots(holdings: DataFrame) -> DataFrame:
    """Keep the lots with a positive number of shares."""
    return holdings.filter(F.col("shares") > 0)


def aggregate_positions(holdings: DataFrame) -> DataFrame:
    """Aggregate open lots per portfolio and symbol into ``lots``, ``shares`` and ``held_after``.

    ``held_after`` is the earliest purchase date. It is null if any lot has no purchase date, in
    which case the position is treated as always held.
    """
    all_lots_dated = F.count("bought_on") == F.count("*")
    return (
        filter_open_lots(holdings)
        .groupBy("portfolio_id", "symbol")
        .agg(
            F.count("*").alias("lots"),
            F.sum("shares").alias("shares"),
            F.when(all_lots_dated, F.min("bought_on")).alias("held_after"),
        )
    )


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest close as ``price``. Duplicate bars don't affect the result."""
    return bars.groupBy("symbol").agg(
        F.max_by("close_price", "trade_date").alias("price")
    )


def compute_exposures(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each position's ``exposure``: its value at the latest close, or null if unpriced."""
    positions = materialize(aggregate_positions(holdings))
    prices = get_latest_closes(bars)
    priced = salted_join(
        positions, prices, ["symbol"], spread_by="portfolio_id", how="left"
    )
    return materialize(
        priced.selectExpr("portfolio_id", "symbol", "shares * price as exposure")
    )


def mark_to_market(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each portfolio from the output of :func:`aggregate_positions` and one price per symbol.

    A price is live if its ``traded_at`` is non-null.
    """
    is_live = F.col("traded_at").isNotNull()
    is_priced = F.col("price").isNotNull()
    masks = {
        "live_lots": is_live,
        "stale_lots": is_priced & ~is_live,
        "unpriced_lots": ~is_priced,
    }
    lots = F.col("lots")
    return (
        salted_join(positions, prices, ["symbol"], spread_by="portfolio_id", how="left")
        .groupBy("portfolio_id")
        .agg(
            *(
                F.sum(F.when(mask, lots).otherwise(0)).alias(name)
                for name, mask in masks.items()
            ),
            F.coalesce(F.sum(F.col("shares") * F.col("price")), F.lit(0.0)).alias(
                "market_value"
            ),
            F.max("traded_at").alias("last_traded_at"),
        )
    )


def compute_monthly_performance(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute monthly portfolio performance, equal-weighting symbols from the day after purchase."""
    purchase_month = F.trunc("held_after", "month")
    days_before = F.when(
        purchase_month == F.col("month_start"), F.day("held_after")
    ).otherwise(0)
    daily_means = _build_daily_array("avg(if({day} > days_before, {column}, null))")
    window = SeriesWindow(keys=("portfolio_id",), order=("month_start",))
    return (
        _with_monthly_returns(materialize(aggregate_positions(holdings)), bars)
        .filter(purchase_month.isNull() | (purchase_month <= F.col("month_start")))
        .withColumn("days_before", days_before)
        .filter(F.col("last_day") > F.col("days_before"))
        .groupBy("portfolio_id", "month_start")
        .agg(F.count("*").alias("stocks"), daily_means.alias("daily_returns"))
        .withColumn("daily_return", F.explode("daily_returns"))
        .groupBy("portfolio_id", "month_start")
        .agg(
            F.count("daily_return").alias("sessions"),
            F.max("stocks").alias("stocks"),
            F.sum("daily_return").alias("month_return"),
            annualized_volatility(F.stddev_samp("daily_return")).alias(
                "annualized_volatility"
            ),
        )
        .withColumn(
            "value_normalized",
            rebase_to_100(F.sum("month_return").over(window.so_far())),
        )
    )


def compute_lot_values(holdings: DataFrame, adjusted_bars: DataFrame) -> DataFrame:
    """Value each open lot at its purchase price and its latest price, both split-adjusted."""
    min_date = F.expr("date'0001-01-01'")
    lots = filter_open_lots(holdings).withColumn(
        "as_of", F.coalesce("bought_on", min_date)
    )
    quotes = _get_purchase_quotes(lots, adjusted_bars)
    valued_lots = materialize(
        salted_join(lots, quotes, ["symbol", "as_of"], spread_by="holding_id").select(
            "holding_id",
            "portfolio_id",
            "symbol",
            "shares",
            "cost_date",
            (F.col("shares") * F.col("cost_price")).alias("cost_value"),
            "price_date",
            (F.col("shares") * F.col("price")).alias("market_value"),
        )
    )
    market_value = F.col("market_value")
    totals = valued_lots.groupBy("portfolio_id").agg(
        F.sum(market_value).alias("portfolio_value")
    )
    return salted_join(
        valued_lots, totals, ["portfolio_id"], spread_by="holding_id"
    ).select(
        *valued_lots.columns,
        pct_change(market_value, F.col("cost_value")).alias("gain_pct"),
        (market_value / F.col("portfolio_value")).alias("weight"),
    )


def compute_daily_losses(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each portfolio's ``market_value`` and historical ``losses`` on its current positions.

    There is one loss for each date on which a held symbol has a return, sorted largest first.
    """
    exposures = compute_exposures(holdings, bars).filter(F.col("exposure").isNotNull())
    market_values = exposures.groupBy("portfolio_id").agg(
        F.sum("exposure").alias("market_value")
    )
    return (
        _with_monthly_returns(exposures, bars)
        .groupBy("portfolio_id", "month_start")
        .agg(
            F.array_compact(_build_daily_array("0 - sum(exposure * {column})")).alias(
                "losses"
            )
        )
        # The collected list is bounded: each portfolio now has at most one loss per calendar day.
        .groupBy("portfolio_id")
        .agg(
            F.sort_array(F.flatten(F.collect_list("losses")), asc=False).alias("losses")
        )
        .join(market_values, "portfolio_id")
    )


def value_at_risk(
    holdings: DataFrame, bars: DataFrame, confidences: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute one-day value at risk and expected shortfall by historical simulation.

    Each date on which a held symbol has a return is a scenario, applied to the current positions.
    Value at risk is the smallest loss among the worst ``100 - confidence`` percent of scenarios,
    and expected shortfall is the mean of those losses.
    """
    if not confidences or not all(0 < confidence < 100 for confidence in confidences):
        raise ValueError("confidences are percentages between 0 and 100")
    tail_size = F.expr("cast((scenarios * (100 - confidence) + 99) div 100 as int)")
    threshold = F.element_at("tail", -1)
    excess_loss = F.aggregate(
        "tail", F.lit(0.0), lambda acc, loss: acc + (loss - threshold)
    )
    return (
        compute_daily_losses(holdings, bars)
        .withColumn("scenarios", F.size("losses").cast("bigint"))
        .withColumn("confidence", F.explode(F.lit(list(confidences))))
        .withColumn("tail", F.slice("losses", 1, tail_size))
        .select(
            "portfolio_id",
            "confidence",
            "market_value",
            "scenarios",
            threshold.alias("value_at_risk"),
            (threshold + excess_loss / F.size("tail")).alias("expected_shortfall"),
        )
    )


def _get_purchase_quotes(lots: DataFrame, adjusted_bars: DataFrame) -> DataFrame:
    """Return the as-of price and the latest price for each distinct ``symbol`` and ``as_of``."""
    quotes = get_latest_bar_as_of(
        lots, adjusted_bars.select("symbol", "trade_date", "adj_close")
    )
    return quotes.selectExpr(
        "symbol",
        "as_of",
        "bar.trade_date as cost_date",
        "bar.adj_close as cost_price",
        "last_bar.trade_date as price_date",
        "last_bar.adj_close as price",
    )


def _with_monthly_returns(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Join positions to their symbol's returns, pivoted to a row per month and a column per day.

    This hashes and shuffles about a twentieth of the rows that a join on daily returns would.
    """
    day_aggregates = (
        F.expr(f"max(if(day_no = {day}, daily_return, null)) as {column}")
        for day, column in _DAY_COLUMNS.items()
    )
    monthly = (
        filter_known_returns(bars)
        .select(
            "symbol", month_start(), F.day("trade_date").alias("day_no"), "daily_return"
        )
        .groupBy("symbol", "month_start")
        .agg(F.max("day_no").alias("last_day"), *day_aggregates)
    )
    return salted_join(
        positions,
        monthly,
        ["symbol"],
        spread_by="portfolio_id",
        rows_per_lane=_HOLDERS_PER_SALT,
    )


def _build_daily_array(template: str) -> Column:
    """Build an array by formatting the SQL ``template`` with each ``day`` and its ``column``."""
    terms = (
        template.format(day=day, column=column) for day, column in _DAY_COLUMNS.items()
    )
    return F.expr(f"array({', '.join(terms)})")
