"""Daily valuation of client holdings, split into purchase inflows and growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.sessions import Sessions
from barloom.functions.windows import SYMBOL_WINDOW, SeriesWindow
from barloom.operators.clients import filter_open_lots
from barloom.plans.joins import salted_join
from barloom.plans.lineage import materialize

# Prices are pivoted to one row per slice and one column per session before the join to holdings,
# which greatly reduces the row count of both the join and the aggregation.
_SESSIONS_PER_SLICE = 16
_HOLDERS_PER_SALT = 1_000


def compute_value_history(
    holdings_df: DataFrame,
    adjusted_df: DataFrame,
    sessions: Sessions,
    benchmark_symbol: str,
) -> DataFrame:
    """Compute each portfolio's market value and inflow per session, from its first purchase on.

    A lot enters at its symbol's latest adjusted close on the first session on or after the purchase
    that has one. ``growth_index`` starts at 100 and compounds value changes excluding inflows.
    ``benchmark_value`` is the value of the same inflows invested in the benchmark; it is null once
    a purchase predates the benchmark's first price.
    """
    closes_df = materialize(_build_close_validity_ranges(adjusted_df, sessions))
    # Safe to broadcast: at most one row per session.
    benchmark_df = F.broadcast(
        _explode_to_sessions(
            closes_df.filter(F.col("symbol") == benchmark_symbol)
        ).drop("symbol")
    )
    portfolio_window = SeriesWindow(keys=("portfolio_id",), order=("session",))
    inflow, price = F.col("inflow"), F.col("price")
    growth_factor = F.coalesce(
        F.col("carried") / portfolio_window.lag("market_value"), F.lit(1.0)
    )
    all_inflows_priced = F.bool_and((inflow == 0) | price.isNotNull()).over(
        portfolio_window.so_far()
    )
    benchmark_value = price * F.sum(inflow / price).over(portfolio_window.so_far())
    return (
        _compute_session_values(_entries(holdings_df, closes_df, sessions), closes_df)
        .join(benchmark_df, "session", "left")
        .withColumn("step", growth_factor)
        .select(
            "portfolio_id",
            sessions.date_of(F.col("session")).alias("trade_date"),
            "market_value",
            inflow,
            (100 * F.product("step").over(portfolio_window.so_far())).alias(
                "growth_index"
            ),
            F.when(all_inflows_priced, benchmark_value).alias("benchmark_value"),
        )
    )


def _build_close_validity_ranges(
    adjusted_df: DataFrame, sessions: Sessions
) -> DataFrame:
    """Return each close with the ``first`` and ``last`` session it is its symbol's latest in."""
    indexed_df = adjusted_df.withColumn(
        "first", sessions.first_from(F.col("trade_date"))
    )
    last_session = F.coalesce(SYMBOL_WINDOW.lead("first"), F.lit(len(sessions))) - 1
    return indexed_df.select(
        "symbol", "first", last_session.alias("last"), F.col("adj_close").alias("price")
    )


def _explode_to_sessions(closes_df: DataFrame) -> DataFrame:
    return closes_df.select(
        "symbol", F.explode(F.sequence("first", "last")).alias("session"), "price"
    )


def _entries(
    holdings_df: DataFrame, closes_df: DataFrame, sessions: Sessions
) -> DataFrame:
    """Sum the ``shares`` of open lots per portfolio, symbol and ``entry`` session."""
    listings_df = closes_df.groupBy("symbol").agg(F.min("first").alias("listed"))
    entry_session = F.greatest("listed", sessions.first_from(F.col("bought_on"))).alias(
        "entry"
    )
    return materialize(
        salted_join(
            filter_open_lots(holdings_df),
            listings_df,
            ["symbol"],
            spread_by="holding_id",
        )
        .groupBy("portfolio_id", "symbol", entry_session)
        .agg(F.sum("shares").alias("shares"))
    )


def _compute_session_values(entries_df: DataFrame, closes_df: DataFrame) -> DataFrame:
    """Value existing shares (``carried``) and new shares (``inflow``) per portfolio and session."""
    offsets = range(_SESSIONS_PER_SLICE)
    pivot_exprs = (
        f"max(if(session % {_SESSIONS_PER_SLICE} = {n}, price, null)) as price_{n}"
        for n in offsets
    )
    price_slices_df = (
        _explode_to_sessions(closes_df)
        .groupBy(
            "symbol", F.expr(f"session - session % {_SESSIONS_PER_SLICE} as start")
        )
        .agg(*map(F.expr, pivot_exprs))
    )

    def build_value_sql(comparison: str, offset: int) -> str:
        return f"sum(if(entry {comparison} start + {offset}, shares * price_{offset}, null))"

    sums_sql = ", ".join(
        f"({build_value_sql('<', n)} as carried, {build_value_sql('=', n)} as inflow)"
        for n in offsets
    )
    return (
        salted_join(
            entries_df,
            price_slices_df,
            ["symbol"],
            spread_by="portfolio_id",
            rows_per_lane=_HOLDERS_PER_SALT,
        )
        .filter(F.col("entry") < F.col("start") + _SESSIONS_PER_SLICE)
        .groupBy("portfolio_id", "start")
        .agg(F.expr(f"array({sums_sql}) as sums"))
        .select("portfolio_id", "start", F.posexplode("sums").alias("place", "day"))
        .filter("day.carried is not null or day.inflow is not null")
        .selectExpr(
            "portfolio_id",
            "start + place as session",
            "day.carried",
            "zeroifnull(day.inflow) as inflow",
            "zeroifnull(day.carried) + zeroifnull(day.inflow) as market_value",
        )
    )
