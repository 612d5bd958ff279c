"""Trading strategies: crossovers, forward returns per signal, and backtests without costs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions import signals
from barloom.functions.groupings import month_start
from barloom.functions.measures import (
    stable_stddev,
    exceeds,
    round_for_ranking,
    pct_change,
    sharpe_ratio,
)
from barloom.functions.rolling import rolling_mean
from barloom.functions.windows import SYMBOL_WINDOW, SeriesWindow
from barloom.operators.indicators import unpivot_signals
from barloom.operators.risk import sharpe_ratio_desc_order
from barloom.plans.lineage import materialize_with_metrics
from barloom.plans.ordering import with_group_row_number

FAST_PERIODS = (5, 10, 20)
SLOW_PERIODS = (20, 50, 100, 200)


def find_crossovers(
    technical_df: DataFrame, pairs: Sequence[tuple[int, int]] = ((5, 20), (20, 50))
) -> DataFrame:
    """Return the bars on which a fast moving average crosses a slow one.

    Touching the slow average without crossing it doesn't count, so BUY and SELL alternate.
    """

    def build_pair_state(fast: int, slow: int) -> Column:
        fast_ma = F.col(f"ma_{fast}")
        slow_ma = F.col(f"ma_{slow}")
        direction = signals.threshold_signal(fast_ma, slow_ma)
        return F.struct(
            F.lit(f"{fast}_{slow}").alias("ma_pair"),
            fast_ma.alias("fast_ma"),
            slow_ma.alias("slow_ma"),
            direction.alias("direction"),
            SYMBOL_WINDOW.latest_before(direction).alias("previous_direction"),
        )

    return (
        technical_df.withColumn(
            "states", F.array(*(build_pair_state(*pair) for pair in pairs))
        )
        .select("symbol", "trade_date", "close_price", F.inline("states"))
        .filter(F.col("direction") != F.col("previous_direction"))
        .select(
            "symbol",
            "ma_pair",
            "trade_date",
            "direction",
            "close_price",
            "fast_ma",
            "slow_ma",
        )
    )


def compute_signal_effectiveness(
    technical_df: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Aggregate forward returns per signal and horizon.

    ``edge`` is the signal's mean forward return minus the mean over all bars.
    """
    forward_closes = (
        F.struct(
            F.lit(horizon).alias("horizon"),
            SYMBOL_WINDOW.lead("close_price", horizon).alias("later"),
        )
        for horizon in horizons
    )
    observations_df = (
        technical_df.withColumn("outcomes", F.array(*forward_closes))
        .select(*signals.SIGNAL_COLUMNS, "close_price", F.inline("outcomes"))
        .filter(F.col("later").isNotNull())
    )
    forward_return = pct_change(F.col("later"), F.col("close_price"))
    # Together, the values of one signal kind cover all bars, so this window gives the overall mean.
    signal_kind_window = Window.partitionBy("signal_kind", "horizon")
    overall_mean = F.sum(F.sum(forward_return)).over(signal_kind_window) / F.sum(
        F.count("*")
    ).over(signal_kind_window)
    return (
        unpivot_signals(observations_df, "horizon", "close_price", "later")
        .groupBy("signal_kind", "signal_value", "horizon")
        .agg(
            F.count("*").alias("observations"),
            F.avg(forward_return).alias("avg_forward_return"),
            F.stddev_samp(forward_return).alias("forward_volatility"),
            F.avg((F.col("later") > F.col("close_price")).cast("int")).alias(
                "share_up"
            ),
            (F.avg(forward_return) - overall_mean).alias("edge"),
        )
    )


def backtest_ma_signals(technical_df: DataFrame) -> DataFrame:
    """Backtest holding after each BUY through the next SELL against buy-and-hold, per symbol."""
    is_held = F.col("held")
    strategy_return = F.col("earning")
    active_signal = SYMBOL_WINDOW.latest_before(
        F.nullif("ma_signal", F.lit(signals.HOLD))
    )
    return (
        technical_df.withColumn("held", active_signal.eqNullSafe(signals.BUY))
        .withColumns(
            {
                "earning": _return_if_held(is_held),
                "is_entry": is_held & ~SYMBOL_WINDOW.lag(is_held),
            }
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(is_held).alias("sessions_held"),
            F.count_if("is_entry").alias("entries"),
            F.sum(strategy_return).alias("strategy_return"),
            F.sum(_return_if_held(F.lit(True))).alias("always_held_return"),
            sharpe_ratio(F.avg(strategy_return), stable_stddev(strategy_return)).alias(
                "sharpe_ratio"
            ),
        )
    )


def build_rsi_trades(technical_df: DataFrame) -> DataFrame:
    """Build round-trip trades that buy at an oversold close and sell at the next overbought one.

    A trade still open at the end of the history has a null exit and return.
    """
    rsi_signal = F.col("rsi_signal")
    trade_date = F.col("trade_date")
    close = F.col("close_price")
    last_extreme = SYMBOL_WINDOW.latest_before(
        F.nullif(rsi_signal, F.lit(signals.NEUTRAL))
    )
    was_open = F.col("last_extreme").eqNullSafe(signals.OVERSOLD)
    is_entry = ~was_open & (rsi_signal == signals.OVERSOLD)
    is_exit = rsi_signal == signals.OVERBOUGHT
    entry_price = F.min_by(close, trade_date)
    exit_price = F.max(F.when(is_exit, close))
    return (
        technical_df.withColumn("last_extreme", last_extreme)
        .filter(was_open | is_entry)
        .withColumn("trade_no", F.count_if(is_entry).over(SYMBOL_WINDOW.so_far()))
        .groupBy("symbol", "trade_no")
        .agg(
            F.min(trade_date).alias("entry_date"),
            entry_price.alias("entry_price"),
            F.max(F.when(is_exit, trade_date)).alias("exit_date"),
            exit_price.alias("exit_price"),
            pct_change(exit_price, entry_price).alias("trade_return"),
            (F.count("*") - 1).alias("sessions_held"),
            pct_change(F.min(close), entry_price).alias("worst_return"),
        )
        .drop("trade_no")
    )


def sweep_ma_periods(
    bars_df: DataFrame,
    fast_periods: Sequence[int] = FAST_PERIODS,
    slow_periods: Sequence[int] = SLOW_PERIODS,
) -> DataFrame:
    """Backtest every moving average pair with fast < slow, and flag the best pair per symbol.

    A bar is held if the fast average was above the slow one on the previous bar.
    """
    results_df = _backtest_ma_pairs(bars_df, fast_periods, slow_periods, ["symbol"])
    return results_df.withColumn(
        "is_best", _is_best_pair("strategy_return", ["symbol"])
    )


def run_walk_forward_sweep(
    bars_df: DataFrame,
    fast_periods: Sequence[int] = FAST_PERIODS,
    slow_periods: Sequence[int] = SLOW_PERIODS,
) -> DataFrame:
    """Backtest each year with the moving average pair that did best in the symbol's prior years.

    The best pair of :func:`sweep_ma_periods` has look-ahead bias. Here the selection uses only
    past data, and ``hindsight_return`` shows what the year's best pair would have returned.
    """
    year_keys = ["symbol", "trade_year"]
    pair_window = SeriesWindow(
        keys=("symbol", "fast_period", "slow_period"), order=("trade_year",)
    )
    selection_cols = {
        "hindsight_return": F.max("strategy_return").over(
            Window.partitionBy(*year_keys)
        ),
        "is_chosen": _is_best_pair("training_return", year_keys),
    }
    return (
        _backtest_ma_pairs(bars_df, fast_periods, slow_periods, year_keys)
        .filter(F.col("trade_year").isNotNull())
        .withColumn(
            "training_return", F.sum("strategy_return").over(pair_window.earlier())
        )
        .filter(F.col("training_return").isNotNull())
        .withColumns(selection_cols)
        .filter("is_chosen")
        .drop("is_chosen")
    )


def backtest_sharpe_rotation(bars_df: DataFrame, min_returns: int = 10) -> DataFrame:
    """Rank symbols by monthly Sharpe ratio and compute each quintile's next-month return."""
    month_window = SeriesWindow(keys=("symbol",), order=("month_start",))
    next_month = F.add_months("month_start", 1)
    next_month_return = F.when(
        month_window.lead("month_start") == next_month, month_window.lead("earning")
    )
    monthly_df, metrics = materialize_with_metrics(
        bars_df.groupBy("symbol", month_start())
        .agg(
            F.count("daily_return").alias("returns"),
            F.sum("daily_return").alias("earning"),
            sharpe_ratio(F.avg("daily_return"), stable_stddev("daily_return")).alias(
                "sharpe_ratio"
            ),
        )
        .withColumn("earning", F.coalesce(next_month_return, F.lit(0.0))),
        last_month=F.max("month_start"),
    )
    eligible_df = monthly_df.filter(
        (F.col("returns") >= min_returns)
        & (F.col("month_start") < F.lit(metrics["last_month"]))
    )
    quintile = F.expr("cast(5 * (place - 1) div group_size + 1 as int)").alias(
        "quintile"
    )
    quintile_window = SeriesWindow(keys=("quintile",), order=("month_start",))
    return (
        with_group_row_number(eligible_df, ["month_start"], sharpe_ratio_desc_order())
        .groupBy(next_month.alias("month_start"), quintile)
        .agg(F.count("*").alias("stocks"), F.avg("earning").alias("month_return"))
        .withColumn(
            "cumulative_return", F.sum("month_return").over(quintile_window.so_far())
        )
    )


def _backtest_ma_pairs(
    bars_df: DataFrame,
    fast_periods: Sequence[int],
    slow_periods: Sequence[int],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute each moving average pair's return per symbol, or per symbol and ``trade_year``.

    ``trade_year`` is the year of the held bar. Each average is computed once and all pairs are
    summed in one aggregation, so adding pairs doesn't add input rows.
    """
    pairs = sorted(
        {(fast, slow) for fast in fast_periods for slow in slow_periods if fast < slow}
    )
    if not pairs or pairs[0][0] < 1:
        raise ValueError(
            "the sweep needs a positive fast period that is shorter than a slow one"
        )
    ma_cols = {
        f"ma_{period}": rolling_mean("close_price", SYMBOL_WINDOW, period)
        for period in sorted({period for pair in pairs for period in pair})
    }
    next_bar_cols = {
        "next_earning": SYMBOL_WINDOW.lead(_return_if_held(F.lit(True))),
        "trade_year": F.year(SYMBOL_WINDOW.lead("trade_date")),
    }

    def aggregate_pair(fast: int, slow: int) -> Column:
        is_next_bar_held = exceeds(F.col(f"ma_{fast}"), F.col(f"ma_{slow}"))
        held_return = F.when(is_next_bar_held, F.col("next_earning"))
        return F.struct(
            F.lit(fast).alias("fast_period"),
            F.lit(slow).alias("slow_period"),
            F.count(held_return).alias("sessions_held"),
            F.coalesce(F.sum(held_return), F.lit(0.0)).alias("strategy_return"),
        )

    return (
        bars_df.withColumns(ma_cols | next_bar_cols)
        .groupBy(*group_cols)
        .agg(F.array(*(aggregate_pair(*pair) for pair in pairs)).alias("outcomes"))
        .select(*group_cols, F.inline("outcomes"))
    )


def _is_best_pair(metric_col: str, group_cols: Sequence[str]) -> Column:
    """Flag the pair with the highest ``metric_col`` per group; ties go to shorter periods."""
    sort_order = (round_for_ranking(metric_col).desc(), "fast_period", "slow_period")
    return (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_order)) == 1
    )


def _return_if_held(is_held: Column) -> Column:
    """Return the bar's daily return, or 0 if the bar isn't held or its return is null."""
    return F.coalesce(F.when(is_held, F.col("daily_return")), F.lit(0.0))
