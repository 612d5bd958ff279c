"""Datasets for the overview, chart, heatmap and sentiment dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions import signals
from barloom.functions.groupings import month_start, sector_or_unknown, trade_year
from barloom.functions.measures import pct_change
from barloom.functions.windows import SYMBOL_WINDOW, SeriesWindow
from barloom.operators.indicators import unpivot_signals
from barloom.plans.lineage import materialize_with_metrics
from barloom.settings import DEFAULT_INDICATORS, SESSIONS_PER_YEAR, IndicatorSettings

GRAINS = ("week", "month", "quarter", "year")
_CHANGE_LOOKBACK_PERIODS = (5, 20, SESSIONS_PER_YEAR)
_HLL_LG_CONFIG_K = 14


def filter_trailing_year(bars: DataFrame) -> DataFrame:
    """Keep each symbol's last year of bars plus one prior bar, which is all the overview needs."""
    is_recent = SYMBOL_WINDOW.lead("trade_date", SESSIONS_PER_YEAR + 1).isNull()
    return bars.withColumn("is_recent", is_recent).filter("is_recent").drop("is_recent")


def stock_overview(technical: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its signals, recent changes and trailing-year range.

    ``is_current`` is false for symbols that stopped trading before the rest of the market.
    """
    close = F.col("close_price")
    change_columns = (
        pct_change(close, SYMBOL_WINDOW.lag(close, period)).alias(f"change_{period}")
        for period in _CHANGE_LOOKBACK_PERIODS
    )
    close_in_year = F.when(
        SYMBOL_WINDOW.lead("trade_date", SESSIONS_PER_YEAR).isNull(), close
    )
    overview = technical.select(
        SYMBOL_WINDOW.lead("trade_date").isNull().alias("is_latest"),
        "symbol",
        "trade_date",
        "company_name",
        "sector",
        close,
        "rsi",
        *signals.SIGNAL_COLUMNS,
        *change_columns,
        F.max(close_in_year)
        .over(SYMBOL_WINDOW.whole())
        .alias(f"high_{SESSIONS_PER_YEAR}"),
        F.min(close_in_year)
        .over(SYMBOL_WINDOW.whole())
        .alias(f"low_{SESSIONS_PER_YEAR}"),
    )
    latest, metrics = materialize_with_metrics(
        overview.filter("is_latest").drop("is_latest"), today=F.max("trade_date")
    )
    return latest.withColumn(
        "is_current", F.col("trade_date") == F.lit(metrics["today"])
    )


def resample_bars(
    bars: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Resample daily bars to calendar periods and add the period-over-period change."""
    if not grains or not set(grains) <= set(GRAINS):
        raise ValueError(f"choose grains from {', '.join(GRAINS)}")
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("trade_date", grain).alias("period_start"),
        )
        for grain in dict.fromkeys(grains)
    )
    valid_open_date = F.when(F.col("open_price") > 0, F.col("trade_date"))
    grain_window = SeriesWindow(keys=("symbol", "grain"), order=("period_start",))
    return (
        bars.select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.min_by("open_price", valid_open_date).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "trade_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("sessions"),
        )
        .withColumn(
            "change_pct",
            pct_change(F.col("close_price"), grain_window.lag("close_price")),
        )
    )


def chart_points(bars: DataFrame, slots: int = 100) -> DataFrame:
    """Downsample each symbol to the first, last, min and max close of ``slots`` equal buckets."""
    close = F.col("close_price")
    row_index = (SYMBOL_WINDOW.number() - 1).cast("bigint")
    slot = F.floor(slots * row_index / F.count("*").over(SYMBOL_WINDOW.whole()))
    slot_window = SeriesWindow(keys=("symbol", "slot"), order=("trade_date",))

    def is_first_min(value: Column) -> Column:
        sort_key = F.struct(value.alias("value"), "trade_date")
        return (
            F.col("trade_date")
            == F.min(sort_key).over(slot_window.whole())["trade_date"]
        )

    is_boundary = slot_window.lag(close).isNull() | slot_window.lead(close).isNull()
    is_extreme = is_first_min(close) | is_first_min(-close)
    return (
        bars.select(
            "symbol",
            "trade_date",
            slot.cast("int").alias("slot"),
            close,
            (100 * close / F.first(close).over(SYMBOL_WINDOW.whole())).alias(
                "indexed_close"
            ),
        )
        .withColumn("is_kept", is_boundary | is_extreme)
        .filter("is_kept")
        .drop("is_kept")
    )


def rsi_heatmap(
    technical: DataFrame, settings: IndicatorSettings = DEFAULT_INDICATORS
) -> DataFrame:
    """Aggregate RSI by symbol and month, with counts of oversold and overbought sessions."""
    rsi_signal = F.col("rsi_signal")
    return technical.groupBy("symbol", month_start()).agg(
        F.count("*").alias("sessions"),
        F.avg("rsi").alias("avg_rsi"),
        F.max_by("rsi", "trade_date").alias("month_end_rsi"),
        F.count_if(rsi_signal == signals.OVERSOLD).alias("oversold_sessions"),
        F.count_if(rsi_signal == signals.OVERBOUGHT).alias("overbought_sessions"),
        signals.rsi_zone(F.avg("rsi"), settings).alias("rsi_zone"),
    )


def compute_signal_distribution(technical: DataFrame) -> DataFrame:
    """Count the bars and distinct symbols for each signal value by sector and year."""
    group_keys = ["sector", "trade_year", "signal_kind"]
    # The input is already partitioned by symbol, so the per-symbol counts need no shuffle.
    symbol_keys = ["symbol", sector_or_unknown(), trade_year(), *signals.SIGNAL_COLUMNS]
    signal_counts = technical.groupBy(*symbol_keys).count()
    bar_count = F.sum("bars")
    return (
        unpivot_signals(signal_counts, "symbol", "sector", "trade_year", "count")
        .groupBy("symbol", *group_keys, "signal_value")
        .agg(F.sum("count").alias("bars"))
        .groupBy(*group_keys, "signal_value")
        .agg(
            bar_count.alias("bars"),
            F.count("*").alias("symbols"),
            (bar_count / F.sum(bar_count).over(Window.partitionBy(*group_keys))).alias(
                "bar_share"
            ),
        )
    )


def estimate_signal_symbol_counts(technical: DataFrame) -> DataFrame:
    """Estimate distinct active, oversold and overbought symbols per month, per year and overall.

    Each month is aggregated into HyperLogLog sketches (about 1% error), which are merged into the
    longer periods without rescanning the bars.
    """
    rsi_signal = F.col("rsi_signal")
    symbol_hash = F.xxhash64("symbol")
    conditions = {
        "active_symbols": F.lit(True),
        "oversold_symbols": rsi_signal == signals.OVERSOLD,
        "overbought_symbols": rsi_signal == signals.OVERBOUGHT,
    }
    bar_count = F.sum("bars").alias("bars")
    sketches = (
        F.hll_sketch_agg(F.when(F.col(name), symbol_hash), _HLL_LG_CONFIG_K).alias(name)
        for name in conditions
    )
    monthly_sketches = (
        technical.groupBy("symbol", month_start())
        .agg(
            F.count("*").alias("bars"),
            *(F.bool_or(c).alias(n) for n, c in conditions.items()),
        )
        .groupBy("month_start")
        .agg(bar_count, *sketches)
    )
    month = F.col("month_start")
    periods = F.array(
        F.date_format(month, "yyyy-MM"), F.date_format(month, "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            bar_count,
            *(F.hll_sketch_estimate(F.hll_union_agg(n)).alias(n) for n in conditions),
        )
    )


def trend_streaks(technical: DataFrame) -> DataFrame:
    """Group each symbol's consecutive bars with the same trend signal into streaks."""
    first_close = F.min_by("close_price", "trade_date")
    last_close = F.max_by("close_price", "trade_date")
    streak_columns = {
        "run": SYMBOL_WINDOW.run_number("trend_signal"),
        "is_last": SYMBOL_WINDOW.lead("trade_date").isNull(),
    }
    return (
        technical.withColumns(streak_columns)
        .groupBy("symbol", "run", "trend_signal")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("sessions"),
            pct_change(last_close, first_close).alias("change_pct"),
            F.bool_or("is_last").alias("is_latest"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            "trend_signal",
            "sessions",
            "change_pct",
            "is_latest",
        )
    )
