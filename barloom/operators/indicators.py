"""Moving averages, momentum, volatility, RSI and the signals derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import signals
from barloom.functions.rolling import rolling_mean
from barloom.functions.windows import SYMBOL_WINDOW, SeriesWindow
from barloom.operators.cleaning import clean_bar_subset, is_usable
from barloom.plans.lookback import with_lookback
from barloom.schemas import BAR_TAG_COLUMNS
from barloom.settings import DEFAULT_INDICATORS, CustomIndicator, IndicatorSettings


def with_indicators(
    bars: DataFrame,
    settings: IndicatorSettings = DEFAULT_INDICATORS,
    custom: Sequence[CustomIndicator] = (),
    series: SeriesWindow = SYMBOL_WINDOW,
) -> DataFrame:
    """Add the technical indicators to clean bars, then apply the caller's ``custom`` indicators.

    Periods are measured in bars, not days, and windows are partial at the start of a symbol's
    history. The RSI uses simple moving averages. All windows share one shuffle and one sort, and
    Spark prunes those whose columns are unused. Pass a ``series`` with additional partition keys
    to process several versions of a history independently.
    """
    moving_averages = {
        name: rolling_mean("close_price", series, period)
        for name, period in settings.average_columns.items()
    }
    gain_loss_averages = {
        settings.gain_column: rolling_mean("price_gain", series, settings.rsi_period),
        settings.loss_column: rolling_mean("price_loss", series, settings.rsi_period),
    }
    technical = (
        bars.withColumns(
            moving_averages | {"previous_close": series.lag("close_price")}
        )
        .withColumns(_price_change_columns(settings, series))
        .withColumns(gain_loss_averages)
        .withColumns(_signal_columns(settings))
        .drop("previous_close")
    )
    for indicator in custom:
        technical = _apply_custom_indicator(technical, indicator)
    return technical


def compute_indicators_between(
    raw_bars: DataFrame,
    start_date: date,
    end_date: date,
    settings: IndicatorSettings = DEFAULT_INDICATORS,
    tags: Sequence[str] = BAR_TAG_COLUMNS,
) -> DataFrame:
    """Compute indicators from raw bars for ``start_date`` through ``end_date``, inclusive.

    Values match a full run, but only the date range and its lookback bars are shuffled.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    in_range = F.col("trade_date") >= start_date
    valid_bars = raw_bars.filter(is_usable() & (F.col("trade_date") <= end_date))
    input_bars = with_lookback(
        valid_bars, valid_bars.filter(in_range), settings.lookback, start_date
    )
    return with_indicators(clean_bar_subset(input_bars, tags), settings).filter(
        in_range
    )


def unpivot_signals(technical: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the signal columns into ``signal_kind`` and ``signal_value`` rows."""
    signal_structs = (
        F.struct(F.lit(kind).alias("signal_kind"), F.col(kind).alias("signal_value"))
        for kind in signals.SIGNAL_COLUMNS
    )
    # Unlike ``unpivot``, ``inline`` keeps the input partitioning visible to the planner.
    return technical.select(*id_columns, F.inline(F.array(*signal_structs)))


def _price_change_columns(
    settings: IndicatorSettings, series: SeriesWindow
) -> dict[str, Column]:
    """Build the change, gain and loss columns from ``previous_close``, plus rolling volatility."""
    prev_close = F.col("previous_close")
    change = F.col("close_price") - prev_close
    volatility = F.stddev_samp("daily_return").over(
        series.last(settings.volatility_period)
    )
    return {
        "price_change_1d": change,
        "price_change_pct_1d": F.try_divide(change, prev_close),
        settings.volatility_column: volatility,
        "price_gain": signals.gain(change),
        "price_loss": signals.loss(change),
    }


def _signal_columns(settings: IndicatorSettings) -> dict[str, Column]:
    """Build the RSI and the three signal columns from the moving averages."""
    short_ma, mid_ma, long_ma = map(F.col, settings.average_columns)
    rsi = signals.relative_strength_index(
        F.col(settings.gain_column), F.col(settings.loss_column)
    )
    return {
        "rsi": rsi,
        "ma_signal": signals.moving_average_signal(F.col("close_price"), mid_ma),
        "rsi_signal": signals.rsi_zone(rsi, settings),
        "trend_signal": signals.trend_signal(short_ma, mid_ma, long_ma),
    }


def _apply_custom_indicator(
    technical: DataFrame, indicator: CustomIndicator
) -> DataFrame:
    """Apply a custom indicator, which may add columns but not drop or redefine any."""
    result = indicator(technical)
    new_columns = [name for name in result.columns if name not in technical.columns]
    try:
        return result.select(
            *(technical[name] for name in technical.columns), *new_columns
        )
    except AnalysisException as error:
        raise ValueError("a custom indicator may only add columns") from error
