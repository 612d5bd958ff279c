"""The relative strength index (RSI) and rules for deriving trading signals from indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.measures import exceeds
from barloom.settings import DEFAULT_INDICATORS, IndicatorSettings

# Labels for the three signal columns. The dashboards depend on these exact values.
BUY, SELL, HOLD = "BUY", "SELL", "HOLD"
OVERBOUGHT = "OVERBOUGHT"
OVERSOLD = "OVERSOLD"
NEUTRAL = "NEUTRAL"
UPTREND = "UPTREND"
DOWNTREND = "DOWNTREND"
SIDEWAYS = "SIDEWAYS"

SIGNAL_COLUMNS = ("ma_signal", "rsi_signal", "trend_signal")


def gain(change: Column) -> Column:
    """Return ``change`` if it is positive, or 0 if it is non-positive or null."""
    return F.greatest(change, F.lit(0.0))


def loss(change: Column) -> Column:
    """Return the magnitude of a negative ``change``, or 0 if it is non-negative or null."""
    return gain(0.0 - change)


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the RSI, from 0 to 100. A period with no losses yields 100, even if it is flat."""
    relative_strength = F.try_divide(avg_gain, avg_loss)
    return F.coalesce(100 - 100 / (1 + relative_strength), F.lit(100.0))


def threshold_signal(value: Column, threshold: Column) -> Column:
    """Return BUY above ``threshold``, SELL below it and null otherwise."""
    return F.when(exceeds(value, threshold), BUY).when(exceeds(threshold, value), SELL)


def moving_average_signal(price: Column, moving_avg: Column) -> Column:
    """Return BUY above the moving average, SELL below it and HOLD otherwise."""
    return F.coalesce(threshold_signal(price, moving_avg), F.lit(HOLD))


def rsi_zone(rsi: Column, settings: IndicatorSettings = DEFAULT_INDICATORS) -> Column:
    """Classify an RSI as OVERBOUGHT, OVERSOLD or NEUTRAL. Values at a threshold are NEUTRAL."""
    return (
        F.when(exceeds(rsi, settings.overbought_above), OVERBOUGHT)
        .when(exceeds(settings.oversold_below, rsi), OVERSOLD)
        .otherwise(NEUTRAL)
    )


def trend_signal(short_ma: Column, mid_ma: Column, long_ma: Column) -> Column:
    """Return UPTREND if short > mid > long, DOWNTREND if long > mid > short, else SIDEWAYS."""
    return (
        F.when(exceeds(short_ma, mid_ma) & exceeds(mid_ma, long_ma), UPTREND)
        .when(exceeds(long_ma, mid_ma) & exceeds(mid_ma, short_ma), DOWNTREND)
        .otherwise(SIDEWAYS)
    )
