"""Built-in custom indicators. Each adds columns to clean or technical bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.rolling import rolling_mean
from barloom.functions.windows import SYMBOL_WINDOW


def price_bands(bars: DataFrame, period: int = 20, width: float = 2.0) -> DataFrame:
    """Add Bollinger Bands as ``band_upper`` and ``band_lower``.

    The bands lie ``width`` standard deviations above and below the rolling mean close.
    """
    middle_band = rolling_mean("close_price", SYMBOL_WINDOW, period)
    band_offset = width * F.stddev_samp("close_price").over(SYMBOL_WINDOW.last(period))
    bands = {
        "band_upper": F.expr("_middle + _reach"),
        "band_lower": F.expr("_middle - _reach"),
    }
    return (
        bars.withColumns({"_middle": middle_band, "_reach": band_offset})
        .withColumns(bands)
        .drop("_middle", "_reach")
    )


def true_range(bars: DataFrame, period: int = 14) -> DataFrame:
    """Add the true range (high-low range extended to the previous close) and its moving average."""
    high = F.col("high_price")
    low = F.col("low_price")
    prev_close = SYMBOL_WINDOW.lag("close_price")
    max_range = F.greatest(
        high - low, F.abs(high - prev_close), F.abs(low - prev_close)
    )
    with_true_range = bars.withColumn(
        "true_range", F.when((high - low).isNotNull(), max_range)
    )
    avg_true_range = F.avg("true_range").over(SYMBOL_WINDOW.last(period))
    return with_true_range.withColumn(f"avg_true_range_{period}", avg_true_range)


def on_balance_volume(bars: DataFrame) -> DataFrame:
    """Add on-balance volume: the cumulative volume, signed by the direction of the price change."""
    direction = F.signum(F.col("close_price") - SYMBOL_WINDOW.lag("close_price")).cast(
        "bigint"
    )
    signed_volume = F.coalesce(direction, F.lit(0)) * F.col("volume")
    return bars.withColumn(
        "on_balance_volume", F.sum(signed_volume).over(SYMBOL_WINDOW.so_far())
    )
