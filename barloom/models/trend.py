"""Log-linear trend fitted to each stock's full price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.measures import annualized_return
from barloom.functions.windows import SYMBOL_WINDOW


def forecast_trend(
    adjusted_bars: DataFrame, horizons: Sequence[int] = (1, 5, 20), min_bars: int = 50
) -> DataFrame:
    """Fit a linear trend to each symbol's log ``adj_close`` and extrapolate ``horizons`` bars."""
    first_close = F.first("adj_close").over(SYMBOL_WINDOW.whole())
    log_price = F.col("level")
    bar_no = F.col("bar_no")
    sessions = F.col("sessions")
    slope = F.regr_slope(log_price, bar_no)
    residual_sum_squares = F.greatest(
        F.regr_syy(log_price, bar_no) - slope * F.regr_sxy(log_price, bar_no),
        F.lit(0.0),
    )
    log_forecast = F.col("intercept") + F.col("slope") * (sessions + F.col("horizon"))
    return (
        adjusted_bars.withColumns(
            {
                "bar_no": SYMBOL_WINDOW.number(),
                "first_close": first_close,
                # Normalize by the first close so that a constant price series is exactly 0.
                "level": F.log(F.col("adj_close") / first_close),
            }
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("sessions"),
            F.max("trade_date").alias("last_date"),
            F.max("first_close").alias("first_close"),
            slope.alias("slope"),
            F.regr_intercept(log_price, bar_no).alias("intercept"),
            residual_sum_squares.alias("unexplained"),
        )
        .filter(sessions >= max(min_bars, 3))
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .select(
            "symbol",
            "horizon",
            sessions,
            "last_date",
            annualized_return(F.col("slope")).alias("annualized_trend"),
            (F.col("first_close") * F.exp(log_forecast)).alias("forecast_price"),
            F.sqrt(F.col("unexplained") / (sessions - 2)).alias("residual_deviation"),
        )
    )
