"""Forecast a stock's volatility over the next 20 sessions with a linear regression on log ratios.

The model predicts the log ratio of future to current volatility from the log ratios of shorter- and
longer-term estimates to current volatility. It is fitted in one pass over the data.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.measures import TOLERANCE
from barloom.functions.windows import SYMBOL_WINDOW
from barloom.models.forecasting import ForecastTask, clip_symmetric

_HORIZON = 20
_MAX_LOG_RATIO = 3.0


def _build_examples(technical: DataFrame) -> DataFrame:
    current = F.col("current_volatility")
    actual = F.col("actual_volatility")
    daily_return = F.col("daily_return")
    volatility = F.col("volatility_20d")
    features = {
        "last_week": F.sqrt(
            F.avg(daily_return * daily_return).over(SYMBOL_WINDOW.last(5))
        ),
        "month_before": SYMBOL_WINDOW.lag(volatility, _HORIZON),
        "whole_history": F.stddev_samp(daily_return).over(SYMBOL_WINDOW.so_far()),
        "session_range": F.avg(F.abs("price_range_pct")).over(SYMBOL_WINDOW.last(10)),
    }

    def log_ratio(other: Column) -> Column:
        return F.when(other > TOLERANCE, F.log(other / current))

    inputs = F.array(
        *(clip_symmetric(log_ratio(F.col(name)), _MAX_LOG_RATIO) for name in features)
    )
    return (
        technical.withColumns(
            features
            | {
                "current_volatility": volatility,
                "actual_volatility": SYMBOL_WINDOW.lead(volatility, _HORIZON),
                "known_on": SYMBOL_WINDOW.lead("trade_date", _HORIZON),
            }
        )
        .filter(current > TOLERANCE)
        .select(
            "symbol",
            "trade_date",
            current,
            actual,
            inputs.alias("inputs"),
            log_ratio(actual).alias("label"),
            "known_on",
        )
    )


def _volatility_forecast() -> Column:
    return F.col("current_volatility") * F.exp(
        clip_symmetric(F.col("prediction"), _MAX_LOG_RATIO)
    )


def _compute_metrics(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the mean squared log error of the model and of a no-change baseline."""

    def mean_squared_log_error(forecast_column: str) -> Column:
        return F.avg(F.log(F.col(forecast_column) / F.col("actual_volatility")) ** 2)

    errors = forecasts.agg(
        mean_squared_log_error("forecast_volatility").alias("model_error"),
        mean_squared_log_error("current_volatility").alias("no_change_error"),
    )
    return errors.first().asDict()


NEXT_MONTH_VOLATILITY = ForecastTask(
    name="forecast_volatility",
    examples=_build_examples,
    estimator=lambda: LinearRegression(solver="normal", regParam=0.001),
    load_model=LinearRegressionModel.load,
    forecast=_volatility_forecast,
    fallback=lambda: F.col("current_volatility"),
    quality=_compute_metrics,
)
