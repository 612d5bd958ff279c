"""Forecasting, clustering and factor model queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.models import factors, segments, trend
from barloom.models.direction import NEXT_SESSION_DIRECTION
from barloom.models.forecasting import ForecastTask, fit_and_evaluate
from barloom.models.volatility import NEXT_MONTH_VOLATILITY
from barloom.queries.inputs import (
    read_adjusted,
    read_bars,
    read_return_vectors,
    read_technical,
)
from barloom.schemas import BAR_KEY
from barloom.storage import new_work_dir

HOLDOUT_START_DATE = date(2024, 1, 1)


def next_session_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for whether the next session closes above its open; score the holdout."""
    return _forecast_holdout(spark, data_dir, NEXT_SESSION_DIRECTION).selectExpr(
        *BAR_KEY, "known_on as next_date", "label = 1 as went_up", "prob_up"
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model for volatility over the next 20 sessions and score the holdout set."""
    return _forecast_holdout(spark, data_dir, NEXT_MONTH_VOLATILITY).select(
        *BAR_KEY, "current_volatility", "actual_volatility", "forecast_volatility"
    )


def price_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a constant growth rate to each split-adjusted price history and extrapolate it."""
    return trend.forecast_trend(read_adjusted(spark, data_dir))


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into five clusters by return, volatility and liquidity."""
    return segments.cluster_risk_profiles(read_bars(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loadings on the top three common factors of trailing-year returns."""
    return factors.compute_factor_loadings(read_return_vectors(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each date with its market regime: calm, trending or stressed."""
    return segments.detect_market_regimes(read_bars(spark, data_dir))


def _forecast_holdout(
    spark: SparkSession, data_dir: str, task: ForecastTask
) -> DataFrame:
    technical_df = read_technical(spark, data_dir)
    model_path = new_work_dir(spark, "model")
    return fit_and_evaluate(
        task, technical_df, HOLDOUT_START_DATE, model_path
    ).forecasts
