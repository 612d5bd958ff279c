"""Training and evaluation of one model for all symbols, using a time-based train/test split."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.plans.lineage import materialize_with_metrics

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastTask:
    """The features, label, estimator and evaluation metrics of a forecasting task.

    ``examples`` transforms technical indicator rows into rows with ``inputs`` (a feature array with
    no look-ahead), ``label`` and ``known_on``, the date the label became available. The last two
    are null until then. ``forecast`` extracts the prediction from the model's output, and
    ``fallback`` provides the default prediction when there is no model.
    """

    name: str
    examples: Callable[[DataFrame], DataFrame]
    estimator: Callable[[], Estimator]
    load_model: Callable[[str], Model]
    forecast: Callable[[], Column]
    fallback: Callable[[], Column]
    quality: Callable[[DataFrame], Mapping[str, float | None]]


@dataclass(frozen=True)
class Evaluation:
    """A fitted model with its forecasts and evaluation metrics on the holdout set."""

    model: Model | None
    forecasts: DataFrame
    quality: Mapping[str, float | None]


def fit_and_evaluate(
    task: ForecastTask, technical: DataFrame, cutoff: date, model_path: str
) -> Evaluation:
    """Fit on the labels known before ``cutoff``, save the model and forecast from ``cutoff`` on.

    Examples that straddle the cutoff are excluded from both sets to prevent data leakage.
    ``model_path`` must not exist yet: an existing model is never overwritten.
    """
    is_training = F.col("known_on") < cutoff
    is_held_out = F.col("trade_date") >= cutoff
    examples_df, counts = materialize_with_metrics(
        task.examples(technical).filter(F.col("label").isNotNull()),
        training=F.count_if(is_training),
        held_out=F.count_if(is_held_out),
    )
    model = None
    if counts["training"]:
        fitted_model = task.estimator().fit(
            _with_features(examples_df.filter(is_training))
        )
        fitted_model.write().save(model_path)
        # Unlike the fitted object, the reloaded model holds no session and can be sent to executors.
        model = task.load_model(model_path)
    forecasts_df = predict(task, model, examples_df.filter(is_held_out))
    metrics = task.quality(forecasts_df) if counts["held_out"] else {}
    _log.info(
        "%s: examples %s, quality on held-out dates %s", task.name, counts, metrics
    )
    return Evaluation(model, forecasts_df, metrics)


def predict(
    task: ForecastTask, model: Model | None, examples_df: DataFrame
) -> DataFrame:
    """Add the task's forecast to its examples, in a column named after the task."""
    if model is None:
        return examples_df.withColumn(task.name, task.fallback())
    scored_df = model.transform(_with_features(examples_df))
    return scored_df.select(*examples_df.columns, task.forecast().alias(task.name))


def clip_symmetric(value: Column, limit: float) -> Column:
    """Clip to ``[-limit, limit]`` so price outliers can't distort a fit. Nulls become 0."""
    return F.greatest(
        F.least(F.coalesce(value, F.lit(0.0)), F.lit(limit)), F.lit(-limit)
    )


def _with_features(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumn("features", array_to_vector("inputs"))
