"""Logistic regression for the probability that a stock's next session closes above its open."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.measures import pct_change
from barloom.functions.windows import SYMBOL_WINDOW, SeriesWindow
from barloom.models.forecasting import ForecastTask, clip_symmetric

_MAX_DEVIATIONS = 4.0
_MAX_RETURN = 0.1
_SCORE_DECIMALS = 4


def _build_examples(technical: DataFrame) -> DataFrame:
    """Build features and labels, scaling returns by volatility so one model fits all stocks."""
    daily_return = F.col("daily_return")
    close = F.col("close_price")
    price_changes = (
        daily_return,
        SYMBOL_WINDOW.lag(daily_return),
        F.col("price_change_pct_1d"),
        pct_change(close, F.col("ma_5")),
        pct_change(F.col("ma_5"), F.col("ma_20")),
    )
    features = F.array(
        clip_symmetric(daily_return, _MAX_RETURN),
        *(
            clip_symmetric(F.try_divide(change, "volatility_20d"), _MAX_DEVIATIONS)
            for change in price_changes
        ),
        F.col("rsi") / 100 - 0.5,
    )
    return technical.select(
        "symbol",
        "trade_date",
        features.alias("inputs"),
        (SYMBOL_WINDOW.lead(daily_return) > 0).cast("double").alias("label"),
        SYMBOL_WINDOW.lead("trade_date").alias("known_on"),
    )


def _compute_metrics(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and accuracy from label counts per rounded probability."""
    positives = F.col("ups")
    negatives = F.col("downs")
    score = F.col("score")
    score_window = SeriesWindow(keys=(), order=("score",))
    roc_auc = F.try_divide(
        F.sum(positives * F.col("downs_below")), F.sum(positives) * F.sum(negatives)
    )
    accuracy = F.sum(F.when(score > 0.5, positives).otherwise(negatives)) / F.sum(
        positives + negatives
    )
    return (
        forecasts.groupBy(F.round("prob_up", _SCORE_DECIMALS).alias("score"))
        .agg(F.sum("label").alias("ups"), F.sum(1 - F.col("label")).alias("downs"))
        .withColumn(
            "downs_below", F.sum(negatives).over(score_window.so_far()) - negatives / 2
        )
        .agg(roc_auc.alias("roc_area"), accuracy.alias("accuracy"))
        .first()
        .asDict()
    )


NEXT_SESSION_DIRECTION = ForecastTask(
    name="prob_up",
    examples=_build_examples,
    estimator=lambda: LogisticRegression(regParam=0.001, maxIter=25, tol=1e-5),
    load_model=LogisticRegressionModel.load,
    forecast=lambda: vector_to_array(F.col("probability"))[1],
    fallback=lambda: F.lit(0.5),
    quality=_compute_metrics,
)
