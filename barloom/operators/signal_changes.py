"""Detect published signals that change after applying corrections or split adjustments.

Both views of a symbol's history are in the same partition, so comparing them requires no join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.signals import SIGNAL_COLUMNS
from barloom.functions.windows import SeriesWindow
from barloom.operators.cleaning import (
    clean_bars_for_symbols,
    clean_bar_subset,
    is_usable,
    filter_usable_bars,
)
from barloom.operators.indicators import with_indicators
from barloom.operators.revisions import newest_versions
from barloom.operators.splits import with_split_factor
from barloom.plans.joins import filter_by_keys
from barloom.plans.lineage import materialize_with_metrics
from barloom.plans.lookback import usual_start_of_batch, with_lookback
from barloom.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS, BAR_VERSION
from barloom.settings import DEFAULT_INDICATORS, IndicatorSettings

_PUBLISHED = "published"
_RESTATED = "restated"
_ADJUSTED = "adjusted"


def find_restated_signals(
    raw_df: DataFrame,
    updates_df: DataFrame,
    settings: IndicatorSettings = DEFAULT_INDICATORS,
) -> DataFrame:
    """Return the signals of loaded bars that the updates change, with old and new values.

    One correction affects the moving averages of subsequent bars, so it can restate many signals.
    A withdrawn bar has a null ``restated`` signal. Bars long before any update are not shuffled.
    """
    latest_updates_df, batch_metrics = materialize_with_metrics(
        newest_versions(
            updates_df.select(*BAR_KEY, *BAR_NUMERIC_COLUMNS, *BAR_VERSION)
        ),
        usual_start=usual_start_of_batch(),
    )
    usual_start = batch_metrics["usual_start"] or date.max
    lookback_df = with_lookback(
        raw_df.filter(is_usable()), latest_updates_df, settings.lookback, usual_start
    )
    loaded_df = clean_bar_subset(
        filter_by_keys(lookback_df, latest_updates_df.select("symbol").distinct()),
        tags=(),
    )

    version_window = SeriesWindow(keys=("symbol",), order=("trade_date", "update_id"))
    is_replaced = F.col("trade_date").eqNullSafe(version_window.lead("trade_date"))
    views = F.array(
        F.when(F.col("update_id").isNull(), _PUBLISHED),
        F.when(~F.col("is_replaced"), _RESTATED),
    )
    views_df = (
        loaded_df.unionByName(latest_updates_df, allowMissingColumns=True)
        .withColumn("is_replaced", is_replaced)
        .withColumn("view", F.explode(F.array_compact(views)))
    )
    return _diff_signals(filter_usable_bars(views_df), _RESTATED, settings)


def find_split_distorted_signals(
    raw_df: DataFrame,
    splits_df: DataFrame,
    settings: IndicatorSettings = DEFAULT_INDICATORS,
) -> DataFrame:
    """Return the signals caused only by a split, alongside their split-adjusted values.

    In unadjusted prices, a two-for-one split looks like a crash and distorts the moving averages
    for weeks.
    """
    bars = clean_bars_for_symbols(raw_df, splits_df, tags=())
    adjustment_factor = F.when(
        F.col("view") == _ADJUSTED, F.col("split_factor")
    ).otherwise(1.0)
    views_df = (
        with_split_factor(bars, splits_df)
        .withColumn("view", F.explode(F.lit([_PUBLISHED, _ADJUSTED])))
        .withColumn("close_price", F.col("close_price") / adjustment_factor)
    )
    return _diff_signals(views_df, _ADJUSTED, settings)


def _diff_signals(
    bars: DataFrame, other_view: str, settings: IndicatorSettings
) -> DataFrame:
    """Return a row per bar and signal kind where ``other_view`` differs from the published view."""

    def build_comparison(signal_kind: str) -> Column:
        view_signals = (
            F.max(F.when(F.col("view") == view, F.col(signal_kind))).alias(view)
            for view in (_PUBLISHED, other_view)
        )
        return F.struct(F.lit(signal_kind).alias("signal_kind"), *view_signals)

    view_window = SeriesWindow(keys=("symbol", "view"), order=("trade_date",))
    published = F.col(_PUBLISHED)
    return (
        with_indicators(bars, settings, series=view_window)
        .groupBy(*BAR_KEY)
        .agg(F.array(*map(build_comparison, SIGNAL_COLUMNS)).alias("comparisons"))
        .select(*BAR_KEY, F.inline("comparisons"))
        .filter(published.isNotNull() & ~published.eqNullSafe(F.col(other_view)))
    )
