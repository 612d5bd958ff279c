"""Adjust price histories for stock splits and identify the price jumps that splits explain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.measures import exceeds, pct_change
from barloom.functions.windows import SYMBOL_WINDOW

_PRICE_FIELDS = ("open", "high", "low", "close")


def with_split_factor(bars: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add ``split_factor``, the cumulative split ratio from each bar to the symbol's latest bar."""
    with_last_date_df = bars.withColumn(
        "last_date", F.max("trade_date").over(SYMBOL_WINDOW.whole())
    )
    cumulative_ratio = _cumulative_split_ratio(
        after=F.col("trade_date"), through=F.col("last_date")
    )
    split_factor = F.coalesce(cumulative_ratio, F.lit(1.0)).alias("split_factor")
    return _with_splits(with_last_date_df, splits_df).select(
        *bars.columns, split_factor
    )


def adjust_for_splits(bars: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Split-adjust prices and volumes as of each symbol's latest bar, ignoring later splits."""
    split_factor = F.col("split_factor")
    adj_prices = (
        (F.col(f"{field}_price") / split_factor).alias(f"adj_{field}")
        for field in _PRICE_FIELDS
    )
    adj_volume = (F.col("volume") * split_factor).alias("adj_volume")
    return (
        with_split_factor(bars, splits_df)
        .select("symbol", "trade_date", split_factor, *adj_prices, adj_volume)
        .withColumn(
            "adj_change_pct",
            pct_change(F.col("adj_close"), SYMBOL_WINDOW.lag("adj_close")),
        )
    )


def find_price_jumps(
    bars: DataFrame,
    splits_df: DataFrame,
    min_ratio: float = 0.7,
    max_ratio: float = 1.4,
) -> DataFrame:
    """Find close-to-close price ratios outside the given bounds and flag those due to splits."""

    def is_jump(ratio: Column) -> Column:
        return exceeds(ratio, max_ratio) | exceeds(min_ratio, ratio)

    price_ratio = F.col("price_ratio")
    jumps_df = bars.select(
        "symbol",
        "trade_date",
        SYMBOL_WINDOW.lag("trade_date").alias("previous_date"),
        (F.col("close_price") / SYMBOL_WINDOW.lag("close_price")).alias("price_ratio"),
    ).filter(is_jump(price_ratio))
    is_explained_by_split = ~is_jump(price_ratio * F.col("split_ratio"))
    return (
        _with_splits(jumps_df, splits_df)
        .withColumn(
            "split_ratio",
            _cumulative_split_ratio(F.col("previous_date"), F.col("trade_date")),
        )
        .withColumn(
            "verdict", F.when(is_explained_by_split, "split").otherwise("unexplained")
        )
        .drop("splits")
    )


def _with_splits(df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add a ``splits`` array of the symbol's valid splits, deduplicated by ex-date."""
    splits_by_symbol_df = (
        splits_df.filter(F.col("split_ratio") > 0)
        .dropDuplicates(["symbol", "ex_date"])
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("ex_date", "split_ratio"))).alias(
                "splits"
            )
        )
    )
    return df.join(splits_by_symbol_df, "symbol", "left")


def _cumulative_split_ratio(after: Column, through: Column) -> Column:
    """Return the product of the row's split ratios in ``(after, through]``, or null if none."""
    splits_in_range = F.filter(
        "splits", lambda split: (split.ex_date > after) & (split.ex_date <= through)
    )
    return F.aggregate(
        splits_in_range,
        F.lit(None).cast("double"),
        lambda acc, split: F.coalesce(acc, F.lit(1.0)) * split.split_ratio,
    )
