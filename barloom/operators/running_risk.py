"""Running totals for the risk dataset, with idempotent, order-independent incremental updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.datasets import RISK
from barloom.functions.groupings import day_bitmask, day_bucket
from barloom.functions.measures import (
    annualized_return,
    annualized_volatility,
    sharpe_ratio,
)
from barloom.operators.risk import with_categories
from barloom.schemas import Schema
from barloom.settings import DEFAULT_RISK, RiskSettings

# One row per stock. ``seen`` is a bitmap of the dates already processed (about 500 bytes per
# decade), and ``squares`` is the sum of squared deviations of the returns from their mean.
RISK_TOTALS: Schema = dict.fromkeys(RISK.key, "string") | {
    "seen": "map<int, bigint>",
    "bars": "bigint",
    "volume": "double",
    "close_range": "array<double>",
    "latest": "struct<trade_date: date, close_price: double>",
    "returns": "bigint",
    "return_range": "array<double>",
    "mean": "double",
    "squares": "double",
}


def update_risk_totals(totals_df: DataFrame, bars: DataFrame) -> DataFrame:
    """Return updated totals for the stocks whose usable ``bars`` include an unprocessed date."""
    trade_date = F.col("trade_date")
    # Partial aggregation deduplicates before the shuffle, and date buckets spread out hot symbols.
    bucketed_df = bars.groupBy(*RISK.key, day_bucket(trade_date).alias("stretch")).agg(
        F.bit_or(day_bitmask(trade_date)).alias("days"),
        F.collect_set(
            F.struct(trade_date, "close_price", "volume", "daily_return")
        ).alias("arrived"),
    )
    bitmap_entry = F.when(F.col("stretch").isNotNull(), F.struct("stretch", "days"))
    old_totals = F.col("old")

    def is_new(bar: Column) -> Column:
        seen_mask = F.zeroifnull(old_totals.seen[day_bucket(bar.trade_date)])
        return seen_mask.bitwiseAND(day_bitmask(bar.trade_date)) == 0

    return (
        totals_df.select(*RISK.key, F.struct("*").alias("old"))
        .unionByName(bucketed_df, allowMissingColumns=True)
        .groupBy(*RISK.key)
        .agg(
            F.first(old_totals, ignorenulls=True).alias("old"),
            F.map_from_entries(F.collect_list(bitmap_entry)).alias("days"),
            F.flatten(F.collect_list("arrived")).alias("arrived"),
        )
        .withColumn("new", F.filter("arrived", is_new))
        .filter(F.size("new") > 0)
        .withColumn("moves", F.array_compact("new.daily_return"))
        .withColumn("returns", F.zeroifnull(old_totals.returns) + F.size("moves"))
        .withColumn("mean", _merged_mean())
        .withColumns(_merged_totals())
        .select(*RISK_TOTALS)
    )


def compute_risk_from_totals(
    totals_df: DataFrame, settings: RiskSettings = DEFAULT_RISK
) -> DataFrame:
    """Compute the risk dataset from the running totals."""
    mean = F.col("mean")
    sessions_per_year = settings.sessions_per_year
    min_close = F.col("close_range")[0]
    max_close = F.col("close_range")[1]
    has_variance = F.expr("double(return_range[1] > return_range[0])")
    stddev = (
        F.expr("if(returns > 1, sqrt(squares / (returns - 1)), null)") * has_variance
    )
    metrics_df = totals_df.select(
        *RISK.key,
        mean.alias("avg_daily_return"),
        stddev.alias("volatility"),
        min_close.alias("min_price_period"),
        max_close.alias("max_price_period"),
        (F.col("volume") / F.col("bars")).alias("avg_daily_volume"),
        F.col("latest.close_price").alias("current_price"),
        annualized_return(mean, sessions_per_year).alias("annualized_return"),
        annualized_volatility(stddev, sessions_per_year).alias("annualized_volatility"),
        sharpe_ratio(mean, stddev, sessions_per_year).alias("sharpe_ratio"),
        ((max_close - min_close) / min_close).alias("price_range_pct"),
    )
    return with_categories(metrics_df, settings)


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _merged_mean() -> Column:
    return F.try_divide(
        F.zeroifnull(F.expr("old.mean * old.returns")) + _array_sum("moves"), "returns"
    )


def _merged_totals() -> dict[str, Column]:
    old_totals, new_bars = F.col("old"), F.col("new")

    def extend_range(bounds: Column, values: Column) -> Column:
        return F.array(
            F.least(bounds[0], F.array_min(values)),
            F.greatest(bounds[1], F.array_max(values)),
        )

    new_sum_squares = _array_sum(
        F.transform("moves", lambda x: F.pow(x - F.col("mean"), 2))
    )
    recentered_sum_squares = old_totals.squares + old_totals.returns * F.pow(
        old_totals.mean - F.col("mean"), 2
    )
    return {
        "seen": F.map_zip_with(
            F.coalesce(old_totals.seen, "days"),
            "days",
            lambda _, old_mask, new_mask: F.zeroifnull(old_mask).bitwiseOR(
                F.zeroifnull(new_mask)
            ),
        ),
        "bars": F.zeroifnull(old_totals.bars) + F.size(new_bars),
        "volume": F.zeroifnull(old_totals.volume) + _array_sum(new_bars.volume),
        "close_range": extend_range(old_totals.close_range, new_bars.close_price),
        "latest": F.greatest(
            old_totals.latest,
            F.array_max(new_bars).dropFields("volume", "daily_return"),
        ),
        "return_range": extend_range(old_totals.return_range, F.col("moves")),
        "squares": F.zeroifnull(recentered_sum_squares) + new_sum_squares,
    }
