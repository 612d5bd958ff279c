"""Clustering of stocks by risk profile and of trading days by market regime."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.measures import annualized_return, annualized_volatility
from barloom.functions.windows import DATE_WINDOW
from barloom.models.kmeans import fit_kmeans, with_standardized_point
from barloom.operators.cleaning import filter_known_returns
from barloom.operators.risk import annualized_aggregates
from barloom.plans.lineage import materialize, materialize_with_metrics
from barloom.plans.ordering import with_group_row_number
from barloom.plans.overlap import run_concurrently
from barloom.settings import SESSIONS_PER_YEAR

CALM = "calm"
TRENDING = "trending"
STRESSED = "stressed"

_RISK_FEATURES = ("annualized_return", "annualized_volatility", "log_volume")
_REGIME_FEATURES = ("market_volatility", "trend_strength", "breadth_tilt")


def cluster_risk_profiles(
    bars: DataFrame, clusters: int = 5, min_returns: int = 50
) -> DataFrame:
    """Cluster stocks by return, volatility and liquidity, numbering clusters by rising volatility.

    K-means is initialized from equal-sized volatility buckets, the kind of fixed segmentation that
    it replaces.
    """
    profiles = (
        bars.groupBy("symbol")
        .agg(
            F.count("daily_return").alias("returns"),
            F.log(F.avg("volume")).alias("log_volume"),
            *annualized_aggregates(),
        )
        .filter(F.col("returns") >= max(min_returns, 2))
        .select("symbol", *_RISK_FEATURES)
    )
    points = with_standardized_point(profiles, _RISK_FEATURES)
    ranked = with_group_row_number(points, [], ["annualized_volatility", "symbol"])
    bucketed = materialize(
        ranked.select("point", _quantile_bucket(clusters).alias("band"))
    )
    assignment, means = fit_kmeans(
        bucketed, F.col("band"), clusters, len(_RISK_FEATURES)
    )
    volatility_index = _RISK_FEATURES.index("annualized_volatility")
    by_volatility = sorted(means, key=lambda cluster: means[cluster][volatility_index])
    cluster_id = F.array_position(
        F.lit(by_volatility).cast("array<int>"), assignment
    ).cast("int")
    return points.select("symbol", *_RISK_FEATURES, cluster_id.alias("cluster"))


def detect_market_regimes(
    bars: DataFrame, period: int = 20, refit_dates: int = 2 * SESSIONS_PER_YEAR
) -> DataFrame:
    """Label each date calm, trending or stressed by clustering rolling market features.

    The features are the equal-weight market's volatility, absolute trend strength and breadth
    imbalance over the last ``period`` dates. The most volatile cluster is ``stressed``; of the
    others, the one with the stronger trend is ``trending``.

    Scaling and clusters are refitted every ``refit_dates`` dates on all earlier dates
    (walk-forward) to avoid look-ahead bias. Only the first interval is labelled by clusters fitted
    on its own data, and it is flagged ``in_sample``.
    """
    window = DATE_WINDOW.last(period)
    market = F.col("market_return")
    stddev = F.coalesce(F.stddev_samp(market).over(window), F.lit(0.0))
    # Efficiency ratio (net move over total absolute move), scaled down until the window is full.
    efficiency = F.try_divide(
        F.abs(F.sum(market).over(window)), F.sum(F.abs(market)).over(window)
    )
    coverage = F.count("*").over(window) / period
    days = (
        filter_known_returns(bars)
        .groupBy("trade_date")
        .agg(
            F.avg("daily_return").alias("market_return"),
            F.avg(F.signum("daily_return")).alias("net_advancing"),
        )
        .select(
            "trade_date",
            market,
            annualized_return(F.avg(market).over(window)).alias("market_trend"),
            annualized_volatility(stddev).alias("market_volatility"),
            F.avg("net_advancing").over(window).alias("breadth"),
            (F.coalesce(efficiency, F.lit(0.0)) * coverage).alias("trend_strength"),
            (F.abs(F.avg("net_advancing").over(window)) * coverage).alias(
                "breadth_tilt"
            ),
            F.floor((DATE_WINDOW.number() - 1) / refit_dates).alias("stretch"),
        )
    )
    days, stats = materialize_with_metrics(days, last=F.max("stretch"))
    fits = (
        partial(_with_regime, days, stretch)
        for stretch in range(1, (stats["last"] or 1) + 1)
    )
    labelled = run_concurrently(bars.sparkSession, *fits)
    start_date = F.when(
        ~F.col("regime").eqNullSafe(DATE_WINDOW.lag("regime")), F.col("trade_date")
    )
    return (
        reduce(DataFrame.union, labelled)
        .withColumn("regime_start", F.max(start_date).over(DATE_WINDOW.so_far()))
        .withColumn("in_sample", F.col("stretch") == 0)
        .drop("point", "breadth_tilt", "stretch")
    )


def _with_regime(days: DataFrame, stretch: int) -> DataFrame:
    """Label the refit interval ``stretch`` using clusters fitted on all earlier intervals.

    Interval 0 is labelled together with interval 1.
    """
    is_train = F.col("stretch") < stretch
    points = with_standardized_point(days, _REGIME_FEATURES, fitted_on=is_train)
    initial = F.expr(
        "case when point[0] > 1 then 2 when point[1] > 0.5 then 1 else 0 end"
    )
    assignment, means = fit_kmeans(
        points.filter(is_train), initial, 3, len(_REGIME_FEATURES)
    )
    regime = F.lit(_regime_names(means)).cast("array<string>")[assignment]
    return points.filter(F.greatest("stretch", F.lit(1)) == stretch).withColumn(
        "regime", regime
    )


def _quantile_bucket(num_buckets: int) -> Column:
    """Split row numbers into near-equal buckets, larger ones first, like a zero-based ``ntile``."""
    size = f"(group_size div {num_buckets})"
    remainder = f"(group_size % {num_buckets})"
    return F.expr(
        f"greatest((place - 1) div ({size} + 1), (place - 1 - {remainder}) div greatest({size}, 1))"
    )


def _regime_names(means: dict[int, list[float]]) -> list[str]:
    """Return the regime name for each cluster index. A single cluster is labelled calm."""
    names = [CALM] * (max(means, default=0) + 1)
    unlabelled = set(means)
    for name, feature in (
        (STRESSED, "market_volatility"),
        (TRENDING, "trend_strength"),
    ):
        if len(unlabelled) > 1:
            _, cluster = max(
                (means[c][_REGIME_FEATURES.index(feature)], c) for c in unlabelled
            )
            names[cluster] = name
            unlabelled.remove(cluster)
    return names
