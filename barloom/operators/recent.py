"""Compact market views: each symbol's most recent sessions in long, wide or array format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.filters import traded_on
from barloom.functions.groupings import align_to_dates
from barloom.operators.cleaning import deduplicate_bars
from barloom.plans.lookback import latest_dates
from barloom.schemas import BAR_KEY
from barloom.settings import COMPACT_SESSIONS


def get_recent_sessions(
    raw_bars: DataFrame, num_sessions: int = COMPACT_SESSIONS
) -> DataFrame:
    """Return each symbol's latest deduplicated, uncleaned bars; ``recency`` is 1 for the newest."""
    recency = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    )
    return (
        deduplicate_bars(raw_bars)
        .withColumn("recency", recency)
        .filter(F.col("recency") <= num_sessions)
    )


def build_close_matrix(bars: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot close prices to one row per date and one column per ticker, named in lower case.

    A ticker without bars still gets its column, so the schema depends only on ``tickers``.
    """
    tickers = list(dict.fromkeys(tickers))
    column_names = [ticker.lower() for ticker in tickers]
    if not column_names or len(set(column_names)) < len(column_names):
        raise ValueError("the matrix needs tickers that differ by more than case")
    matrix = bars.groupBy("trade_date").pivot("symbol", tickers).max("close_price")
    return matrix.toDF("trade_date", *column_names)


def build_close_vectors(
    raw_bars: DataFrame, num_sessions: int = COMPACT_SESSIONS
) -> DataFrame:
    """Build one array of close prices per symbol, aligned to the market's latest dates."""
    dates = latest_dates(raw_bars, num_sessions)
    points = F.collect_list(F.struct("trade_date", F.col("close_price").alias("value")))
    return (
        raw_bars.filter(traded_on(dates))
        .select(*BAR_KEY, "close_price")
        .dropDuplicates(list(BAR_KEY))
        .groupBy("symbol")
        .agg(points.alias("points"), F.count("close_price").cast("int").alias("filled"))
        .select(
            "symbol",
            F.lit(min(dates, default=None)).cast("date").alias("axis_start"),
            F.lit(max(dates, default=None)).cast("date").alias("axis_end"),
            align_to_dates(dates, F.col("points"), missing=None).alias("closes"),
            "filled",
        )
    )
