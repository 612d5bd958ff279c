"""Per-symbol vectors of recent returns, used as input to the covariance-based analyses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.filters import traded_on
from barloom.functions.groupings import align_to_dates
from barloom.operators.cleaning import clean_bars, is_usable
from barloom.plans.lookback import latest_dates
from barloom.settings import SESSIONS_PER_YEAR


@dataclass(frozen=True)
class ReturnVectors:
    """``rows`` holds one ``returns`` array per ``symbol``, aligned to ``sessions`` shared dates."""

    rows: DataFrame
    sessions: int

    def varying(self) -> DataFrame:
        """Return the rows with non-constant returns, for which correlation is defined."""
        return self.rows.filter(F.array_max("returns") > F.array_min("returns"))


def build_recent_return_vectors(
    raw_df: DataFrame, sessions: int = SESSIONS_PER_YEAR, min_moves: int = 50
) -> ReturnVectors:
    """Build return vectors over the market's latest trade dates, filling missing returns with 0.

    Symbols with fewer than ``min_moves`` non-zero returns in that period are excluded.
    """
    dates = latest_dates(raw_df.filter(is_usable()), sessions)
    dated_returns = F.collect_list(
        F.struct("trade_date", F.col("daily_return").alias("value"))
    )
    vectors_df = (
        clean_bars(raw_df.filter(traded_on(dates)), tags=())
        .filter(F.col("daily_return") != 0)
        .groupBy("symbol")
        .agg(dated_returns.alias("moves"))
        .filter(F.size("moves") >= min_moves)
        .select(
            "symbol",
            align_to_dates(dates, F.col("moves"), missing=0.0).alias("returns"),
        )
    )
    return ReturnVectors(vectors_df, len(dates))
