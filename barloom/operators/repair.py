"""Outlier detection and gap filling for price histories used in charts and research."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.measures import exceeds
from barloom.functions.sessions import Sessions
from barloom.functions.windows import SYMBOL_WINDOW
from barloom.schemas import BAR_KEY


def with_outlier_flag(
    adjusted_bars: DataFrame, half_window: int = 2, factor: float = 3.0
) -> DataFrame:
    """Add the centered rolling median ``median_close`` and the outlier flag ``is_stray``.

    The window covers a bar and ``half_window`` bars on each side. A close is an outlier if it is
    more than ``factor`` times above or below the median and the window has at least three closes.
    """
    centered_window = SYMBOL_WINDOW.ordered().rowsBetween(-half_window, half_window)
    median = F.expr(
        "(closes[int((size(closes) - 1) / 2)] + closes[int(size(closes) / 2)]) / 2"
    )
    ratio = F.col("adj_close") / F.col("median_close")
    is_outlier = exceeds(ratio, factor) | exceeds(1 / factor, ratio)
    return (
        adjusted_bars.withColumn(
            "closes", F.sort_array(F.collect_list("adj_close").over(centered_window))
        )
        .withColumn("median_close", median)
        .withColumn("is_stray", (F.size("closes") >= 3) & is_outlier)
        .drop("closes")
    )


def repair_price_history(
    flagged_bars: DataFrame, dropped_bars: DataFrame, sessions: Sessions
) -> DataFrame:
    """Forward-fill valid closes over every session from a symbol's first valid bar to its last.

    ``dropped_bars`` has the distinct symbols and dates that failed cleaning. Each stored date is
    exploded into the sessions up to the next one, which avoids joining the calendar to the symbols.
    """
    trade_date = F.col("trade_date")
    status = F.col("status")
    all_bars = flagged_bars.withColumn(
        "status", F.expr("if(is_stray, 'stray', 'observed')")
    ).unionByName(
        dropped_bars.select(*BAR_KEY, F.lit("dropped").alias("status")),
        allowMissingColumns=True,
    )
    is_valid = status == "observed"

    def forward_fill(name: str) -> Column:
        return F.last(F.when(is_valid, F.col(name)), ignorenulls=True).over(
            SYMBOL_WINDOW.so_far()
        )

    end_date_exclusive = (
        F.max(F.when(is_valid, trade_date)).over(SYMBOL_WINDOW.whole()) + 1
    )
    stale_sessions = F.col("session") + 1 - sessions.first_from(F.col("price_date") + 1)
    is_original_date = F.col("session_date") == trade_date
    return (
        all_bars.withColumns(
            {
                "price_date": forward_fill("trade_date"),
                "adj_close": forward_fill("adj_close"),
                "until": F.least(SYMBOL_WINDOW.lead(trade_date), end_date_exclusive),
            }
        )
        .withColumn("start", sessions.first_from(trade_date))
        .withColumn("end", sessions.first_from(F.col("until")))
        .filter("price_date is not null and start < end")
        .withColumn("session", F.explode(F.sequence("start", F.col("end") - 1)))
        .withColumn("session_date", sessions.date_of(F.col("session")))
        .select(
            "symbol",
            F.col("session_date").alias("trade_date"),
            F.when(is_original_date, status).otherwise("missing").alias("status"),
            "price_date",
            stale_sessions.alias("stale_sessions"),
            "adj_close",
            F.when(is_original_date & is_valid, F.col("adj_volume"))
            .otherwise(0.0)
            .alias("adj_volume"),
        )
    )
