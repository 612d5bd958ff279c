"""Data quality reports: bars dropped by cleaning, anomalies that remain, and session gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.windows import SYMBOL_WINDOW, DATE_WINDOW
from barloom.operators.cleaning import deduplicate_bars, is_positive, is_usable
from barloom.schemas import BAR_KEY


def drop_reason() -> Column:
    """Return why cleaning drops a bar: ``bad_close``, else ``bad_volume``, or null if valid."""
    invalid_close = ~is_positive("close_price")
    invalid_volume = ~is_positive("volume")
    return F.when(invalid_close, "bad_close").when(invalid_volume, "bad_volume")


def get_dropped_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the distinct raw bars that cleaning drops, with a ``reason`` column."""
    return raw_bars.filter(~is_usable()).distinct().withColumn("reason", drop_reason())


def summarize_quality_by_symbol(raw_bars: DataFrame) -> DataFrame:
    """Count each symbol's duplicate, dropped and valid rows, and the anomalies in valid rows."""
    reason = F.col("reason")
    close = F.col("close_price")
    valid_row_no = F.col("kept_no")
    is_valid = reason.isNull()
    is_run_start = is_valid & ~close.eqNullSafe(F.col("previous_close"))
    run_length = (
        valid_row_no
        - F.max(F.when(is_run_start, valid_row_no)).over(SYMBOL_WINDOW.so_far())
        + 1
    )
    has_open = F.coalesce(F.col("open_price") != 0, F.lit(False))
    in_range = F.coalesce(
        close.between(F.col("low_price"), F.col("high_price")), F.lit(False)
    )
    quality_metrics = (
        deduplicate_bars(raw_bars, tags=())
        .withColumn("reason", drop_reason())
        .withColumns(
            {
                "kept_no": F.count_if(is_valid).over(SYMBOL_WINDOW.so_far()),
                "previous_close": SYMBOL_WINDOW.latest_before(F.when(is_valid, close)),
            }
        )
        .withColumn("run_length", run_length)
        .groupBy("symbol")
        .agg(
            F.count_if(reason == "bad_close").alias("bad_close"),
            F.count_if(reason == "bad_volume").alias("bad_volume"),
            F.count_if(is_valid).alias("kept_rows"),
            F.count_if(is_valid & ~has_open).alias("no_return"),
            F.count_if(is_valid & ~in_range).alias("range_faults"),
            F.coalesce(F.max("run_length"), F.lit(0)).alias("longest_flat_run"),
        )
    )
    raw_counts = raw_bars.groupBy("symbol").agg(F.count("*").alias("raw_rows"))
    duplicate_count = F.expr("raw_rows - bad_close - bad_volume - kept_rows").alias(
        "repeated_rows"
    )
    return quality_metrics.join(raw_counts, "symbol").select(
        *raw_counts.columns, duplicate_count, *quality_metrics.drop("symbol").columns
    )


def find_session_gaps(raw_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of sessions without a valid bar between each symbol's first and last valid bar.

    Gaps are derived from the session numbers of adjacent bars, so the missing sessions are never
    generated. A bar on a non-trading day is ignored unless it is its symbol's first or last.
    """
    trade_date = F.col("trade_date")
    is_valid = F.col("usable")
    is_session = F.col("is_session")
    valid_date = F.when(is_valid, trade_date)
    is_first_or_last = trade_date.isin(
        F.min(valid_date).over(SYMBOL_WINDOW.whole()),
        F.max(valid_date).over(SYMBOL_WINDOW.whole()),
    )
    boundary_bars = (
        deduplicate_bars(raw_bars, tags=())
        .select(*BAR_KEY, is_usable().alias("usable"))
        .join(F.broadcast(_build_session_index(raw_bars, calendar)), "trade_date")
        .withColumns(
            {
                "dropped_so_far": F.count_if(is_session & ~is_valid).over(
                    SYMBOL_WINDOW.so_far()
                ),
                "is_edge": is_valid & (is_session | is_first_or_last),
            }
        )
        .filter("is_edge")
    )
    sessions_before = F.col("sessions_so_far") - is_session.cast("int")
    return boundary_bars.select(
        "symbol",
        SYMBOL_WINDOW.lag("next_session").alias("gap_start"),
        F.col("previous_session").alias("gap_end"),
        (sessions_before - SYMBOL_WINDOW.lag("sessions_so_far")).alias(
            "missing_sessions"
        ),
        (F.col("dropped_so_far") - SYMBOL_WINDOW.lag("dropped_so_far")).alias(
            "dropped_sessions"
        ),
    ).filter(F.col("missing_sessions") > 0)


def _build_session_index(raw_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Map each session or traded date to its cumulative session count and adjacent sessions."""
    sessions = calendar.select(
        F.col("session_date").alias("trade_date"), "session_date"
    )
    later_dates_window = Window.orderBy(F.desc("trade_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sessions.unionByName(raw_bars.select("trade_date"), allowMissingColumns=True)
        .groupBy("trade_date")
        .agg(F.max("session_date").alias("session"))
        .select(
            "trade_date",
            F.col("session").isNotNull().alias("is_session"),
            F.count("session").over(DATE_WINDOW.so_far()).alias("sessions_so_far"),
            F.max("session").over(DATE_WINDOW.earlier()).alias("previous_session"),
            F.min("session").over(later_dates_window).alias("next_session"),
        )
    )
