"""Filter and deduplicate appended raw loads into one usable bar per symbol and session."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.filters import is_one_of
from barloom.functions.windows import SYMBOL_WINDOW, SeriesWindow
from barloom.plans.joins import filter_by_keys
from barloom.plans.sizing import estimate_window_task_count
from barloom.schemas import (
    BAR_KEY,
    BAR_NUMERIC_COLUMNS,
    BAR_TAG_COLUMNS,
    BAR_VERSION,
    require_columns,
)

# About a century of sessions. A symbol with more raw rows must have been loaded repeatedly.
HOT_SYMBOL_ROWS = 25_000
# Above this many hot symbols, treat all symbols as hot instead of listing them.
MAX_HOT_SYMBOLS = 1_000


def is_positive(column: str) -> Column:
    """Check that a column is non-null and greater than 0.

    NaN is excluded explicitly because Spark orders it above all numbers.
    """
    return F.expr(f"{column} is not null and {column} > 0 and not isnan({column})")


def is_usable() -> Column:
    """Check that a raw bar has a positive close and volume. Open, high and low are not checked."""
    return is_positive("close_price") & is_positive("volume")


def deduplicate_bars(
    raw: DataFrame,
    tags: Sequence[str] = BAR_TAG_COLUMNS,
    predicate: Column | None = None,
    partitions: int | None = None,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Filter by ``predicate`` and return one row per symbol and date.

    The output has the key and numeric columns plus the requested ``tags``. It is partitioned by
    symbol and sorted by date, so per-symbol windows and aggregations need no further shuffle. To
    avoid skew, a cheap count first finds the hot symbols, which have more rows than there can be
    trading dates. These are deduplicated up front, across all tasks. The same count determines the
    number of ``partitions`` unless it is given.

    Requesting fewer tags prunes those string columns from the scan and the shuffle. If a
    ``symbols`` table is given, only those symbols are kept; that join runs once, after the hot
    symbols are deduplicated.
    """
    bars = _repartition_for_windows(raw, tags, predicate, partitions, symbols)
    is_duplicate = F.col("trade_date").eqNullSafe(SYMBOL_WINDOW.lag("trade_date"))
    return (
        bars.withColumn("is_repeat", is_duplicate)
        .filter("not is_repeat")
        .drop("is_repeat")
    )


def get_latest_bar_versions(
    versioned_bars: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_bars`, keeping the latest version of each bar."""
    bars = _repartition_for_windows(versioned_bars, [*tags, *BAR_VERSION])
    version_window = SeriesWindow(keys=("symbol",), order=("trade_date", *BAR_VERSION))
    is_superseded = F.col("trade_date").eqNullSafe(version_window.lead("trade_date"))
    return (
        bars.withColumn("is_older", is_superseded)
        .filter("not is_older")
        .drop("is_older")
    )


def with_session_metrics(bars: DataFrame) -> DataFrame:
    """Cast volume to bigint and add the open-to-close return and the high-low range."""
    open_price = F.col("open_price")
    price_range = F.col("high_price") - F.col("low_price")
    return bars.withColumns(
        {
            "volume": F.col("volume").cast("bigint"),
            "daily_return": F.try_divide(F.col("close_price") - open_price, open_price),
            "price_range": price_range,
            "price_range_pct": F.try_divide(price_range, open_price),
        }
    )


def clean_bars(
    raw: DataFrame, tags: Sequence[str] = BAR_TAG_COLUMNS, partitions: int | None = None
) -> DataFrame:
    """Return deduplicated usable bars with session metrics, the input to nearly every analysis."""
    return with_session_metrics(deduplicate_bars(raw, tags, is_usable(), partitions))


def clean_bars_for_symbols(
    raw: DataFrame, symbols: DataFrame, tags: Sequence[str] = BAR_TAG_COLUMNS
) -> DataFrame:
    """Like :func:`clean_bars`, restricted to the ``symbols`` table, which may be of any size."""
    distinct_symbols = symbols.select("symbol").distinct()
    return with_session_metrics(
        deduplicate_bars(raw, tags, is_usable(), symbols=distinct_symbols)
    )


def clean_bar_subset(
    subset: DataFrame, tags: Sequence[str] = BAR_TAG_COLUMNS
) -> DataFrame:
    """Like :func:`clean_bars`, for a few dates or symbols selected from a large table.

    An extra shuffle of a small subset is cheaper than rescanning the table for hot symbols.
    """
    usable_bars = _select_bar_columns(subset, tags).filter(is_usable())
    return with_session_metrics(_merge_duplicates(usable_bars, tags))


def filter_usable_bars(raw: DataFrame) -> DataFrame:
    """Clean bars without deduplicating, which saves a shuffle where duplicates don't matter."""
    return with_session_metrics(raw.filter(is_usable()))


def filter_known_returns(bars: DataFrame) -> DataFrame:
    """Keep the clean bars with a non-null ``daily_return``, which requires a non-zero open."""
    return bars.filter(F.col("daily_return").isNotNull())


def _select_bar_columns(raw: DataFrame, tags: Sequence[str]) -> DataFrame:
    columns = ["trade_date", *BAR_NUMERIC_COLUMNS, "symbol", *tags]
    require_columns(raw, columns, "raw bars")
    return raw.select(*columns)


def _repartition_for_windows(
    raw: DataFrame,
    tags: Sequence[str],
    predicate: Column | None = None,
    partitions: int | None = None,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate hot symbols, then repartition by symbol into enough tasks for the data size."""
    bars = _select_bar_columns(raw, tags)
    if predicate is not None:
        bars = bars.filter(predicate)
    hot_symbols, estimated_rows = _detect_symbol_skew(raw, symbols)
    if len(hot_symbols) > MAX_HOT_SYMBOLS:
        bars = _merge_duplicates(bars, tags)
    elif hot_symbols:
        is_hot = is_one_of("symbol", hot_symbols)
        bars = bars.filter(~is_hot).union(_merge_duplicates(bars.filter(is_hot), tags))
    if symbols is not None:
        bars = filter_by_keys(bars, symbols, has_hot_keys=False)
    if num_partitions := partitions or estimate_window_task_count(
        raw.sparkSession, estimated_rows
    ):
        bars = bars.repartition(num_partitions, "symbol")
    return bars


def _merge_duplicates(bars: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Drop duplicate bars.

    Duplicates have identical tags, and including those in the key keeps the aggregation hash-based.
    """
    return bars.dropDuplicates([*BAR_KEY, *tags])


def _detect_symbol_skew(
    raw: DataFrame, symbols: DataFrame | None = None
) -> tuple[list[str], int]:
    """Return the hot symbols and the estimated total row count after deduplicating them."""
    counts = raw.groupBy("symbol").count()
    if symbols is not None:
        counts = counts.join(symbols, "symbol", "left_semi")
    row_count = F.col("count")
    # The null group totals all symbols and sorts first. Each hot symbol also gets its own group.
    group_keys = F.expr(
        f"if(count > {HOT_SYMBOL_ROWS}, array(null, symbol), array(null))"
    )
    groups = (
        counts.withColumn("hot", F.explode(group_keys))
        .groupBy("hot")
        .agg(F.sum(F.least(row_count, F.lit(HOT_SYMBOL_ROWS))).alias("left"))
        .orderBy("hot")
        .take(MAX_HOT_SYMBOLS + 2)
    )
    hot_symbols = [group.hot for group in groups if group.hot is not None]
    return hot_symbols, sum(group.left for group in groups if group.hot is None)
