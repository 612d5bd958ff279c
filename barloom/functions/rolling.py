"""Rolling sum, mean, min and max with a per-row cost that is sublinear in the period.

Spark recomputes a sliding window frame for every row, so a period of 252 costs 252 steps per row.
These functions aggregate a short sliding block and combine its lagged values to cover the period,
which takes about ``2 * sqrt(period)`` steps. Unlike a difference of cumulative sums, the result
depends only on values inside the period, so it is bit-for-bit identical whether it is computed
over the full history or only the most recent rows.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.windows import SeriesWindow

_SHORTEST_SPLIT_PERIOD = 20
# Common periods are multiples of five, so rounding the block size lets them share block aggregates.
_BLOCK_STEP = 5


def rolling_sum(value: str, series: SeriesWindow, period: int) -> Column:
    """Sum the SQL expression ``value`` over the last ``period`` rows, treating null as 0."""
    return F.expr(_rolling_sum_sql(value, series, period))


def rolling_mean(value: str, series: SeriesWindow, period: int) -> Column:
    """Average a non-nullable ``value`` over the last ``period`` rows, or fewer at the start."""
    row_count_sql = f"least(row_number() over ({series.sql()}), {period})"
    return F.expr(f"({_rolling_sum_sql(value, series, period)}) / {row_count_sql}")


def rolling_max(value: str, series: SeriesWindow, period: int) -> Column:
    """Return the maximum of ``value`` over the last ``period`` rows."""
    return F.expr(
        f"greatest(null, {', '.join(_partial_aggregates_sql('max', value, series, period))})"
    )


def rolling_min(value: str, series: SeriesWindow, period: int) -> Column:
    """Return the minimum of ``value`` over the last ``period`` rows."""
    return F.expr(
        f"least(null, {', '.join(_partial_aggregates_sql('min', value, series, period))})"
    )


def _rolling_sum_sql(value: str, series: SeriesWindow, period: int) -> str:
    return " + ".join(
        f"coalesce({part}, 0)"
        for part in _partial_aggregates_sql("sum", value, series, period)
    )


def _partial_aggregates_sql(
    agg_func: str, value: str, series: SeriesWindow, period: int
) -> list[str]:
    """Build SQL for partial aggregates over adjacent blocks that together cover the period."""

    def build_aggregate(start_offset: int, end_offset: int) -> str:
        frame = f"rows between {start_offset} preceding and {end_offset} preceding"
        return f"{agg_func}({value}) over ({series.sql()} {frame})"

    if period < _SHORTEST_SPLIT_PERIOD:
        return [build_aggregate(period - 1, 0)]
    block_size = _BLOCK_STEP * round(math.sqrt(period) / _BLOCK_STEP)
    covered_rows = period - period % block_size
    parts = [
        f"lag({build_aggregate(block_size - 1, 0)}, {offset}) over ({series.sql()})"
        for offset in range(0, covered_rows, block_size)
    ]
    return (
        parts
        if covered_rows == period
        else [*parts, build_aggregate(period - 1, covered_rows)]
    )
