"""Calendar and sector grouping keys for reports."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.filters import format_date_literals
from barloom.schemas import UNKNOWN


def trade_year() -> Column:
    """Return the calendar year of ``trade_date``."""
    return F.year("trade_date").alias("trade_year")


def month_start() -> Column:
    """Truncate ``trade_date`` to the first day of its month."""
    return F.trunc("trade_date", "month").alias("month_start")


def day_bucket(day: Column) -> Column:
    """Return the index of the 64-day bucket containing a date."""
    return F.shiftright(F.unix_date(day), 6)


def day_bitmask(day: Column) -> Column:
    """Return a single-bit mask for a date's position within its 64-day bucket."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.unix_date(day).bitwiseAND(63)
    )


def sector_or_unknown() -> Column:
    """Return ``sector`` with nulls replaced by ``UNKNOWN``."""
    return F.coalesce("sector", F.lit(UNKNOWN)).alias("sector")


def align_to_dates(
    dates: Iterable[date], points: Column, missing: float | None
) -> Column:
    """Convert ``points`` to a dense array with one value per date, filling gaps with ``missing``.

    ``points`` holds ``(trade_date, value)`` structs in any order, each on a distinct date in ``dates``.
    """
    all_dates = F.expr(f"cast(array({format_date_literals(dates)}) as array<date>)")
    fill_value = F.lit(missing).cast("double").alias("value")
    missing_points = F.transform(
        F.array_except(all_dates, points["trade_date"]),
        lambda day: F.struct(day.alias("trade_date"), fill_value),
    )
    return F.sort_array(F.concat(points, missing_points))["value"]
