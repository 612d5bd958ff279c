"""Conversion between calendar dates and trading session indices."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.filters import constant_array


@dataclass(frozen=True)
class Sessions:
    """Zero-indexed session dates. At most one per day, so they can be inlined instead of joined."""

    # Days since the Unix epoch, in ascending order.
    days: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str = "trade_date") -> "Sessions":
        """Collect the distinct dates in ``column`` as sessions."""
        rows = df.select(F.unix_date(column)).distinct().collect()
        return cls(tuple(sorted(day for (day,) in rows)))

    def __len__(self) -> int:
        return len(self.days)

    def first_from(self, day: Column) -> Column:
        """Return the index of the first session on or after ``day``, or ``len(self)`` if none."""
        start, end = (self.days[0], self.days[-1] + 1) if self.days else (0, 0)
        indices = constant_array(
            bisect_left(self.days, epoch_day) for epoch_day in range(start, end + 1)
        )
        return indices[
            F.least(F.greatest(F.unix_date(day), F.lit(start)), F.lit(end)) - start
        ]

    def date_of(self, index: Column) -> Column:
        """Return the date of the session at ``index``."""
        return F.date_from_unix_date(
            F.get(constant_array(self.days), index.cast("int"))
        )
