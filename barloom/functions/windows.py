"""Window frames over ordered series.

A window puts a whole series into one task. That is safe for ``HISTORY`` and ``TIMELINE`` because,
once repeated rows are gone, both hold at most one row per calendar day however large the market is.
Series without such a bound go through :mod:`barloom.plans.ordering` instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeriesWindow:
    """The rows that share ``keys``, in the order of the ``order`` columns."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def ordered(self) -> WindowSpec:
        """The series without a frame, for ranking and offset functions."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def sql(self) -> str:
        """The series as the text of a SQL window."""
        partition = f"partition by {', '.join(self.keys)} " if self.keys else ""
        return f"{partition}order by {', '.join(self.order)}"

    def last(self, rows: int) -> WindowSpec:
        """The latest ``rows`` rows including the current one; fewer at the start."""
        return self.ordered().rowsBetween(1 - rows, Window.currentRow)

    def so_far(self) -> WindowSpec:
        """All rows up to and including the current one."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def earlier(self) -> WindowSpec:
        """All rows before the current one."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, -1)

    def whole(self) -> WindowSpec:
        """Every row of the series. It shares its sort with the other frames."""
        return self.ordered().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def lag(self, column: Column | str, rows: int = 1) -> Column:
        """The value ``rows`` rows earlier, or null."""
        return F.lag(column, rows).over(self.ordered())

    def lead(self, column: Column | str, rows: int = 1) -> Column:
        """The value ``rows`` rows later, or null."""
        return F.lead(column, rows).over(self.ordered())

    def number(self) -> Column:
        """The row's position, counted from 1."""
        return F.row_number().over(self.ordered())

    def latest_before(self, column: Column | str) -> Column:
        """The most recent non-null value on an earlier row."""
        return F.last(column, ignorenulls=True).over(self.earlier())

    def run_number(self, column: str) -> Column:
        """A number shared by consecutive rows with the same value in ``column``."""
        return F.count_if(~F.col(column).eqNullSafe(self.lag(column))).over(
            self.so_far()
        )


SYMBOL_WINDOW = SeriesWindow(keys=("symbol",), order=("trade_date",))
DATE_WINDOW = SeriesWindow(keys=(), order=("trade_date",))
