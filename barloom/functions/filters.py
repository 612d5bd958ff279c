"""IN-list predicates on short literal lists. Unlike a join, they allow row group pruning."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def traded_on(dates: Iterable[date]) -> Column:
    """Return whether ``trade_date`` is in ``dates``."""
    return _is_in_literals("trade_date", format_date_literals(dates))


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Return whether a string column's value is in ``values``."""
    # Hex encoding makes any string a safe literal, regardless of the session's escaping rules.
    return _is_in_literals(
        column, ", ".join(f"string(x'{value.encode().hex()}')" for value in values)
    )


def format_date_literals(dates: Iterable[date]) -> str:
    """Format ``dates`` as comma-separated SQL date literals."""
    return ", ".join(f"date'{day.isoformat()}'" for day in dates)


def constant_array(values: Iterable[int]) -> Column:
    """Build a constant integer lookup array. ``lit`` would make several JVM calls per element."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def _is_in_literals(column: str, literals: str) -> Column:
    """Build an IN predicate, avoiding the several JVM calls per value of ``Column.isin``."""
    return F.expr(f"`{column}` in ({literals})") if literals else F.lit(False)
