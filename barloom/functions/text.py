"""Strict parsing and formatting of a bar's numeric and date fields.

Spark's built-in casts are lenient: they accept ``2024-1-5``, ``NaN``, ``7d`` and padded values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 30


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``51200`` or ``-3.5`` as a double; return null otherwise."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date; return null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_decimal(number: Column) -> Column:
    """Format a double without scientific notation so that :func:`parse_decimal` can parse it."""
    text = number.cast("string")
    plain_text = F.call_function("format_number", number, F.lit(_PLAIN_DECIMAL_FORMAT))
    return F.when(text.contains("E"), plain_text).otherwise(text)
