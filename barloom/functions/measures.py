"""Return and volatility metrics, and floating-point comparison helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.settings import SESSIONS_PER_YEAR

# Averaging equal prices adds floating-point error, so values within this tolerance count as equal.
TOLERANCE = 1e-9
RANKING_DECIMALS = 9


def exceeds(value: Column | float, threshold: Column | float) -> Column:
    """Return whether ``value`` is greater than ``threshold`` by more than ``TOLERANCE``."""
    return value - threshold > TOLERANCE


def round_for_ranking(column: Column | str) -> Column:
    """Round off floating-point error so that rankings don't depend on summation order."""
    return F.round(column, RANKING_DECIMALS)


def pct_change(current: Column, previous: Column) -> Column:
    """Return the fractional change from ``previous`` to ``current``."""
    return F.try_divide(current, previous) - 1


def stable_stddev(column: Column | str) -> Column:
    """Aggregate to the sample standard deviation, returning exactly 0 if all values are equal.

    Merging partial aggregates leaves an error of about 1e-18 on a constant series, which would
    blow up any ratio that divides by it.
    """
    return F.stddev_samp(column) * (F.max(column) > F.min(column)).cast("double")


def annualized_return(
    mean: Column, sessions_per_year: int = SESSIONS_PER_YEAR
) -> Column:
    """Annualise a mean per-session return without compounding."""
    return mean * sessions_per_year


def annualized_volatility(
    stddev: Column, sessions_per_year: int = SESSIONS_PER_YEAR
) -> Column:
    """Annualise a per-session standard deviation."""
    return stddev * math.sqrt(sessions_per_year)


def sharpe_ratio(
    mean: Column, stddev: Column, sessions_per_year: int = SESSIONS_PER_YEAR
) -> Column:
    """Return the annualised Sharpe ratio with a zero risk-free rate, or 0 without volatility."""
    ratio = annualized_return(mean, sessions_per_year) / annualized_volatility(
        stddev, sessions_per_year
    )
    return F.when(stddev > 0, ratio).otherwise(0.0)


def rebase_to_100(cumulative_return: Column) -> Column:
    """Convert a cumulative return to an index with base 100."""
    return 100 * (1 + cumulative_return)
