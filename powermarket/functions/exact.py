"""Decimal-exact sums, means and percentages using fast fixed-point arithmetic on doubles.

Prices and quantities are decimals stored as doubles. Summing them directly introduces floating-point
error that depends on row order and affects boundary cases: whether a mean of exactly 6.25 rounds up,
whether 0.1 + 0.2 - 0.3 is positive, or which of two equally priced hours ranks first.

To avoid this, values are first scaled to integer *ticks*. Integer-valued doubles sum exactly in any
order, and a single final division gives the double nearest to the true result. Equal results therefore
compare equal, and ``round``, which uses a double's decimal representation, rounds exact halves
away from zero.

This holds for up to six decimal places and totals up to a few hundred million. Beyond either limit, the
functions degrade to ordinary floating point, whereas a decimal type would truncate or overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, stddev_samp, try_divide, when

from powermarket.functions.columns import ColumnOrName, as_column

# Six decimal places, times 12 so that the mean of an hour's 2, 3 or 4 points is also an integer.
TICKS_PER_UNIT = 12_000_000.0

# Two decimal places, times 12: a coarser scale that leaves headroom for exact sums of squared prices.
COARSE_TICKS_PER_UNIT = 1_200.0

# The standard deviation of prices is accurate to more decimal places than this.
_STDDEV_GUARD_DECIMALS = 11


def ticks(value: ColumnOrName, ticks_per_unit: float = TICKS_PER_UNIT) -> Column:
    """Scale ``value`` to ticks, removing floating-point error when the exact decimal result is an integer."""
    value = as_column(value)
    scaled = value * ticks_per_unit
    rounded = rint(scaled)
    return when(rounded / ticks_per_unit == value, rounded).otherwise(scaled)


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the non-null values, or null if there are none."""
    return F.sum(ticks(value)) / TICKS_PER_UNIT


def mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the non-null values, or null if there are none."""
    return mean_of_ticks(F.sum(ticks(value)), F.count(value))


def mean_of_ticks(tick_sum: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean in original units from a sum in ticks, or null if ``count`` is zero."""
    return try_divide(as_column(tick_sum), as_column(count) * TICKS_PER_UNIT)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the decimal-exact difference ``left - right``."""
    return (ticks(left) - ticks(right)) / TICKS_PER_UNIT


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is not positive."""
    return when(as_column(denominator) > 0, ticks(numerator) * 100 / ticks(denominator))


def rounded_stddev(value: ColumnOrName, decimals: int) -> Column:
    """Aggregate function: return the rounded sample standard deviation, or null for fewer than two values.

    The square root is inexact, so floating-point error is rounded off first to let exact halves round up.
    """
    return F.round(F.round(stddev_samp(value), _STDDEV_GUARD_DECIMALS), decimals)
