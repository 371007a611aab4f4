"""Exact arithmetic for published metrics.

A sum of doubles depends on row order, so a mean that falls on a rounding boundary would be
non-deterministic. These expressions use scaled integers and round only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000


def to_millionths(measure: Column) -> Column:
    """Scale a measure to integer millionths; exact because measures have at most 15 digits.

    The result is a double, so sums are fast, and exact while they stay below 2^53. Use
    ``to_decimal_millionths`` for values that will be rounded.
    """
    return F.rint(measure * MILLION)


def to_decimal_millionths(measure: Column) -> Column:
    """Return ``to_millionths`` as a decimal, so that sums are exact at any size."""
    return to_millionths(measure).cast("bigint").cast("decimal(18,0)")


def rounded_quotient(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide two integers and round half up; return null unless the divisor is positive."""
    integral_type = "decimal(38,0)"
    dividend = dividend.cast(integral_type)
    divisor = divisor.cast(integral_type)
    magnitude = F.call_function(
        "div", F.abs(dividend) * (2 * 10**places) + divisor, divisor * 2
    )
    scaled_quotient = F.when(dividend < 0, -magnitude).otherwise(magnitude)
    return F.when(divisor > 0, scaled_quotient.cast("decimal(19,0)") / 10**places)


def rounded_mean(measure: Column, places: int) -> Column:
    """Aggregate a measure to its exact mean, rounded half up, as a double. Nulls are ignored."""
    total = F.sum(to_decimal_millionths(measure))
    scaled_count = F.count(measure).cast("decimal(19,0)") * MILLION
    return rounded_quotient(total, scaled_count, places).cast("double")


def high_precision_mean(measure: Column) -> Column:
    """Aggregate to a mean with 18 decimal places, so that groups with equal means tie exactly."""
    return F.avg(measure.cast("decimal(20,6)").cast("decimal(28,14)"))
