"""Numeric helpers for missing values, truncation and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, log1p, nanvl, try_divide


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def fill_and_truncate(number: Column | str, fill_value: Column) -> Column:
    """Replace null or NaN with ``fill_value``, then truncate toward zero."""
    return coalesce(nan_to_null(number), fill_value).cast("bigint")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` unrounded, or null if ``denominator`` is 0."""
    return try_divide(numerator * 100.0, denominator)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers as decimals, rounding half away from zero; null on division by zero.

    Decimal division keeps rounding ties exact: as a double, 57 / 200 is slightly below 0.285.
    """
    ratio = try_divide(
        numerator.cast("decimal(19, 0)"), denominator.cast("decimal(19, 0)")
    )
    return F.round(ratio, digits)


def log_volume(volume: Column | str) -> Column:
    """Return ``ln(1 + volume)``, treating null or negative volumes (net reversals) as 0."""
    return log1p(greatest(volume, lit(0)))
