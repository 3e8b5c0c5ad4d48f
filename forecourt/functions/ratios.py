"""Ratios and rounding for published metrics. Operands are counts or amounts with up to three decimal places.

Spark rounds the quotient of high-precision decimals to six places, so rounding it again can be off by one in the
last digit, as can rounding a quotient of doubles. These functions round only once.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, try_divide, try_mod, when

from forecourt.functions import ColumnOrName
from forecourt.functions.squares import nudge_down


def _to_exact_decimal(value: ColumnOrName) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("decimal(31,3)")


def ratio(part: ColumnOrName, total: ColumnOrName, multiplier: int = 1) -> Column:
    """Return ``multiplier * part / total`` as a double, or null when ``total`` is 0.

    Both operands are scaled to integers first, so the division is the only inexact step.
    """
    return try_divide(
        (_to_exact_decimal(part) * (1000 * multiplier)).cast("double"),
        (_to_exact_decimal(total) * 1000).cast("double"),
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null when ``total`` is 0."""
    return ratio(part, total, 100)


def share_pct(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of a total that includes it, capped at 100 and exactly 100 when they are equal."""
    return when(col(part) == col(total), 100.0).otherwise(
        least(percent(part, total), lit(100.0))
    )


def roundable_share_pct(part: str, total: str) -> Column:
    """Return ``share_pct``, clamped so that floating-point error cannot cross a rounding boundary.

    Rounding the published double to at most four decimal places gives the same result as rounding the exact fraction.
    """
    lower_bound = _truncated_ratio(part, total, 5, 100)
    upper_bound = nudge_down((lower_bound + lit(Decimal("0.00001"))).cast("double"))
    return least(
        greatest(share_pct(part, total), lower_bound.cast("double")), upper_bound
    )


def _truncated_ratio(
    part: ColumnOrName, total: ColumnOrName, scale: int, multiplier: int
) -> Column:
    """Truncate the ratio to ``scale`` decimal places. ``scale`` must not exceed the six places that Spark keeps."""
    dividend = _to_exact_decimal(part) * (multiplier * 10**scale)
    divisor = _to_exact_decimal(total)
    return try_divide(dividend - try_mod(dividend, divisor), divisor * 10**scale)


def rounded_ratio(
    part: ColumnOrName,
    total: ColumnOrName,
    precision: int,
    scale: int,
    multiplier: int = 1,
) -> Column:
    """Return the exact ``multiplier * part / total``, rounded half away from zero to ``decimal(precision, scale)``."""
    return round_to_decimal(
        _truncated_ratio(part, total, scale + 1, multiplier), precision, scale
    )


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, precision: int, scale: int
) -> Column:
    """Return the exact percentage, rounded half away from zero to ``decimal(precision, scale)``."""
    return rounded_ratio(part, total, precision, scale, 100)


def round_to_decimal(value: ColumnOrName, precision: int, scale: int = 0) -> Column:
    """Round half away from zero to ``decimal(precision, scale)``."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def to_cubic_metres(litres: ColumnOrName) -> Column:
    """Convert litres to cubic metres without loss of precision."""
    return (_to_exact_decimal(litres) * lit(Decimal("0.001"))).cast("decimal(33,6)")


def to_million_litres(litres: ColumnOrName) -> Column:
    """Convert litres to millions of litres, rounded to three decimal places."""
    return round_to_decimal(_to_exact_decimal(litres) * lit(Decimal("0.000001")), 30, 3)
