"""Multi-precision arithmetic for exact comparison of sums of squares, which need twice Spark's decimal precision.

An amount in thousandths is split into three 11-digit limbs. Its square is then a polynomial in ``BASE`` with
five terms, each small enough to be summed over billions of rows and scaled without overflow.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, lit, pmod

BASE = 10**11

_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def to_abs_thousandths(amount: Column) -> Column:
    """Return the absolute amount in integer thousandths. Supports 28 integer digits and three decimal places."""
    return F.abs((amount.cast("decimal(31,3)") * 1000).cast("decimal(31,0)"))


def square_terms(number: Column) -> list[Column]:
    """Return the polynomial terms of a non-negative integer's square, lowest power first."""
    upper_limbs = _carry(number)
    low, middle, high = (
        limb.cast("decimal(11,0)")
        for limb in (number % BASE, upper_limbs % BASE, _carry(upper_limbs))
    )
    return [
        low * low,
        low * middle * 2,
        low * high * 2 + middle * middle,
        middle * high * 2,
        high * high,
    ]


def terms_greater_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return whether ``left >= right`` for two numbers represented as polynomial terms."""
    differences = array(
        [
            (lhs - rhs).cast(_WIDE_DECIMAL_TYPE)
            for lhs, rhs in zip(left, right, strict=True)
        ]
    )
    return (
        aggregate(
            differences,
            lit(0).cast(_WIDE_DECIMAL_TYPE),
            lambda carry, term: _carry(carry + term),
        )
        >= 0
    )


def terms_to_double(terms: Sequence[Column]) -> Column:
    """Evaluate the polynomial terms as a double."""
    return sum(
        term.cast("double") * float(BASE**power) for power, term in enumerate(terms)
    )


def nudge_down(value: Column) -> Column:
    """Decrease a positive double by a relative machine epsilon."""
    return value * (1 - 2.0**-52)


def _carry(number: Column) -> Column:
    return ((number - pmod(number, lit(BASE))) / BASE).cast(_WIDE_DECIMAL_TYPE)
