"""Parse source strings into exact numeric types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, trim, when

from forecourt.functions import ColumnOrName
from forecourt.functions.text import full_match

AMOUNT_TYPE = "decimal(20,3)"

# The number formats in the feeds: "5,49" or "1.250.000,5"; "1250000.5"; "12E3".
DECIMAL_COMMA_PATTERN = r"-?(?:[0-9]++,[0-9]++|[0-9]{1,3}(?:\.[0-9]{3})++(?:,[0-9]++)?)"
DECIMAL_POINT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
SCIENTIFIC_PATTERN = DECIMAL_POINT_PATTERN + r"[eE][+-]?[0-9]++"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a price or volume, rounded to three decimal places. Return null on invalid input or overflow.

    An ambiguous dot is treated as a thousands separator: ``5.499`` is 5499, while ``5.49`` is 5.49.
    """
    trimmed = trim(text)
    dot = lit(".")
    # Casting 1E-999999999 to decimal would expand the exponent, so check the magnitude as a double first.
    is_negligible = F.abs(trimmed.try_cast("double")) < 1e-4
    return (
        when(
            full_match(trimmed, DECIMAL_COMMA_PATTERN),
            replace(replace(trimmed, dot), lit(","), dot),
        )
        .when(full_match(trimmed, DECIMAL_POINT_PATTERN), trimmed)
        .when(
            full_match(trimmed, SCIENTIFIC_PATTERN),
            when(is_negligible, "0").otherwise(trimmed),
        )
        .try_cast(AMOUNT_TYPE)
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, or null if invalid."""
    trimmed = trim(text)
    return when(full_match(trimmed, "[+-]?[0-9]+"), trimmed.try_cast("int"))
