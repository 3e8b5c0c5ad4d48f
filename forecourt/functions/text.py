"""Text normalization and matching keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_like,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

from forecourt.functions import ColumnOrName

# Publishers use these accented letters interchangeably with their ASCII equivalents in PLAIN_LETTERS.
ACCENTED_LETTERS = "ÁÀÃÂÄÉÈÊËÍÌÎÏÓÒÕÔÖÚÙÛÜÇÑ"
PLAIN_LETTERS = "AAAAAEEEEIIIIOOOOOUUUUCN"

# Values that mean true in manually maintained mapping files.
TRUE_VALUES = ("true", "1", "sim", "s")


def fold(text: ColumnOrName) -> Column:
    """Trim, strip accents and uppercase, keeping punctuation and inner spaces. Null becomes an empty string."""
    unaccented = translate(
        text, ACCENTED_LETTERS + ACCENTED_LETTERS.lower(), PLAIN_LETTERS * 2
    )
    # Skip translate for ASCII values, the common case, because it costs a map lookup per character.
    normalized = coalesce(
        when(octet_length(text) > length(text), unaccented), text, lit("")
    )
    return upper(trim(normalized))


def name_key(text: ColumnOrName) -> Column:
    """Normalize text to space-separated words of A-Z and 0-9, so that ``S.A.`` and ``S/A`` match."""
    return trim(regexp_replace(fold(text), "[^A-Z0-9]+", " "))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def min_non_empty(text: ColumnOrName) -> Column:
    """Aggregate to the minimum non-empty string, giving a representative value that is independent of row order."""
    return F.min(nullif(text, lit("")))


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean flag: true for any value in ``TRUE_VALUES``, null for null, otherwise false."""
    return lower(trim(text)).isin(*TRUE_VALUES)
