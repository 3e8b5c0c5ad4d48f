"""Tax ids, municipality codes, states and surrogate keys. Identifiers remain strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, regexp_replace, sha2

from forecourt.functions import ColumnOrName
from forecourt.functions.text import full_match


def clean_tax_id(text: ColumnOrName) -> Column:
    """Strip non-digits from a tax id without padding it. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), "[^0-9]+", "")


def clean_code(text: ColumnOrName) -> Column:
    """Strip the trailing ``.0`` that spreadsheet exports append to a municipality code."""
    return regexp_replace(text, r"\.0\z", "")


def is_tax_id(text: ColumnOrName) -> Column:
    """Return whether the value is exactly 14 digits. Check digits are not validated."""
    return full_match(text, "[0-9]{14}")


def is_municipality_code(text: ColumnOrName) -> Column:
    """Return whether the value is exactly seven digits."""
    return full_match(text, "[0-9]{7}")


def is_state(text: ColumnOrName) -> Column:
    """Return whether the value is any two uppercase letters."""
    return full_match(text, "[A-Z]{2}")


def concat_key(*cols: ColumnOrName) -> Column:
    """Build the string that ``surrogate_key`` hashes. It is as unique as the hash but compresses well."""
    return concat_ws("||", *cols)


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the hex SHA-256 of the natural key columns joined with ``||``. Null values are skipped."""
    return sha2(concat_key(*cols), 256)
