"""Date parsing, monthly periods and calendar attributes, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat_ws,
    lit,
    month,
    replace,
    substring,
    trim,
    trunc,
    weekofyear,
    when,
    year,
)

from forecourt.functions import ColumnOrName
from forecourt.functions.text import full_match

_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def parse_day(text: ColumnOrName) -> Column:
    """Strictly parse ``dd/MM/yyyy`` or ``yyyy-MM-dd``. Return null for other formats and invalid dates."""
    trimmed = trim(text)
    iso_text = concat_ws(
        "-",
        substring(trimmed, 7, 4),
        substring(trimmed, 4, 2),
        substring(trimmed, 1, 2),
    )
    return (
        when(full_match(trimmed, "[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN), iso_text)
        .when(full_match(trimmed, _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"), trimmed)
        .try_cast("date")
    )


def parse_month(text: ColumnOrName) -> Column:
    """Parse a ``yyyy/MM`` period as the first day of that month, or null if invalid."""
    trimmed = trim(text)
    return when(
        full_match(trimmed, _YEAR_PATTERN + "/[0-9]{2}"),
        replace(trimmed, lit("/"), lit("-")).try_cast("date"),
    )


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def half_year(date: ColumnOrName) -> Column:
    """Return 1 for January to June and 2 for July to December."""
    return ceil(month(date) / 6).cast("int")


def calendar_columns(date: ColumnOrName) -> dict[str, Column]:
    """Return calendar attributes keyed by column name. ``year`` is the calendar year, not the ISO week-based year."""
    return {
        "year": year(date),
        "month": month(date),
        "month_start": month_start(date),
        "week_start": week_start(date),
        "iso_week": weekofyear(date),
    }
