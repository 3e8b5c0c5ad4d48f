"""Crosswalks from each distinct raw value to its cleaned value, for auditing how a feed is cleaned.

Values are counted before they are cleaned, so each distinct value is parsed only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from forecourt.functions.dates import calendar_columns, parse_day, parse_month
from forecourt.functions.identifiers import (
    clean_code,
    clean_tax_id,
    is_municipality_code,
    is_tax_id,
)
from forecourt.functions.numbers import parse_amount, parse_integer
from forecourt.functions.text import fold, name_key
from forecourt.model.settings import ModelSettings
from forecourt.operators.joins import union_by_name

RawColumns = Sequence[tuple[DataFrame, str]]


def _select_raw_values(df: DataFrame, column: str, label: str) -> DataFrame:
    return df.filter(isnotnull(column)).select(
        lit(label).alias("source_column"), col(column).alias("raw_value")
    )


def _count_values(values: DataFrame) -> DataFrame:
    return values.groupBy("source_column", "raw_value").agg(
        count("*").alias("row_count")
    )


def _count_raw_values_by_column(columns: RawColumns) -> DataFrame:
    return _count_values(
        union_by_name(_select_raw_values(df, column, column) for df, column in columns)
    )


def names(columns: RawColumns) -> DataFrame:
    """Map each raw name to its normalized form and matching key."""
    cleaned_columns = fold("raw_value").alias("folded"), name_key("raw_value").alias(
        "name_key"
    )
    return _count_raw_values_by_column(columns).select(
        "source_column", "raw_value", *cleaned_columns, "row_count"
    )


def build_amount_crosswalk(columns: RawColumns) -> DataFrame:
    """Map each raw price or volume to its parsed numeric value."""
    return _count_raw_values_by_column(columns).select(
        "source_column",
        "raw_value",
        parse_amount("raw_value").alias("amount"),
        "row_count",
    )


def build_date_crosswalk(
    day_columns: RawColumns, month_columns: RawColumns
) -> DataFrame:
    """Map each raw day or month value to its parsed date and calendar attributes."""
    is_month = col("source_column").isin(*(column for _, column in month_columns))
    parsed_df = _count_raw_values_by_column([*day_columns, *month_columns]).withColumn(
        "parsed_date",
        when(is_month, parse_month("raw_value")).otherwise(parse_day("raw_value")),
    )
    date_parts = (
        part.alias(name) for name, part in calendar_columns("parsed_date").items()
    )
    return parsed_df.select(
        "source_column", "raw_value", "parsed_date", *date_parts, "row_count"
    )


def build_identifier_crosswalk(
    tax_ids: RawColumns, codes: RawColumns, years: RawColumns, settings: ModelSettings
) -> DataFrame:
    """Map each raw tax id, municipality code and year to its cleaned value and a validity flag."""
    tax_id = clean_tax_id("raw_value")
    code = clean_code("raw_value")
    year = parse_integer("raw_value")
    specs = {
        "tax_id": (tax_ids, tax_id, is_tax_id(tax_id)),
        "code": (codes, code, is_municipality_code(code)),
        "year": (years, year.cast("string"), settings.covers(year)),
    }
    values = union_by_name(
        _select_raw_values(df, column, kind)
        for kind, (columns, _, _) in specs.items()
        for df, column in columns
    )
    label = col("source_column")
    return _count_values(values).select(
        label.alias("kind"),
        "raw_value",
        coalesce(
            *(when(label == kind, cleaned) for kind, (_, cleaned, _) in specs.items())
        ).alias("cleaned"),
        coalesce(
            *(
                when(label == kind, is_valid)
                for kind, (_, _, is_valid) in specs.items()
            ),
            lit(False)
        ).alias("is_valid"),
        "row_count",
    )
