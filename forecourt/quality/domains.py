"""Validate model values against the expected domains, which the data dictionary describes in free text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct, when

from forecourt.functions.ratios import rounded_percent
from forecourt.functions.text import fold
from forecourt.model import labels
from forecourt.model.settings import ModelSettings
from forecourt.operators.joins import union_by_name
from forecourt.quality.catalog import COLUMN_KEY, dictionary_entries
from forecourt.runtime.literals import create_local_dataframe

# The data dictionary's normalized description for "one of the products defined in the mapping".
MAPPED_PRODUCT_DOMAIN = "LISTA DE REGRAS"


def get_domain_predicates(settings: ModelSettings) -> dict[str, str]:
    """Map each normalized domain description, other than ``MAPPED_PRODUCT_DOMAIN``, to a SQL predicate.

    ``$value`` is a placeholder for a non-null value cast to string.
    """
    numeric_value = "try_cast($value AS double)"
    statuses = (
        labels.NOT_COMPARABLE,
        labels.INCOMPLETE_PERIOD,
        labels.COMPATIBLE,
        labels.DIVERGENT,
    )
    return {
        "TEXTO LIVRE": "TRUE",
        "DUAS LETRAS": r"$value RLIKE r'\A[A-Z]{2}\z'",
        "7 ALGARISMOS": r"$value RLIKE r'\A[0-9]{7}\z'",
        "14 ALGARISMOS": r"$value RLIKE r'\A[0-9]{14}\z'",
        "LETRAS, ALGARISMOS E ESPACOS": r"$value RLIKE r'\A[A-Z0-9 ]+\z'",
        "SIM OU NAO": "$value IN ('true', 'false')",
        "QUATRO ROTULOS": f"$value IN {statuses}",
        "DENTRO DO RECORTE": f"year(try_cast($value AS date)) BETWEEN {settings.first_year} AND {settings.last_year}",
        "NUMERO COM SINAL": f"{numeric_value} IS NOT NULL",
        "NUMERO; PODE FALTAR": f"{numeric_value} IS NOT NULL",
        "ACIMA DE ZERO": f"{numeric_value} > 0",
        "1 OU MAIS": f"{numeric_value} >= 1",
        "ATE 100": f"{numeric_value} BETWEEN 0 AND 100",
        "ATE DEZ MIL": f"{numeric_value} BETWEEN 0 AND 10000",
    }


def check_domains(
    tables: Mapping[str, DataFrame],
    column_dictionary: DataFrame,
    product_dim: DataFrame,
    predicates: Mapping[str, str],
) -> DataFrame:
    """Report domain violations, with one row per column found in ``tables`` or the data dictionary.

    ``status`` is ``drift`` or ``ok`` for a checked column, ``undocumented`` if it has no expected domain,
    ``untestable`` if its domain is not in ``predicates``, and ``stale_entry`` for an entry with no matching column.
    Nulls are not checked. ``example`` is the smallest violating value.
    """
    columns_df = create_local_dataframe(
        column_dictionary.sparkSession,
        (
            (table, name, data_type)
            for table, df in tables.items()
            for name, data_type in df.dtypes
        ),
        "table_name string, column_name string, data_type string",
    )
    entries = dictionary_entries(column_dictionary).select(
        *COLUMN_KEY, "expected_domain"
    )
    domains_by_table: dict[str, dict[str, str]] = {table: {} for table in tables}
    for table, name, domain in (
        columns_df.join(entries, COLUMN_KEY)
        .select(*COLUMN_KEY, fold("expected_domain"))
        .collect()
    ):
        if domain in predicates or domain == MAPPED_PRODUCT_DOMAIN:
            domains_by_table[table][name] = domain

    empty_results = columns_df.limit(0).selectExpr(
        *COLUMN_KEY, "0L AS checked", "0L AS violations", "'' AS example"
    )
    table_results = [
        _count_domain_violations(table, tables[table], column_domains, predicates)
        for table, column_domains in domains_by_table.items()
        if column_domains
    ]
    results = (
        _check_product_domain(union_by_name(table_results), product_dim)
        if table_results
        else empty_results
    )
    is_testable = fold("expected_domain").isin(MAPPED_PRODUCT_DOMAIN, *predicates)
    status = (
        when(isnull("data_type"), "stale_entry")
        .when(isnull("expected_domain"), "undocumented")
        .when(~is_testable, "untestable")
        .when(col("violations") > 0, "drift")
        .otherwise("ok")
    )
    return (
        columns_df.join(entries, COLUMN_KEY, "full")
        .join(results, COLUMN_KEY, "left")
        .select(
            *COLUMN_KEY,
            "data_type",
            "expected_domain",
            "checked",
            "violations",
            rounded_percent("violations", "checked", 7, 4).alias("violation_pct"),
            "example",
            status.alias("status"),
        )
    )


def _count_domain_violations(
    table: str,
    df: DataFrame,
    column_domains: Mapping[str, str],
    predicates: Mapping[str, str],
) -> DataFrame:
    """Count violations in a single table scan, grouped by the product columns so a later join can validate them."""
    product_columns = [
        name
        for name, domain in column_domains.items()
        if domain == MAPPED_PRODUCT_DOMAIN
    ]

    def build_column_stats(name: str) -> Column:
        value_sql = f"CAST(`{name}` AS string)"
        predicate = predicates.get(column_domains[name], "TRUE").replace(
            "$value", value_sql
        )
        is_violation = f"`{name}` IS NOT NULL AND ({predicate}) IS NOT TRUE"
        return struct(
            lit(name).alias("column_name"),
            expr(value_sql if name in product_columns else "string(NULL)").alias(
                "product"
            ),
            expr(f"count(`{name}`) AS checked"),
            expr(f"count_if({is_violation}) AS violations"),
            expr(f"min(if({is_violation}, {value_sql}, NULL)) AS example"),
        )

    stats_df = df.groupBy(*product_columns).agg(
        array(*map(build_column_stats, column_domains)).alias("_columns")
    )
    return stats_df.select(lit(table).alias("table_name"), inline("_columns"))


def _check_product_domain(stats_df: DataFrame, product_dim: DataFrame) -> DataFrame:
    is_unknown_product = "product IS NOT NULL AND known IS NULL"
    return (
        stats_df.join(
            product_dim.selectExpr("product", "TRUE AS known"), "product", "left"
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("checked").alias("checked"),
            expr(f"sum(if({is_unknown_product}, checked, violations)) AS violations"),
            expr(f"min(if({is_unknown_product}, product, example)) AS example"),
        )
    )
