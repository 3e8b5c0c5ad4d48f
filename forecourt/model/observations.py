"""Parse, enrich and deduplicate pump-price observations for the price fact tables.

The steps are separate so that a job runs only those it needs: ``parse_price_survey`` is a projection,
``with_municipality_code`` and ``with_products`` are lookups, ``select_survivors`` shuffles the rows, and
``conform`` materializes them and shuffles those with potentially duplicate keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnotnull,
    spark_partition_id,
    trim,
    year,
)

from forecourt.functions import ColumnOrName
from forecourt.functions.dates import parse_day
from forecourt.functions.identifiers import clean_tax_id, surrogate_key
from forecourt.functions.numbers import parse_amount
from forecourt.functions.text import fold
from forecourt.model import labels, mappings
from forecourt.model.settings import ModelSettings
from forecourt.operators.joins import dimension_lookup
from forecourt.operators.ranking import first_per_key
from forecourt.operators.repeats import flag_survivors
from forecourt.runtime.workload import repartition_for_memory, prevent_filter_pushdown

NATURAL_KEY = ("tax_id", "source_product", "obs_date")

# The mapped product is determined by the source product. Including it in the key does not change the groups,
# but lets Spark push a downstream product filter below the deduplication.
DEDUP_KEY = (*NATURAL_KEY, "product", "is_main")

# Prefer the earliest file, then the lowest price, even if it is invalid. The other columns are tie-breakers.
SURVIVOR_ORDER = ("source_file", "price", "code", "state", "brand")
DESCRIPTIVE_COLUMNS = ("municipality", "outlet", "address", "unit")


def parse_price_survey(price_survey: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse raw rows into typed columns, regardless of date. ``passthrough_cols`` are kept unchanged."""
    return price_survey.select(
        col("arquivo_origem").alias("source_file"),
        fold("estado_sigla").alias("state"),
        trim("municipio").alias("municipality"),
        clean_tax_id("cnpj_da_revenda").alias("tax_id"),
        trim("revenda").alias("outlet"),
        concat_ws(" ", trim("nome_da_rua"), trim("numero_rua")).alias("address"),
        trim("bandeira").alias("brand"),
        fold("produto").alias("source_product"),
        parse_day("data_da_coleta").alias("obs_date"),
        parse_amount("valor_de_venda").alias("price"),
        trim("unidade_de_medida").alias("unit"),
        *passthrough_cols,
    )


def filter_in_period(observations: DataFrame, settings: ModelSettings) -> DataFrame:
    """Filter observations to the analysis years."""
    return prevent_filter_pushdown(observations, "obs_date").filter(
        settings.covers(year("obs_date"))
    )


def with_municipality_code(
    observations: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Look up the municipality ``code`` by state and normalized name, using the lowest code if several match."""
    code_lookup = municipalities.groupBy("state", "folded_name").agg(
        F.min("code").alias("code")
    )
    normalized = observations.withColumn("folded_name", fold("municipality"))
    return dimension_lookup(normalized, code_lookup, ["state", "folded_name"]).drop(
        "folded_name"
    )


def with_products(observations: DataFrame, product_rules: DataFrame) -> DataFrame:
    """Add the conformed ``product`` and ``is_main`` columns."""
    return mappings.map_products(observations, product_rules, mappings.PRICE_FEED).drop(
        "family", "recon_group"
    )


def resolve(
    price_survey: DataFrame,
    municipalities: DataFrame,
    product_rules: DataFrame,
    settings: ModelSettings,
) -> DataFrame:
    """Parse raw rows, filter to the analysis years and add municipality codes and products, without deduplicating."""
    return with_products(
        with_municipality_code(
            filter_in_period(parse_price_survey(price_survey), settings), municipalities
        ),
        product_rules,
    )


def resolve_main_products(
    price_survey: DataFrame,
    municipalities: DataFrame,
    product_rules: DataFrame,
    settings: ModelSettings,
) -> DataFrame:
    """Like ``resolve``, but filter to main products before ``with_municipality_code``, which may shuffle."""
    mapped = with_products(
        filter_in_period(parse_price_survey(price_survey), settings), product_rules
    )
    return with_municipality_code(
        mappings.of_main_products(mapped, product_rules), municipalities
    )


def has_valid_price() -> Column:
    """Return whether the price is non-null and positive."""
    return expr("(price > 0) IS TRUE")


def is_usable() -> Column:
    """Return whether a row has the valid price, municipality code and mapped product that the fact tables require."""
    return (
        has_valid_price()
        & isnotnull("code")
        & (col("product") != labels.UNMAPPED_PRODUCT)
    )


def survivor_order(settings: ModelSettings) -> tuple[ColumnOrName, ...]:
    """Return the sort order for deduplicating by outlet, product and day (ascending, nulls last)."""
    return (
        (~has_valid_price(), *SURVIVOR_ORDER)
        if settings.prefer_valid_prices
        else SURVIVOR_ORDER
    )


def with_quality_flags(resolved: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add data quality flags to resolved observations, marking one surviving record per outlet, product and day."""
    order_by = (
        *survivor_order(settings),
        *(name for name in DESCRIPTIVE_COLUMNS if name in resolved.columns),
    )
    flagged = flag_survivors(resolved, DEDUP_KEY, order_by)
    return flagged.withColumns(
        {"price_valid": has_valid_price(), "eligible": col("survivor") & is_usable()}
    )


def conform(resolved: DataFrame, settings: ModelSettings) -> DataFrame:
    """Return every observation with its surrogate key and data quality flags."""
    return with_quality_flags(resolved, settings).select(
        "source_file",
        "state",
        "municipality",
        "code",
        "tax_id",
        "outlet",
        "address",
        "brand",
        "source_product",
        "product",
        "is_main",
        "obs_date",
        "price",
        "unit",
        surrogate_key(*NATURAL_KEY).alias("row_key"),
        "price_valid",
        "repeated",
        "survivor",
        "eligible",
    )


def select_survivors(resolved: DataFrame, settings: ModelSettings) -> DataFrame:
    """Deduplicate to the rows that ``conform`` flags as ``survivor``, keeping only the columns the fact tables use.

    The first pass sorts within each task and emits the first row per key. An input split of a highly compressed feed
    has too many rows for that sort, so the rows are first repartitioned into small partitions. Including the split id
    in the partition key keeps a hot key distributed across tasks.

    The second pass also uses small partitions, keyed by outlet: each outlet has at most one row left per split,
    product and day, and its similar rows compress better when co-located.
    """
    order_by = survivor_order(settings)
    candidates = resolved.select(
        *DEDUP_KEY, *SURVIVOR_ORDER, spark_partition_id().alias("_split")
    )
    deduped_per_split = first_per_key(
        repartition_for_memory(candidates, "tax_id", "_split"),
        (*DEDUP_KEY, "_split"),
        order_by,
    )
    return first_per_key(
        repartition_for_memory(deduped_per_split.drop("_split"), "tax_id"),
        DEDUP_KEY,
        order_by,
    )
