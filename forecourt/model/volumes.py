"""Parse and conform the two volume sources: monthly seller declarations and annual municipal sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, trim, year

from forecourt.functions.dates import parse_month
from forecourt.functions.identifiers import (
    clean_code,
    is_state,
    concat_key,
    surrogate_key,
)
from forecourt.functions.numbers import parse_amount, parse_integer
from forecourt.functions.text import fold, name_key
from forecourt.model import labels, mappings
from forecourt.model.settings import ModelSettings
from forecourt.operators.repeats import flag_duplicates
from forecourt.runtime.workload import prevent_filter_pushdown

# Default product for each municipal feed, used when a row's product is null.
GASOLINE_FEED_PRODUCT = "GASOLINA C"
ETHANOL_FEED_PRODUCT = "ETANOL HIDRATADO"


def typed_sales(
    gasoline: DataFrame, ethanol: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Union both municipal feeds, parse them into typed columns and filter to the analysis years."""
    raw_sales = gasoline.fillna({"produto": GASOLINE_FEED_PRODUCT}).unionByName(
        ethanol.fillna({"produto": ETHANOL_FEED_PRODUCT}), allowMissingColumns=True
    )
    sales = raw_sales.select(
        col("arquivo_origem").alias("source_file"),
        parse_integer("ano").alias("year"),
        fold("grande_regiao").alias("region"),
        fold("uf").alias("state"),
        clean_code("codigo_ibge").alias("code"),
        trim("municipio").alias("municipality"),
        fold("produto").alias("source_product"),
        parse_amount("vendas").alias("volume_litres"),
    )
    return prevent_filter_pushdown(sales, "year").filter(settings.covers(col("year")))


def mapped_sales(sales: DataFrame, product_rules: DataFrame) -> DataFrame:
    """Add the conformed product and a ``volume_valid`` flag (non-null and non-negative) to parsed sales."""
    return mappings.map_products(sales, product_rules, mappings.MUNICIPAL_FEED).select(
        "source_file",
        "year",
        "region",
        "state",
        "code",
        "municipality",
        "source_product",
        "product",
        "family",
        "recon_group",
        "volume_litres",
        expr("(volume_litres >= 0) IS TRUE").alias("volume_valid"),
    )


def conform_sales(sales: DataFrame) -> DataFrame:
    """Add a surrogate key on municipality, product and year to mapped sales, and flag duplicate keys."""
    keyed = sales.withColumn("row_key", concat_key("code", "product", "year"))
    return flag_duplicates(keyed, ["row_key"]).withColumn(
        "row_key", surrogate_key("row_key")
    )


def typed_declarations(seller_volumes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse raw declarations into typed columns, regardless of period. Negative volumes are adjustments."""
    return seller_volumes.select(
        col("arquivo_origem").alias("source_file"),
        parse_month("periodo").alias("month_start"),
        fold("uf_destino").alias("state"),
        trim("vendedor").alias("seller"),
        name_key("vendedor").alias("seller_key"),
        fold("produto").alias("source_product"),
        parse_amount("qtd_produto_liquido").alias("volume_litres"),
        *passthrough_cols,
    )


def filter_in_period_or_undated(
    declarations: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Filter declarations to the analysis years, keeping undated rows so that the quality audit can count them."""
    predicate = isnull("month_start") | settings.covers(year("month_start"))
    return prevent_filter_pushdown(declarations, "month_start").filter(predicate)


def mapped_declarations(
    declarations: DataFrame, product_rules: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Add the conformed product and row-level data quality flags to parsed declarations."""
    state_valid = is_state("state")
    is_eligible = (
        expr(
            "month_start IS NOT NULL AND volume_litres IS NOT NULL AND seller_key != '' AND is_main"
        )
        & state_valid
        & (col("product") != labels.UNMAPPED_PRODUCT)
    )
    return mappings.map_products(
        declarations, product_rules, mappings.SELLER_FEED
    ).select(
        "source_file",
        "month_start",
        "state",
        "seller",
        "seller_key",
        "source_product",
        "product",
        "recon_group",
        "is_main",
        "volume_litres",
        state_valid.alias("state_valid"),
        expr("volume_litres < 0").alias("is_negative"),
        is_eligible.alias("eligible"),
        *passthrough_cols,
    )


def resolve_declarations(
    seller_volumes: DataFrame,
    product_rules: DataFrame,
    settings: ModelSettings,
    *passthrough_cols: str
) -> DataFrame:
    """Parse, filter and map raw declarations, without duplicate checks. ``passthrough_cols`` are kept unchanged."""
    declarations = filter_in_period_or_undated(
        typed_declarations(seller_volumes, *passthrough_cols), settings
    )
    return mapped_declarations(declarations, product_rules, *passthrough_cols)


def conform_declarations(declarations: DataFrame) -> DataFrame:
    """Add a surrogate key on month, state, source product and seller to mapped declarations, and flag duplicates."""
    keyed = declarations.withColumn(
        "row_key", concat_key("month_start", "state", "source_product", "seller_key")
    )
    flagged = flag_duplicates(keyed, ["row_key"]).withColumn(
        "row_key", surrogate_key("row_key")
    )
    return flagged.select(*flagged.drop("eligible").columns, "eligible")
