"""Manually maintained product and seller mappings, and the lookups that apply them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, trim

from forecourt.functions.dates import parse_day
from forecourt.functions.text import fold, name_key, parse_flag
from forecourt.model import labels
from forecourt.operators.ranking import first_per_key

# Identifiers used in the product mapping for the three feeds that contain products.
PRICE_FEED = "PRECOS"
MUNICIPAL_FEED = "VENDAS_MUNICIPAIS"
SELLER_FEED = "LOGISTICA_MERCADO"

_UNMAPPED_DEFAULTS = {
    "product": labels.UNMAPPED_PRODUCT,
    "family": labels.UNMAPPED_FAMILY,
    "recon_group": labels.UNMAPPED_PRODUCT,
    "is_main": False,
}


def product_rule_candidates(product_map: DataFrame) -> DataFrame:
    """Return all normalized product rules, including duplicates and conflicts."""
    return product_map.select(
        fold("fonte").alias("feed"),
        fold("produto_origem_normalizado").alias("source_product"),
        fold("produto_analitico").alias("product"),
        fold("familia").alias("family"),
        fold("grupo_reconciliacao_municipal").alias("recon_group"),
        lower(trim("compatibilidade_analitica")).alias("compatibility"),
        parse_flag("usar_analise_principal").alias("is_main"),
        col("observacao").alias("note"),
    )


def product_rules(product_map: DataFrame) -> DataFrame:
    """Deduplicate the normalized rules by feed and source product, keeping the first when sorted in column order."""
    return first_per_key(
        product_rule_candidates(product_map), ["feed", "source_product"]
    )


def map_products(rows: DataFrame, rules: DataFrame, feed: str) -> DataFrame:
    """Add ``product``, ``family``, ``recon_group`` and ``is_main``. Unmatched rows are kept and marked as unmapped."""
    feed_rules = rules.filter(col("feed") == feed).select(
        "source_product", *_UNMAPPED_DEFAULTS
    )
    return rows.join(feed_rules, "source_product", "left").fillna(_UNMAPPED_DEFAULTS)


def of_main_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Filter ``rows`` to products flagged ``is_main`` at least once in ``products`` (the rules or product dimension).

    Rules from any feed count, so a row may be kept even if its own ``is_main`` is false.
    """
    return rows.join(
        products.filter("is_main").select("product"), "product", "left_semi"
    )


def seller_rule_history(seller_map: DataFrame) -> DataFrame:
    """Return all normalized seller rules with a non-empty key, including every version for each seller."""
    return seller_map.select(
        name_key("vendedor_chave").alias("seller_key"),
        trim("empresa_canonica").alias("company"),
        trim("grupo_economico").alias("seller_group"),
        trim("fonte_classificacao").alias("rule_source"),
        parse_day("vigencia_inicio").alias("valid_from"),
        parse_day("vigencia_fim").alias("valid_to"),
        col("observacao").alias("note"),
    ).filter("seller_key != ''")


def seller_rules(history: DataFrame) -> DataFrame:
    """Deduplicate rules by seller key, keeping the first when sorted in column order.

    Validity dates are retained but not used for filtering.
    """
    return first_per_key(history, ["seller_key"])
