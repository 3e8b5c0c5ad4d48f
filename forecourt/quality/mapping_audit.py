"""Audit the coverage of the manually maintained mappings and flag missing, unused or conflicting rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from forecourt.functions.ratios import percent
from forecourt.model import mappings
from forecourt.model.market import LITRES_TYPE
from forecourt.model.tables import MarketModel
from forecourt.operators.joins import attach_group_stats, union_by_name
from forecourt.runtime import scratch
from forecourt.sources.feeds import PRODUCT_MAP

SELLER_MAPPING = "seller"

_KEY = ["mapping", "lookup_key"]
_STATUS = """CASE WHEN rule_count = 0 THEN 'unmapped' WHEN row_count = 0 THEN 'unused'
    WHEN rule_count > 1 THEN 'conflicting' ELSE 'mapped' END AS status"""


def mapping_coverage(model: MarketModel) -> DataFrame:
    """Return the distinct rule count, row count, volume and status for each mapping and key in the data or rules.

    All conformed rows are counted, eligible or not. Rules that differ only in their note are deduplicated.
    """
    unpivot_keys_sql = f"stack(2, '{mappings.SELLER_FEED}', source_product, '{SELLER_MAPPING}', nullif(seller_key, ''))"
    usage_dfs = [
        _select_mapping_keys(
            model.typed_prices, f"'{mappings.PRICE_FEED}'", "source_product"
        ),
        _select_mapping_keys(
            model.typed_sales,
            f"'{mappings.MUNICIPAL_FEED}'",
            "source_product",
            "volume_litres",
        ),
        model.typed_declarations.selectExpr(
            f"{unpivot_keys_sql} AS (mapping, lookup_key)", "volume_litres"
        ),
    ]
    usage_stats = (
        union_by_name(usage_dfs)
        .groupBy(*_KEY)
        .agg(
            count("*").alias("row_count"),
            F.sum("volume_litres").cast(LITRES_TYPE).alias("volume_litres"),
        )
    )
    product_rules = mappings.product_rule_candidates(model.raw.rows(PRODUCT_MAP))
    rules = _select_mapping_keys(
        product_rules.drop("note").distinct(), "feed", "source_product"
    ).union(
        _select_mapping_keys(
            model.seller_rule_history.drop("note").distinct(),
            f"'{SELLER_MAPPING}'",
            "seller_key",
        )
    )
    rule_counts = rules.groupBy(*_KEY).agg(count("*").alias("rule_count"))
    coverage_df = rule_counts.join(
        usage_stats.filter("lookup_key IS NOT NULL"), _KEY, "full"
    ).fillna(0, ["rule_count", "row_count"])
    with_totals = attach_group_stats(
        scratch.materialize(coverage_df), ["mapping"], total=F.sum("row_count")
    )
    return with_totals.select(
        *coverage_df.columns,
        percent("row_count", "total").alias("row_pct"),
        expr(_STATUS),
    )


def _select_mapping_keys(
    df: DataFrame, mapping_expr: str, key_expr: str, *measures: str
) -> DataFrame:
    return df.selectExpr(
        f"{mapping_expr} AS mapping", f"{key_expr} AS lookup_key", *measures
    )
