"""Data marts that combine independent sources.

The sources have no row-level join key, so each is first aggregated to a common grain. Full outer joins
preserve rows found in only one source, because coverage gaps are part of the result.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when, year

from forecourt.functions.ratios import percent
from forecourt.model import labels, mappings
from forecourt.model.prices import MARKET_KEY, MUNICIPAL_YEAR_KEY
from forecourt.operators.ranking import first_per_key


def build_state_month_mart(
    market_totals: DataFrame, monthly_prices: DataFrame, concentration: DataFrame
) -> DataFrame:
    """Join declared volume, retail prices and concentration per market. Prices are not attributed to sellers."""
    return (
        market_totals.join(monthly_prices, list(MARKET_KEY), "full")
        .join(concentration, list(MARKET_KEY), "left")
        .selectExpr(
            *MARKET_KEY,
            "net_litres",
            "positive_litres",
            "positive_sellers",
            "negative_rows",
            "median_price",
            "mean_price",
            "p10_price",
            "p90_price",
            "spread",
            "observations",
            "outlets",
            "municipalities",
            "hhi",
            "top3_share_pct",
            "leader",
            "leader_share_pct",
            "band",
            "observations IS NOT NULL AS has_price",
            "positive_sellers IS NOT NULL AS has_volume",
        )
    )


def build_municipal_year_mart(
    sales: DataFrame, annual_prices: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Join annual sales and prices per municipality and main product, and flag the publishable rows."""
    dedup_order = ["source_file", "volume_litres", "sales_state"]
    valid_sales = sales.filter("volume_valid").withColumnRenamed("state", "sales_state")
    deduped_sales = first_per_key(
        valid_sales.select(*MUNICIPAL_YEAR_KEY, *dedup_order),
        MUNICIPAL_YEAR_KEY,
        dedup_order,
    )
    return (
        deduped_sales.join(annual_prices, list(MUNICIPAL_YEAR_KEY), "full")
        .transform(mappings.of_main_products, product_dim)
        .selectExpr(
            *MUNICIPAL_YEAR_KEY,
            "coalesce(sales_state, state) AS state",
            "volume_litres",
            "median_price",
            "relative_price",
            "price_stddev",
            "mean_spread",
            "weeks",
            "outlets",
            "observations",
            "enough_coverage IS TRUE AS enough_coverage",
            "weeks IS NOT NULL AS has_price",
            "volume_litres IS NOT NULL AS has_sales",
        )
        .withColumn("publishable", expr("has_price AND has_sales AND enough_coverage"))
    )


def survey_coverage(municipal_mart: DataFrame) -> DataFrame:
    """Compute municipalities with prices as a share of those with sales. Prices without sales can push it over 100%."""
    counts = municipal_mart.groupBy("state", "year", "product").agg(
        count_if("has_sales").alias("with_sales"),
        count_if("has_price").alias("with_price"),
        count_if("publishable").alias("publishable"),
    )
    return counts.withColumns(
        {
            "any_price": expr("with_price > 0"),
            "any_publishable": expr("publishable > 0"),
            "coverage_pct": percent("with_price", "with_sales"),
        }
    )


def reconcile_volumes(
    declarations: DataFrame, sales: DataFrame, tolerance_pct: Decimal = Decimal(1)
) -> DataFrame:
    """Reconcile net seller volume against municipal sales per year, state and reconciliation group.

    The sources have different scopes, so differences are classified rather than corrected. Both totals include
    duplicate rows, and the seller total also includes secondary products and blank sellers.
    """
    grain = ["year", "state", "recon_group"]
    is_mapped = col("recon_group") != labels.UNMAPPED_PRODUCT
    seller_totals = (
        declarations.filter(
            is_mapped
            & expr(
                "state_valid AND month_start IS NOT NULL AND volume_litres IS NOT NULL"
            )
        )
        .withColumn("year", year("month_start"))
        .groupBy(*grain)
        .agg(
            F.sum("volume_litres").alias("seller_litres"),
            # Count distinct months with a bitmask to avoid a second shuffle.
            expr("bigint(bit_count(bit_or(shiftleft(1, month(month_start)))))").alias(
                "months"
            ),
        )
    )
    municipal_totals = sales.filter(is_mapped & col("volume_valid")).groupBy(*grain)
    municipal_totals = municipal_totals.agg(
        F.sum("volume_litres").alias("municipal_litres")
    )

    municipal_litres = col("municipal_litres")
    difference = col("seller_litres") - municipal_litres
    status = (
        when(difference.isNull(), labels.NOT_COMPARABLE)
        .when(col("months") < 12, labels.INCOMPLETE_PERIOD)
        .when(
            (municipal_litres > 0)
            & (F.abs(difference) * 100 <= municipal_litres * lit(tolerance_pct)),
            labels.COMPATIBLE,
        )
        .otherwise(labels.DIVERGENT)
    )
    return seller_totals.join(municipal_totals, grain, "full").select(
        *grain,
        "seller_litres",
        "municipal_litres",
        "months",
        difference.alias("difference_litres"),
        percent(difference, municipal_litres).alias("difference_pct"),
        status.alias("status"),
    )
