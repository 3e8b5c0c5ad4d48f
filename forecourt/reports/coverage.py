"""Source coverage and reconciliation reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, row_number, year

from forecourt.functions.ratios import round_to_decimal, rounded_percent, rounded_ratio
from forecourt.model import marts
from forecourt.model.tables import MarketModel


def reconciliation_report(reconciliation: DataFrame) -> DataFrame:
    """Return the volume reconciliation with states ranked by absolute percentage difference, largest first."""
    rank_window = Window.partitionBy("year", "recon_group").orderBy(
        F.abs("difference_pct").desc_nulls_last(), "state"
    )
    return reconciliation.select(
        "year",
        "recon_group",
        "state",
        row_number().over(rank_window).alias("place"),
        "months",
        *(
            round_to_decimal(name, 30).alias(name)
            for name in ("seller_litres", "municipal_litres", "difference_litres")
        ),
        rounded_percent("difference_litres", "municipal_litres", 38, 3).alias(
            "difference_pct"
        ),
        "status",
    )


def national_coverage(state_coverage: DataFrame) -> DataFrame:
    """Compute national price coverage as a ratio of summed counts rather than a mean of state percentages."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("with_sales", "with_price", "publishable")
    )
    totals = state_coverage.groupBy("year", "product").agg(*sum_exprs)
    return totals.withColumn(
        "coverage_pct", rounded_percent("with_price", "with_sales", 20, 2)
    )


def comparable_municipalities(model: MarketModel) -> DataFrame:
    """Return the municipalities with sufficient price and volume coverage for comparison, including their names.

    These are the municipal mart's publishable rows, with the relative price recomputed and rounded from the
    exact municipal and state medians.
    """
    annual_prices = model.mart_annual_prices.withColumn(
        "relative_price", rounded_ratio("median_price", "state_median", 24, 3)
    )
    return (
        marts.build_municipal_year_mart(
            model.mapped_sales, annual_prices, model.dim_product
        )
        .filter("publishable")
        .join(model.dim_municipality, ["code", "state"])
        .select(
            "year",
            "state",
            "code",
            "municipality",
            "product",
            round_to_decimal("volume_litres", 20).alias("volume_litres"),
            "median_price",
            "relative_price",
            "weeks",
            "outlets",
        )
    )


def mart_completeness(state_mart: DataFrame) -> DataFrame:
    """Count the mart's state-months per year and product, broken down by source coverage."""
    return state_mart.groupBy(year("month_start").alias("year"), "product").agg(
        count("*").alias("state_months"),
        count_distinct("state").alias("states"),
        expr("count_if(has_price AND has_volume) AS both_sources"),
        expr("count_if(NOT has_volume) AS price_only"),
        expr("count_if(NOT has_price) AS volume_only"),
    )
