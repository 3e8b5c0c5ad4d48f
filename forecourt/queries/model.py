"""Queries that compute each model table on demand from the current batch."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.model import market, prices
from forecourt.model.tables import MarketModel
from forecourt.sources.feeds import BATCH_ID, OUTLET_REGISTRY, SOURCE_FILE
from forecourt.sources.parquet import open_batch


def open_model(spark: SparkSession, data_dir: str) -> MarketModel:
    """Return a lazily evaluated model of the current batch in ``data_dir``, with default settings."""
    return MarketModel(open_batch(spark, data_dir))


def select_batch(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Return the raw registry rows for ``batch_id``, defaulting to the latest committed batch."""
    registry_df = open_batch(spark, data_dir, batch_id).rows(OUTLET_REGISTRY)
    return registry_df.select(BATCH_ID, SOURCE_FILE, *OUTLET_REGISTRY.columns)


def product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned product mapping rule per feed and source product."""
    return open_model(spark, data_dir).product_rules


def seller_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one company and economic group per mapped seller key."""
    return open_model(spark, data_dir).seller_rules


def conform_municipal_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and map annual municipal sales, flagging invalid volumes and duplicate keys."""
    return open_model(spark, data_dir).conform_municipal_sales


def conform_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, flagged prices with resolved locations and one surviving record per outlet, product and day."""
    return open_model(spark, data_dir).conform_prices


def conform_seller_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and map seller declarations, flagging invalid, negative and duplicate rows."""
    return open_model(spark, data_dir).conform_seller_volumes


def conform_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current registry snapshot, flagging malformed tax IDs and duplicate entries."""
    return open_model(spark, data_dir).conform_registry


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date in the analysis years with its price row count."""
    return open_model(spark, data_dir).dim_calendar


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state found in any measure feed, with its region."""
    return open_model(spark, data_dir).dim_state


def dim_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipalities that have an official code."""
    return open_model(spark, data_dir).dim_municipality


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed product dimension."""
    return open_model(spark, data_dir).dim_product


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller in the declarations, with its active months, company and group."""
    return open_model(spark, data_dir).dim_seller


def dim_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outlet in the current registry snapshot."""
    return open_model(spark, data_dir).dim_outlet


def dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retail brands from the registry and the price survey."""
    return open_model(spark, data_dir).dim_brand


def municipality_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each municipality spelling in the survey was matched to a code."""
    return open_model(spark, data_dir).municipality_match_audit


def brand_network_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's share of outlets per state."""
    return open_model(spark, data_dir).brand_network_share


def weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price level and dispersion per municipality, product and week."""
    return open_model(spark, data_dir).weekly_prices


def annual_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual municipal prices relative to their state, with a flag for sufficient coverage."""
    return open_model(spark, data_dir).annual_prices


def state_month_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices and survey coverage per state, month and main product."""
    return open_model(spark, data_dir).state_month_prices


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible price with the IQR fences for its municipality, product and year."""
    return open_model(spark, data_dir).price_outliers


def seller_net_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's net litres per state, month and main product."""
    return open_model(spark, data_dir).seller_net_volume


def seller_share_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's share and rank per monthly market."""
    return open_model(spark, data_dir).seller_share_rank


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HHI, top-three share, leader and concentration band of each monthly market."""
    return open_model(spark, data_dir).market_concentration


def state_month_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine volume, concentration and retail prices per monthly market."""
    return open_model(spark, data_dir).state_month_mart


def municipal_year_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine annual sales and prices per municipality and main product."""
    return open_model(spark, data_dir).municipal_year_mart


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price survey's coverage of municipalities with sales, per state."""
    return open_model(spark, data_dir).survey_coverage


def reconcile_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile seller-declared volumes with municipal sales and classify each difference."""
    return open_model(spark, data_dir).reconcile_volumes


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net and positive litres, sellers with a positive balance and adjustments per monthly market."""
    return market.compute_market_totals(open_model(spark, data_dir).seller_balances)


def approx_state_month_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quantiles and outlet counts per state and month, using sketches with bounded error."""
    return prices.aggregate_state_month_approx(
        open_model(spark, data_dir).eligible_prices
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences from approximate quartiles, with an exact count of the prices outside them."""
    return prices.compute_fences_approx(open_model(spark, data_dir).eligible_prices)
