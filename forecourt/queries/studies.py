"""Queries for fuzzy matching, clustering and statistical estimation."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.model import registry
from forecourt.queries.model import open_model
from forecourt.sources.batches import filter_committed_rows
from forecourt.sources.feeds import OUTLET_REGISTRY, SELLER_VOLUMES
from forecourt.sources.parquet import open_batch
from forecourt.studies import imputation, matching, price_index, segments


def suggest_municipality_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest official municipality name for each survey spelling without an exact match."""
    model = open_model(spark, data_dir)
    return matching.suggest_municipalities(
        model.municipality_match_audit, model.dim_municipality
    )


def seller_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster seller names that likely refer to the same company, as candidates for the seller mapping."""
    return matching.seller_alias_clusters(
        open_batch(spark, data_dir).rows(SELLER_VOLUMES)
    )


def outlet_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets connected by shared addresses in any committed registry snapshot."""
    batch = open_batch(spark, data_dir)
    return matching.outlet_site_clusters(
        registry.parse_registry(
            filter_committed_rows(batch.history(OUTLET_REGISTRY), batch.ledger)
        )
    )


def panel_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per state, adjusted for changes in the sample of surveyed outlets."""
    model = open_model(spark, data_dir)
    return price_index.panel_price_index(model.eligible_prices, model.settings)


def impute_municipal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual prices for every municipality with sales, using a holdout set for evaluation."""
    return imputation.impute_prices(open_model(spark, data_dir).municipal_year_mart)


def municipal_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipal markets with sufficient coverage into five segments by size, relative price and dispersion."""
    return segments.market_segments(open_model(spark, data_dir).municipal_year_mart)
