"""Queries that compute each analytical report on demand from the current batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.model import volumes
from forecourt.model.prices import MARKET_KEY
from forecourt.model.settings import ModelSettings
from forecourt.model.tables import MarketModel
from forecourt.queries.model import open_model
from forecourt.reports import competition, coverage, pricing, revisions
from forecourt.reports.suite import DEFAULT_FOCUS, ReportFocus
from forecourt.sources.feeds import LOADED_AT, SELLER_VOLUMES


def monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by volume per state, month and product."""
    return competition.company_ranking(
        open_model(spark, data_dir).company_balances, MARKET_KEY
    )


def annual_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by volume per state, year and product."""
    return competition.company_ranking(
        open_model(spark, data_dir).company_balances, competition.ANNUAL_MARKET
    )


def selected_company_share(
    spark: SparkSession, data_dir: str, focus: ReportFocus = DEFAULT_FOCUS
) -> DataFrame:
    """Return annual volume and market share for each company belonging to one of ``focus.groups``."""
    return competition.selected_company_share(
        open_model(spark, data_dir).company_balances, focus.groups
    )


def selected_group_share(
    spark: SparkSession, data_dir: str, focus: ReportFocus = DEFAULT_FOCUS
) -> DataFrame:
    """Return annual volume and market share for each group in ``focus.groups``."""
    return competition.selected_group_share(
        open_model(spark, data_dir).company_balances, focus.groups
    )


def annual_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market concentration and the leading company per state, year and product."""
    return competition.annual_concentration(
        open_model(spark, data_dir).company_balances
    )


def concentration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare concentration month over month and year over year, and track changes of market leader."""
    return competition.concentration_trend(
        open_model(spark, data_dir).market_concentration
    )


def group_share_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly group shares using the point-in-time seller mapping."""
    model = open_model(spark, data_dir)
    return competition.group_share_as_of(
        model.seller_balances, model.seller_rule_history
    )


def evidence_extracts(
    spark: SparkSession,
    data_dir: str,
    year: int = 2023,
    month: int = 12,
    product: str = DEFAULT_FOCUS.product,
    groups: Sequence[str] = DEFAULT_FOCUS.groups,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Return supporting data for written findings: the year's and month's top companies, and the selected groups."""
    return competition.evidence_extracts(
        open_model(spark, data_dir).company_balances,
        year,
        month,
        product,
        groups,
        states,
    )


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by outlet count in each state."""
    return competition.top_brands(open_model(spark, data_dir).brand_network_share)


def annual_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's annual price level, dispersion and survey coverage."""
    return pricing.annual_price_summary(open_model(spark, data_dir).state_month_prices)


def indicator_extremes(
    spark: SparkSession, data_dir: str, focus: ReportFocus = DEFAULT_FOCUS
) -> DataFrame:
    """Return the states with the highest and lowest price, spread and observation count."""
    monthly_prices = open_model(spark, data_dir).monthly_prices_of(
        focus.year, focus.product
    )
    return pricing.indicator_extremes(monthly_prices, focus.year, focus.product)


def price_ends(
    spark: SparkSession, data_dir: str, focus: ReportFocus = DEFAULT_FOCUS
) -> DataFrame:
    """Return the three highest-priced and three lowest-priced states."""
    monthly_prices = open_model(spark, data_dir).monthly_prices_of(
        focus.year, focus.product
    )
    return pricing.price_ends(monthly_prices, focus.year, focus.product)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly time series of volume, concentration and price per product and state, for charting."""
    return pricing.monthly_series(open_model(spark, data_dir).state_month_mart)


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations of retail prices with market size and concentration."""
    return pricing.price_correlations(open_model(spark, data_dir).state_month_mart)


def price_structure_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of retail prices on market size and concentration."""
    return pricing.price_structure_regression(
        open_model(spark, data_dir).state_month_mart
    )


def brand_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium of branded over unbranded outlets per monthly market."""
    return pricing.brand_price_gap(open_model(spark, data_dir).eligible_prices)


def ethanol_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ethanol is cheaper per kilometre than gasoline, by state and month."""
    return pricing.fuel_parity(
        open_model(spark, data_dir).state_month_prices, "ETANOL_HIDRATADO", "GASOLINA_C"
    )


def market_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each daily load revised a monthly market's volume, concentration and leader."""
    model = open_model(spark, data_dir)
    raw_df = model.raw.rows(SELLER_VOLUMES)
    declarations = volumes.resolve_declarations(
        raw_df, model.product_rules, model.settings, LOADED_AT
    )
    return revisions.market_restatements(declarations)


def survivor_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observations recovered and the change in monthly metrics if deduplication prefers valid prices."""
    model = open_model(spark, data_dir)
    prefer_valid_model = MarketModel(model.raw, ModelSettings(prefer_valid_prices=True))
    return revisions.survivor_order_impact(
        model.state_month_prices, prefer_valid_model.state_month_prices
    )


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume reconciliation, ranked by absolute percentage difference, largest first."""
    return coverage.reconciliation_report(open_model(spark, data_dir).reconcile_volumes)


def national_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price survey's national coverage of municipalities with sales."""
    return coverage.national_coverage(open_model(spark, data_dir).survey_coverage)


def comparable_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipalities with sufficient price and volume coverage for comparison."""
    return coverage.comparable_municipalities(open_model(spark, data_dir))


def mart_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the state mart's state-months per year and product, broken down by source coverage."""
    return coverage.mart_completeness(open_model(spark, data_dir).state_month_mart)
