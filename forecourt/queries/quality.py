"""Crosswalks, profiles and data quality checks that do not require a published model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.model import observations, volumes
from forecourt.model.settings import DEFAULT_SETTINGS
from forecourt.model.tables import CONFORMED_TABLES, MarketModel
from forecourt.operators import profiling
from forecourt.operators.checks import AnyRule
from forecourt.quality import accounting, catalog, crosswalks, mapping_audit, rules
from forecourt.queries.model import open_model
from forecourt.runtime import scratch
from forecourt.runtime.workload import spread
from forecourt.sources.feeds import (
    COLUMN_DICTIONARY,
    FEEDS,
    MUNICIPAL_ETHANOL,
    MUNICIPAL_GASOLINE,
    OUTLET_REGISTRY,
    PRICE_SURVEY,
    SELLER_VOLUMES,
    Feed,
)
from forecourt.sources.parquet import open_batch, read_table


def _read_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[DataFrame]:
    """Read each feed across all batches, filling missing optional columns with nulls."""
    batch = open_batch(spark, data_dir)
    return [batch.history(feed) for feed in feeds]


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw municipality, seller and outlet name to its normalized form and match key."""
    prices, sellers, outlets = _read_feeds(
        spark, data_dir, PRICE_SURVEY, SELLER_VOLUMES, OUTLET_REGISTRY
    )
    return crosswalks.names(
        [(prices, "municipio"), (sellers, "vendedor"), (outlets, "razaosocial")]
    )


def clean_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw price and volume to its parsed numeric value."""
    prices, sellers, *sales_dfs = _read_feeds(
        spark,
        data_dir,
        PRICE_SURVEY,
        SELLER_VOLUMES,
        MUNICIPAL_GASOLINE,
        MUNICIPAL_ETHANOL,
    )
    return crosswalks.build_amount_crosswalk(
        [
            (prices, "valor_de_venda"),
            (sellers, "qtd_produto_liquido"),
            *((df, "vendas") for df in sales_dfs),
        ]
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw date and period to its parsed date and date parts."""
    prices, sellers, outlets = _read_feeds(
        spark, data_dir, PRICE_SURVEY, SELLER_VOLUMES, OUTLET_REGISTRY
    )
    date_sources = [
        (prices, "data_da_coleta"),
        (outlets, "datapublicacao"),
        (outlets, "datavinculacao"),
    ]
    return crosswalks.build_date_crosswalk(date_sources, [(sellers, "periodo")])


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate each raw tax ID, municipality code and year."""
    prices, outlets, *sales_dfs = _read_feeds(
        spark,
        data_dir,
        PRICE_SURVEY,
        OUTLET_REGISTRY,
        MUNICIPAL_GASOLINE,
        MUNICIPAL_ETHANOL,
    )
    return crosswalks.build_identifier_crosswalk(
        tax_ids=[(prices, "cnpj_da_revenda"), (outlets, "cnpj")],
        codes=[(df, "codigo_ibge") for df in sales_dfs],
        years=[(df, "ano") for df in sales_dfs],
        settings=DEFAULT_SETTINGS,
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, missing and distinct counts and min/max values for each column of the conformed feeds."""
    return profiling.profile_columns(
        open_model(spark, data_dir).tables(CONFORMED_TABLES)
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values in each string and boolean column of the conformed feeds."""
    return profiling.frequent_values(
        open_model(spark, data_dir).tables(CONFORMED_TABLES)
    )


def catalog_report(
    spark: SparkSession,
    data_dir: str,
    table: str = "conform_seller_volumes",
    columns: Sequence[str] = (
        "month_start",
        "state",
        "product",
        "volume_litres",
        "is_negative",
    ),
) -> DataFrame:
    """Profile the selected columns of a model table on demand and return their catalog entries."""
    model = open_model(spark, data_dir)
    profile = profiling.profile_columns({table: getattr(model, table).select(*columns)})
    return catalog.list_catalog(
        catalog.document_columns(profile, model.raw.rows(COLUMN_DICTIONARY))
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate profile of raw string columns across all batches, excluding manually maintained feeds."""
    tables = {
        feed.table: spread(read_table(spark, data_dir, feed.table))
        for feed in FEEDS
        if not feed.hand_kept
    }
    return profiling.profile_text_approximately(tables)


def _check_rules(model: MarketModel, selected_rules: Sequence[AnyRule]) -> DataFrame:
    return rules.check_model(model, selected_rules).drop("table_name", "description")


def check_price_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality rules for price observations, materializing the conformed prices once for all rules."""
    model = open_model(spark, data_dir)
    flagged_prices = observations.with_quality_flags(
        model.resolved_prices.drop(*observations.DESCRIPTIVE_COLUMNS), model.settings
    )
    model.use_stored("conform_prices", scratch.materialize(flagged_prices))
    return _check_rules(model, rules.PRICE_RULES)


def check_volume_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality rules for municipal sales and seller declarations."""
    return _check_rules(open_model(spark, data_dir), rules.VOLUME_RULES)


def check_mart_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality rules for shares, the municipal mart and the reconciliation."""
    return _check_rules(open_model(spark, data_dir), rules.MART_RULES)


def exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw price and seller rows as eligible or by their first exclusion reason."""
    model = open_model(spark, data_dir)
    prices = observations.parse_price_survey(model.raw.rows(PRICE_SURVEY))
    declarations = volumes.typed_declarations(model.raw.rows(SELLER_VOLUMES))
    return accounting.price_funnel(
        prices, model.surviving_prices, model.settings
    ).unionByName(
        accounting.declaration_funnel(
            volumes.mapped_declarations(declarations, model.product_rules),
            model.settings,
        )
    )


def registry_price_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check surveyed outlets against the current registry."""
    model = open_model(spark, data_dir)
    return accounting.crosscheck_registry(model.typed_prices, model.dim_outlet)


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product and seller key in the data or mappings as mapped, unmapped, unused or conflicting."""
    return mapping_audit.mapping_coverage(open_model(spark, data_dir))


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all batches, including partial loads, with their ledger entries and stored registry row counts."""
    batch = open_batch(spark, data_dir)
    return accounting.batch_audit(
        batch.history(OUTLET_REGISTRY), batch.ledger, batch.batch_id
    )
