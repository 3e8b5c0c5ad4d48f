"""Row reconciliation: exclusions from the fact tables, mismatches between feeds, and batch audits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    year,
    zeroifnull,
)

from forecourt.functions.identifiers import is_tax_id
from forecourt.functions.text import fold
from forecourt.model import labels, observations
from forecourt.model.settings import ModelSettings
from forecourt.sources.feeds import (
    BATCH_ID,
    LOADED_AT,
    PRICE_SURVEY,
    SELLER_VOLUMES,
    SOURCE_FILE,
)


def _first_matching_outcome(outcomes: Mapping[str, Column], default: str) -> Column:
    return coalesce(
        *(when(condition, name) for name, condition in outcomes.items()), lit(default)
    )


def _period_outcomes(date_column: str, settings: ModelSettings) -> dict[str, Column]:
    return {
        "undated": isnull(date_column),
        "out_of_range": ~settings.covers(year(date_column)),
    }


def price_funnel(
    parsed_df: DataFrame, deduplicated_df: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Count price rows by source file and outcome: eligible for the fact tables, or the reason for exclusion.

    ``parsed_df`` contains every raw row. Superseded rows are never materialized: their count is the number of rows
    in the period minus the number left after deduplication.
    """
    validation_outcome = _first_matching_outcome(
        {
            "invalid_price": ~observations.has_valid_price(),
            "unresolved_municipality": isnull("code"),
            "unmapped_product": col("product") == labels.UNMAPPED_PRODUCT,
        },
        "eligible",
    )
    period_outcome = _first_matching_outcome(
        _period_outcomes("obs_date", settings), "superseded"
    ).alias("outcome")
    period_counts = (
        parsed_df.groupBy("source_file", "obs_date")
        .count()
        .select("source_file", period_outcome, "count")
    )
    validation_counts = deduplicated_df.groupBy(
        "source_file", validation_outcome.alias("verdict")
    ).agg(count("*").alias("kept"))
    count_adjustments = validation_counts.selectExpr(
        "source_file",
        "stack(2, verdict, kept, 'superseded', -kept) AS (outcome, count)",
    )
    return (
        period_counts.unionByName(count_adjustments)
        .groupBy(lit(PRICE_SURVEY.table).alias("feed"), "source_file", "outcome")
        .agg(F.sum("count").alias("row_count"))
        .filter("row_count > 0")
    )


def declaration_funnel(mapped_df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Count declarations by source file and outcome: eligible for the fact tables, or the first reason for exclusion."""
    outcome = _first_matching_outcome(
        {
            **_period_outcomes("month_start", settings),
            "invalid_state": ~col("state_valid"),
            "blank_seller": col("seller_key") == "",
            "missing_volume": isnull("volume_litres"),
            "unmapped_product": col("product") == labels.UNMAPPED_PRODUCT,
            "secondary_product": ~col("is_main"),
        },
        "eligible",
    )
    return mapped_df.groupBy(
        lit(SELLER_VOLUMES.table).alias("feed"), "source_file", outcome.alias("outcome")
    ).agg(count("*").alias("row_count"))


def crosscheck_registry(prices: DataFrame, outlet_dim: DataFrame) -> DataFrame:
    """Compare each outlet's latest survey record with the registry.

    Flags unregistered outlets, state mismatches and brand mismatches.
    """
    observation_stats = prices.groupBy("tax_id", "state", "brand").agg(
        count("*").alias("observations"), F.max("obs_date").alias("last_date")
    )
    surveyed_outlets = observation_stats.groupBy("tax_id").agg(
        F.sum("observations").alias("observations"),
        F.max("last_date").alias("last_date"),
        expr(
            "min(struct(-unix_date(last_date), state, brand IS NULL, brand)) AS last_seen"
        ),
    )
    registered_outlets = outlet_dim.selectExpr(
        "tax_id", "state AS registry_state", "brand AS registry_brand", "TRUE AS listed"
    )

    def normalize_brand(column: str) -> Column:
        return when(~fold(column).isin("", labels.UNKNOWN_BRAND), fold(column))

    status = _first_matching_outcome(
        {
            "not_registered": isnull("listed"),
            "state_differs": fold("last_seen.state") != fold("registry_state"),
            "brand_differs": normalize_brand("last_seen.brand")
            != normalize_brand("registry_brand"),
        },
        "consistent",
    )
    return (
        surveyed_outlets.filter(is_tax_id("tax_id"))
        .join(registered_outlets, "tax_id", "left")
        .withColumn("status", status)
        .selectExpr(
            "tax_id",
            "observations",
            "last_date",
            "last_seen.state AS survey_state",
            "last_seen.brand AS survey_brand",
            "registry_state",
            "registry_brand",
            "status",
        )
    )


def batch_audit(
    raw_table: DataFrame, ledger: DataFrame, current_batch_id: str | None
) -> DataFrame:
    """Summarize every batch in the ledger or the table. Rows without a ledger entry indicate an interrupted load."""
    committed_batches = ledger.groupBy(BATCH_ID).agg(
        count_distinct("tabela").alias("ledger_tables"),
        F.max(LOADED_AT).alias("committed_at"),
    )
    stored_batches = raw_table.groupBy(BATCH_ID).agg(
        count("*").alias("stored_rows"),
        count_distinct(SOURCE_FILE).alias("source_files"),
        F.max(LOADED_AT).alias("stored_at"),
    )
    return committed_batches.join(stored_batches, BATCH_ID, "full").select(
        col(BATCH_ID).alias("batch_id"),
        isnotnull("ledger_tables").alias("is_committed"),
        col(BATCH_ID).eqNullSafe(current_batch_id).alias("is_current"),
        zeroifnull("ledger_tables").alias("ledger_tables"),
        coalesce("committed_at", "stored_at").cast("date").alias("load_date"),
        zeroifnull("stored_rows").alias("stored_rows"),
        zeroifnull("source_files").alias("source_files"),
    )
