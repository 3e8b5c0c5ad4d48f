"""Transformations for the registry of licensed outlets. Each batch contains a full snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, trim

from forecourt.functions.dates import parse_day
from forecourt.functions.identifiers import (
    clean_tax_id,
    is_state,
    is_tax_id,
    concat_key,
    surrogate_key,
)
from forecourt.functions.ratios import percent
from forecourt.functions.text import fold, min_non_empty
from forecourt.model import labels
from forecourt.operators.joins import attach_group_stats
from forecourt.operators.repeats import flag_duplicates

OUTLET_ATTRIBUTES = ("legal_name", "state", "municipality", "brand")


def parse_registry(outlet_registry: DataFrame) -> DataFrame:
    """Parse registry rows from any batch. The source has no snapshot date, so the ingestion date is used."""
    return outlet_registry.select(
        col("lote_id").alias("batch_id"),
        col("data_ingestao").cast("date").alias("snapshot_date"),
        clean_tax_id("cnpj").alias("tax_id"),
        trim("codigoisimp").alias("registry_code"),
        trim("autorizacao").alias("permit"),
        trim("razaosocial").alias("legal_name"),
        trim("endereco").alias("address"),
        trim("bairro").alias("district"),
        trim("cep").alias("postcode"),
        fold("uf").alias("state"),
        trim("municipio").alias("municipality"),
        coalesce(trim("bandeira"), lit(labels.UNKNOWN_BRAND)).alias("brand"),
        parse_day("datapublicacao").alias("published_on"),
        parse_day("datavinculacao").alias("linked_on"),
    ).withColumn("tax_id_valid", is_tax_id("tax_id"))


def conform(snapshot: DataFrame) -> DataFrame:
    """Add a surrogate key on tax id, state and brand to one parsed snapshot, and flag duplicate keys."""
    keyed = snapshot.withColumn("row_key", concat_key("tax_id", "state", "brand"))
    return flag_duplicates(keyed, ["row_key"]).withColumn(
        "row_key", surrogate_key("row_key")
    )


def deduplicate_outlets(
    records: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid tax id and ``group_cols``, with the minimum non-empty value of each attribute."""
    return (
        records.filter("tax_id_valid")
        .groupBy(*group_cols, "tax_id")
        .agg(
            *(min_non_empty(name).alias(name) for name in OUTLET_ATTRIBUTES),
            F.max("snapshot_date").alias("snapshot_date"),
        )
    )


def brand_network_share(snapshot: DataFrame) -> DataFrame:
    """Compute each brand's outlet count and share per state. An outlet listed under two brands counts twice."""
    brand_counts = (
        snapshot.filter(is_state("state"))
        .groupBy("snapshot_date", "state", "brand")
        .agg(count_distinct("tax_id").alias("outlets"))
    )
    with_state_totals = attach_group_stats(
        brand_counts, ["snapshot_date", "state"], state_outlets=F.sum("outlets")
    )
    return with_state_totals.withColumn(
        "share_pct", percent("outlets", "state_outlets")
    )
