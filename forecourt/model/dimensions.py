"""Conformed dimensions. Conflicts resolve to the minimum non-empty value, so results do not depend on row order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    isnotnull,
    lit,
    month,
    quarter,
    sort_array,
    weekofyear,
    year,
    zeroifnull,
)

from forecourt.functions.dates import half_year
from forecourt.functions.identifiers import is_municipality_code, is_state
from forecourt.functions.text import fold, name_key, min_non_empty
from forecourt.model import labels
from forecourt.model.observations import with_municipality_code
from forecourt.model.settings import ModelSettings
from forecourt.operators.joins import union_by_name


def build_calendar_dim(observations: DataFrame, settings: ModelSettings) -> DataFrame:
    """Return one row per day of the analysis years, with its price observation count."""
    first_day = date(settings.first_year, 1, 1)
    day_count = (date(settings.last_year, 12, 31) - first_day).days + 1
    days = observations.sparkSession.range(day_count, numPartitions=1).select(
        date_add(lit(first_day.isoformat()), col("id").cast("int")).alias(
            "calendar_date"
        )
    )
    daily_counts = observations.groupBy(col("obs_date").alias("calendar_date")).count()
    return days.join(daily_counts, "calendar_date", "left").select(
        "calendar_date",
        year("calendar_date").alias("year"),
        month("calendar_date").alias("month"),
        weekofyear("calendar_date").alias("iso_week"),
        quarter("calendar_date").alias("quarter"),
        half_year("calendar_date").alias("half_year"),
        zeroifnull("count").alias("price_rows"),
    )


def municipalities(sales: DataFrame) -> DataFrame:
    """Return one row per well-formed municipality code and state. Only the municipal sales feed has these codes."""
    name = min_non_empty("municipality")
    return (
        sales.filter(is_municipality_code("code"))
        .groupBy("code", "state")
        .agg(
            name.alias("municipality"),
            fold(name).alias("folded_name"),
            min_non_empty("region").alias("region"),
        )
    )


def build_state_dim(
    municipality_dim: DataFrame, observations: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Return one row per two-letter state code in any measure feed, with its region from municipal sales if available."""
    source_states = union_by_name(
        [
            municipality_dim.select("state", "region"),
            observations.select("state"),
            declarations.filter("month_start IS NOT NULL").select("state"),
        ]
    )
    return (
        source_states.distinct()
        .filter(is_state("state"))
        .groupBy("state")
        .agg(F.min("region").alias("region"))
    )


def build_product_dim(product_rules: DataFrame) -> DataFrame:
    """Return one row per conformed product. ``is_main`` is true if any of the product's rules sets it."""
    return product_rules.groupBy("product").agg(
        min_non_empty("family").alias("family"),
        min_non_empty("recon_group").alias("recon_group"),
        array_join(sort_array(collect_set("compatibility")), " | ").alias(
            "compatibilities"
        ),
        bool_or("is_main").alias("is_main"),
    )


def build_seller_dim(declarations: DataFrame, seller_rules: DataFrame) -> DataFrame:
    """Return one row per seller with a dated declaration.

    For unmapped sellers, ``company`` defaults to the seller name and ``seller_group`` to the unclassified label.
    """
    seller_activity = (
        declarations.groupBy("seller")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
        )
        .filter("first_month IS NOT NULL")
        # Key normalization and string minimums are expensive, so compute them per distinct name rather than per row.
        .groupBy(name_key("seller").alias("seller_key"))
        .agg(
            F.min("seller").alias("seller"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )
    )
    return seller_activity.join(seller_rules, "seller_key", "left").select(
        *seller_activity.columns,
        coalesce("company", "seller").alias("company"),
        coalesce("seller_group", lit(labels.UNCLASSIFIED_GROUP)).alias("seller_group"),
        "rule_source",
        "valid_from",
        "valid_to",
        isnotnull("rule_source").alias("is_mapped"),
    )


def build_brand_dim(snapshot: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the distinct retail brand names in the registry or the price survey, including spelling variants."""
    return (
        snapshot.select("brand")
        .unionByName(observations.select("brand"))
        .fillna(labels.UNKNOWN_BRAND)
        .distinct()
        .withColumn("unbranded", fold("brand") == labels.UNBRANDED)
    )


def municipality_match_audit(
    observations: DataFrame, municipality_dim: DataFrame
) -> DataFrame:
    """Return the match result and observation count for each municipality name variant in the price survey."""
    name_variants = observations.groupBy("state", "municipality").agg(
        count("*").alias("observations"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    return with_municipality_code(name_variants, municipality_dim).select(
        "state",
        "municipality",
        fold("municipality").alias("folded_name"),
        "code",
        isnotnull("code").alias("matched"),
        "observations",
        "first_date",
        "last_date",
    )
