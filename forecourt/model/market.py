"""Wholesale market structure. A market is a combination of month, state and product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from forecourt.functions.ratios import to_cubic_metres, share_pct
from forecourt.model import labels
from forecourt.model.prices import MARKET_KEY
from forecourt.operators import shares
from forecourt.operators.ranking import rank_by_measure
from forecourt.runtime.workload import repartition_for_memory

LITRES_TYPE = "decimal(30,3)"

# Inclusive lower HHI bounds for moderately and highly concentrated markets.
MODERATE_HHI = 1500
HIGH_HHI = 2500


def declared_totals(declarations: DataFrame) -> DataFrame:
    """Aggregate dated declarations by market, source product and seller name variant.

    Balances, duplicate counts and seller names are all derived from this result, so the feed is parsed only once for
    them. All measures except ``rows`` include only eligible declarations.
    """
    return (
        declarations.filter("month_start IS NOT NULL")
        .groupBy(*MARKET_KEY, "source_product", "seller_key", "seller")
        .agg(
            count("*").alias("rows"),
            count_if("eligible").alias("eligible_rows"),
            *_eligible_aggregates(),
        )
    )


def seller_balances(totals: DataFrame) -> DataFrame:
    """Roll up ``declared_totals`` to each seller's net volume and adjustment count per market.

    Duplicate declarations are summed rather than dropped, and zero or negative balances are kept.
    """
    return _sum_by_keys(
        totals, [*MARKET_KEY, "seller_key"], "net_litres", "negative_rows"
    ).filter("net_litres IS NOT NULL")


def aggregate_streaming_balances(declarations: DataFrame) -> DataFrame:
    """Compute ``seller_balances`` directly from declarations, in the single aggregation a streaming query allows."""
    main_declarations = declarations.filter("is_main AND month_start IS NOT NULL")
    return (
        main_declarations.groupBy(*MARKET_KEY, "seller_key")
        .agg(*_eligible_aggregates())
        .filter("net_litres IS NOT NULL")
    )


def _eligible_aggregates() -> list[Column]:
    # Aggregate conditionally: an eligibility filter would be pushed down below the casts and parse every column twice.
    return [
        expr("sum(volume_litres) FILTER (WHERE eligible) AS net_litres"),
        expr("count_if(eligible AND is_negative) AS negative_rows"),
    ]


def _sum_by_keys(df: DataFrame, keys: list[str], *measures: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).cast(df.schema[name].dataType).alias(name) for name in measures)
    )


def with_companies(df: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """Add ``company``, ``seller_group`` and ``is_mapped`` by joining the seller dimension on ``seller_key``."""
    return df.join(
        seller_dim.select("seller_key", "company", "seller_group", "is_mapped"),
        "seller_key",
        "left",
    )


def seller_net_volume(totals: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """Build the seller fact table: balances with company attributes, adjustment counts and duplicate counts."""
    group_keys = [*MARKET_KEY, "seller_key"]
    measures = ["net_litres", "negative_rows"]
    # A seller has one row per source product and name variant in a market, so both aggregations can share one shuffle.
    partitioned_totals = repartition_for_memory(totals, *group_keys)
    source_product_totals = _sum_by_keys(
        partitioned_totals,
        [*group_keys, "source_product"],
        "rows",
        "eligible_rows",
        *measures,
    )
    with_duplicate_counts = source_product_totals.withColumn(
        "repeated_rows", expr("if(rows > 1, eligible_rows, 0)")
    )
    balances = _sum_by_keys(
        with_duplicate_counts, group_keys, *measures, "repeated_rows"
    ).filter("net_litres IS NOT NULL")
    return with_companies(balances, seller_dim).select(
        *MARKET_KEY,
        "seller_key",
        "company",
        "seller_group",
        "is_mapped",
        "net_litres",
        to_cubic_metres("net_litres").alias("net_m3"),
        "negative_rows",
        "repeated_rows",
    )


def filter_positive_balances(balances: DataFrame) -> DataFrame:
    """Filter to positive balances, the only ones included in market shares."""
    return balances.filter("net_litres > 0")


def seller_share_rank(balances: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """Compute each seller's share and rank within its market, based on positive balances."""
    positive_balances = filter_positive_balances(balances).select(
        *MARKET_KEY, "seller_key", "net_litres"
    )
    ranked = rank_by_measure(positive_balances, MARKET_KEY, "net_litres", "seller_key")
    return with_companies(ranked, seller_dim).select(
        *MARKET_KEY,
        "seller_key",
        "company",
        "net_litres",
        col("total").cast(LITRES_TYPE).alias("positive_litres"),
        share_pct("net_litres", "total").alias("share_pct"),
        "place",
    )


def concentration_band(hhi_col: str = "hhi") -> Column:
    """Map an HHI to its concentration band. A value exactly on a threshold belongs to the higher band."""
    hhi = col(hhi_col)
    return (
        when(hhi < MODERATE_HHI, labels.LOW_CONCENTRATION)
        .when(hhi < HIGH_HHI, labels.MODERATE_CONCENTRATION)
        .when(hhi >= HIGH_HHI, labels.HIGH_CONCENTRATION)
    )


def compute_seller_concentration(balances: DataFrame) -> DataFrame:
    """Compute concentration metrics across seller keys for each market with a positive balance."""
    return shares.compute_concentration(
        filter_positive_balances(balances), MARKET_KEY, "seller_key", "net_litres"
    ).select(
        *MARKET_KEY,
        col("participants").alias("sellers"),
        col("total").cast(LITRES_TYPE).alias("positive_litres"),
        "hhi",
        "top3_share_pct",
        col("leader").alias("leader_key"),
        "leader_share_pct",
        concentration_band().alias("band"),
    )


def market_concentration(balances: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """Build the concentration fact table, including the leading seller's company name."""
    companies = seller_dim.selectExpr("seller_key AS leader_key", "company AS leader")
    return (
        compute_seller_concentration(balances)
        .join(companies, "leader_key", "left")
        .select(
            *MARKET_KEY,
            "sellers",
            "hhi",
            "top3_share_pct",
            "leader",
            "leader_share_pct",
            "band",
        )
    )


def compute_market_totals(balances: DataFrame) -> DataFrame:
    """Compute each market's net volume, positive volume, count of sellers with a positive balance and adjustment count."""
    return balances.groupBy(*MARKET_KEY).agg(
        F.sum("net_litres").cast(LITRES_TYPE).alias("net_litres"),
        expr("sum(greatest(net_litres, 0))").cast(LITRES_TYPE).alias("positive_litres"),
        expr("count_if(net_litres > 0)").alias("positive_sellers"),
        F.sum("negative_rows").alias("negative_rows"),
    )
