"""Retail price fact tables, built from eligible observations. All statistics include outliers.

The municipal facts also accept the output of ``select_municipal_columns`` partitioned by ``MUNICIPAL_YEAR_KEY``,
in which case they share that single shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, stddev_pop

from forecourt.functions.dates import calendar_columns
from forecourt.functions.identifiers import surrogate_key
from forecourt.functions.numbers import AMOUNT_TYPE
from forecourt.functions.ratios import ratio
from forecourt.functions.statistics import short_series_median
from forecourt.model.observations import NATURAL_KEY
from forecourt.model.settings import ModelSettings
from forecourt.operators.distribution import (
    QUARTILES,
    describe,
    describe_approx,
    flag_exact_outliers,
    flag_outliers,
)
from forecourt.operators.groups import SkewSplit, split_by_skew
from forecourt.operators.joins import lookup_join, union_by_name
from forecourt.runtime.workload import enable_shuffle_reuse, repartition_for_memory

MARKET_KEY = ("month_start", "state", "product")
MUNICIPAL_YEAR_KEY = ("code", "product", "year")
MUNICIPAL_WEEK_KEY = ("code", "state", "product", "year", "week_start")

PRICE_QUANTILES = {"p10_price": 0.1, "median_price": 0.5, "p90_price": 0.9}

_SPREAD_EXPR = f"CAST(p90_price - p10_price AS {AMOUNT_TYPE}) AS spread"
_FENCE_EXPRS = (
    "p25 AS p25_price",
    "p75 AS p75_price",
    "CAST(lower_fence AS decimal(24,4)) AS lower_fence",
    "CAST(upper_fence AS decimal(24,4)) AS upper_fence",
)


def with_calendar(observations: DataFrame) -> DataFrame:
    """Add year, month and week columns derived from ``obs_date``."""
    return observations.withColumns(calendar_columns("obs_date"))


def select_municipal_columns(eligible: DataFrame) -> DataFrame:
    """Select only the columns needed for weekly prices, annual prices and outlier detection."""
    return with_calendar(eligible).select(
        *MUNICIPAL_YEAR_KEY, "state", *NATURAL_KEY, "price"
    )


def aggregate_weekly(eligible: DataFrame | SkewSplit) -> DataFrame:
    """Aggregate price level and dispersion per municipality, product and week. Weeks are split at year boundaries."""
    if isinstance(eligible, SkewSplit):
        with_week = eligible.gathered.withColumn(
            "week_start", calendar_columns("obs_date")["week_start"]
        )
        return _compute_weekly_stats(with_week).unionByName(
            aggregate_weekly(eligible.crowded)
        )
    # A group covers at most seven days of one municipality's outlets, so map-side aggregation barely reduces it.
    # Rows from the same outlet visit are co-located, so they compress well regardless of the partition count.
    observations = with_calendar(eligible).select(
        "code", "state", "tax_id", "year", "week_start", "product", "price"
    )
    return _compute_weekly_stats(
        repartition_for_memory(observations, "code", "week_start")
    )


def _compute_weekly_stats(observations: DataFrame) -> DataFrame:
    stats = describe(
        observations,
        MUNICIPAL_WEEK_KEY,
        "price",
        PRICE_QUANTILES,
        {"outlets": "tax_id"},
    )
    return stats.selectExpr(
        *MUNICIPAL_WEEK_KEY,
        "weekofyear(week_start) AS iso_week",
        "observations",
        "outlets",
        "median_price",
        "mean AS mean_price",
        "p10_price",
        "p90_price",
        "minimum AS min_price",
        "maximum AS max_price",
        "stddev AS price_stddev",
        _SPREAD_EXPR,
        f"CAST(maximum - minimum AS {AMOUNT_TYPE}) AS price_range",
    )


def aggregate_annual(
    weekly_prices: DataFrame, eligible: DataFrame | SkewSplit, settings: ModelSettings
) -> DataFrame:
    """Roll up weekly medians to annual municipal prices and compare each with its state's median municipal price.

    Weeks are weighted equally, regardless of their observation counts. Distinct outlets are counted from the
    observations, since most outlets appear in many weeks.
    """
    annual_stats = weekly_prices.groupBy("code", "state", "product", "year").agg(
        short_series_median("median_price").alias("median_price"),
        ratio(F.sum("median_price"), count("*")).alias("mean_price"),
        stddev_pop("median_price").alias("price_stddev"),
        ratio(F.sum("spread"), count("*")).alias("mean_spread"),
        count("*").alias("weeks"),
        F.sum("observations").alias("observations"),
    )
    annual_stats = enable_shuffle_reuse(annual_stats)
    subsets = eligible if isinstance(eligible, SkewSplit) else [with_calendar(eligible)]
    distinct_outlets = count_distinct("tax_id").alias("outlets")
    outlet_counts = union_by_name(
        subset.groupBy(*MUNICIPAL_YEAR_KEY).agg(distinct_outlets) for subset in subsets
    )
    state_year_key = ["state", "product", "year"]
    state_medians = describe(
        annual_stats, state_year_key, "median_price", {"state_median": 0.5}
    ).select(*state_year_key, "state_median")
    return lookup_join(
        lookup_join(annual_stats, outlet_counts, MUNICIPAL_YEAR_KEY),
        state_medians,
        state_year_key,
    ).withColumns(
        {
            "relative_price": ratio("median_price", "state_median"),
            "enough_coverage": (col("outlets") >= settings.min_outlets)
            & (col("weeks") >= settings.min_weeks),
        }
    )


def aggregate_state_month(eligible: DataFrame) -> DataFrame:
    """Aggregate prices and coverage per state, month and main product directly from the observations."""
    distinct_counts = {"outlets": "tax_id", "municipalities": "code"}
    stats = describe(
        with_calendar(eligible.filter("is_main")),
        MARKET_KEY,
        "price",
        PRICE_QUANTILES,
        distinct_counts,
    )
    return stats.selectExpr(
        *MARKET_KEY,
        "observations",
        *distinct_counts,
        "median_price",
        "mean AS mean_price",
        "p10_price",
        "p90_price",
        _SPREAD_EXPR,
    )


def aggregate_state_month_approx(eligible: DataFrame) -> DataFrame:
    """Approximate the quantiles and outlet counts of ``aggregate_state_month`` with sketches, for very large inputs."""
    main_product_prices = with_calendar(eligible.filter("is_main"))
    stats = describe_approx(
        main_product_prices, MARKET_KEY, "price", PRICE_QUANTILES, {"outlets": "tax_id"}
    )
    return stats.selectExpr(
        *MARKET_KEY, "observations", "outlets", *PRICE_QUANTILES, _SPREAD_EXPR
    )


def flag_price_outliers(eligible: DataFrame | SkewSplit) -> DataFrame:
    """Return every observation with an outlier flag and the IQR fences for its municipality, product and year."""
    skew_split = (
        eligible
        if isinstance(eligible, SkewSplit)
        else split_by_skew(with_calendar(eligible), MUNICIPAL_YEAR_KEY)
    )
    flagged = flag_exact_outliers(skew_split, MUNICIPAL_YEAR_KEY, "price")
    return flagged.withColumn("row_key", surrogate_key(*NATURAL_KEY)).selectExpr(
        "row_key",
        "code",
        "product",
        "tax_id",
        "obs_date",
        "price",
        *_FENCE_EXPRS,
        "is_outlier",
    )


def compute_fences_approx(eligible: DataFrame) -> DataFrame:
    """Compute IQR fences from approximate quartiles, with an exact count of the prices outside them."""
    observations = with_calendar(eligible)
    quartiles = describe_approx(observations, MUNICIPAL_YEAR_KEY, "price", QUARTILES)
    histogram = observations.groupBy(*MUNICIPAL_YEAR_KEY, "price").count()
    return (
        flag_outliers(histogram, quartiles, MUNICIPAL_YEAR_KEY, "price")
        .groupBy(
            *MUNICIPAL_YEAR_KEY,
            "observations",
            *QUARTILES,
            "lower_fence",
            "upper_fence",
        )
        .agg(expr("sum(if(is_outlier, count, 0)) AS outliers"))
        .selectExpr(*MUNICIPAL_YEAR_KEY, "observations", *_FENCE_EXPRS, "outliers")
    )
