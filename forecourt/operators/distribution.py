"""Exact and approximate distributions of a measure per group, and outlier fences."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from forecourt.operators.groups import SkewSplit
from forecourt.operators.joins import salted_lookup

SKETCH_ACCURACY = 20_000
HLL_PRECISION_BITS = 14

QUARTILES = {"p25": 0.25, "p75": 0.75}
IQR_MULTIPLIER = Decimal("1.5")


def describe(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute exact per-group statistics of ``value_col``, which must not contain nulls.

    Returns the keys with ``observations``, ``mean``, ``stddev`` (population), ``minimum``, ``maximum``, one
    column per entry of ``quantiles`` and one per entry of ``distinct`` (output name to counted column).
    Quantile p is the observed value at position ceil(p * n), never an interpolation.

    Rows are pre-aggregated into a histogram, so the quantile window processes one row per distinct value
    regardless of group size. Distinct counts are computed in the same pass as extra grouping sets and
    enter the window as a single row with a null value. Input that is already partitioned by ``keys`` is
    not shuffled again.
    """
    distinct = distinct or {}
    value_window = Window.partitionBy(*keys).orderBy(asc_nulls_last(value_col))
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measure = col(value_col)
    weight = col("_weight")
    cumulative = _build_histogram(rows, keys, value_col, distinct).withColumns(
        {
            "_reached": F.sum(weight).over(running_window),
            "_size": F.sum(weight).over(group_window),
            # Compute moments about the minimum so that a constant group has a standard deviation of exactly 0.
            "_excess": (measure - first(measure).over(running_window)).cast("double"),
        }
    )
    shifted = col("_excess")
    observations = F.sum(weight)
    shifted_mean = F.sum(shifted * weight) / observations
    variance = (
        F.sum(shifted * shifted * weight) / observations - shifted_mean * shifted_mean
    )
    return cumulative.groupBy(*keys).agg(
        observations.alias("observations"),
        (F.min(measure).cast("double") + shifted_mean).alias("mean"),
        sqrt(greatest(variance, lit(0.0))).alias("stddev"),
        F.min(measure).alias("minimum"),
        F.max(measure).alias("maximum"),
        *(_quantile(value_col, p).alias(name) for name, p in quantiles.items()),
        *(F.sum(name).alias(name) for name in distinct),
    )


def _quantile(value_col: str, p: float) -> Column:
    fraction = Fraction(str(p))
    return F.min(
        when(
            expr(f"_reached * {fraction.denominator} >= _size * {fraction.numerator}"),
            col(value_col),
        )
    )


def _build_histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str, distinct: Mapping[str, str]
) -> DataFrame:
    weight = count("*").alias("_weight")
    if not distinct:
        return rows.groupBy(*keys, value_col).agg(weight)
    grouping_cols = [value_col, *distinct.values()]
    # Emulate grouping sets, because Spark loses track of the input partitioning across native ones.
    expanded = rows.withColumn("_set", explode(lit(list(range(len(grouping_cols))))))
    masked_cols = (
        when(col("_set") == index, col(name)).alias(name)
        for index, name in enumerate(grouping_cols)
    )
    counts = (
        expanded.select(*keys, *masked_cols).groupBy(*keys, *grouping_cols).agg(weight)
    )
    return counts.groupBy(*keys, value_col).agg(
        F.sum(when(isnotnull(value_col), col("_weight"))).alias("_weight"),
        *(count(source_col).alias(name) for name, source_col in distinct.items()),
    )


def describe_approx(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count ``observations`` and estimate quantiles and distinct counts with mergeable sketches, in one shuffle.

    Each quantile is an observed value with a rank error of at most n / ``SKETCH_ACCURACY``.
    """
    percentiles = percentile_approx(
        value_col, list(quantiles.values()), SKETCH_ACCURACY
    )
    return rows.groupBy(*keys).agg(
        count("*").alias("observations"),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        *(
            estimate_distinct(col(source_col)).alias(name)
            for name, source_col in (distinct or {}).items()
        ),
    )


def estimate_distinct(value: Column) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values, with a standard error of 0.8%."""
    # Hash the values first, because the HLL sketch ignores empty strings.
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, HLL_PRECISION_BITS))


def flag_outliers(
    rows: DataFrame,
    quartiles: DataFrame,
    keys: Sequence[str],
    value_col: str,
    iqr_multiplier: Decimal = IQR_MULTIPLIER,
) -> DataFrame:
    """Add each group's ``observations``, ``p25`` and ``p75`` from ``quartiles``, its fences and ``is_outlier``.

    The fences lie ``iqr_multiplier`` interquartile ranges beyond the quartiles; a value on a fence is not an outlier.
    """
    with_quartiles = salted_lookup(
        rows, quartiles.select(*keys, "observations", *QUARTILES), keys, "observations"
    )
    return _with_outlier_fences(with_quartiles, value_col, iqr_multiplier)


def flag_exact_outliers(
    groups: SkewSplit,
    keys: Sequence[str],
    value_col: str,
    iqr_multiplier: Decimal = IQR_MULTIPLIER,
) -> DataFrame:
    """Flag outliers like ``flag_outliers``, using each group's exact quartiles.

    Non-skewed groups are sorted within their existing partitions, which needs neither a shuffle nor a join.
    Skewed groups get their quartiles from a histogram, so their rows stay distributed across many tasks.
    """
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = groups.gathered.withColumns(
        {
            "_reached": row_number().over(value_window).cast("bigint"),
            "_size": count("*").over(group_window),
        }
    )
    quartiles = (
        _quantile(value_col, p).over(group_window).alias(name)
        for name, p in QUARTILES.items()
    )
    with_quartiles = ranked.select(
        *groups.gathered.columns, col("_size").alias("observations"), *quartiles
    )
    skewed = flag_outliers(
        groups.crowded,
        describe(groups.crowded, keys, value_col, QUARTILES),
        keys,
        value_col,
        iqr_multiplier,
    )
    return _with_outlier_fences(with_quartiles, value_col, iqr_multiplier).unionByName(
        skewed
    )


def _with_outlier_fences(
    rows: DataFrame, value_col: str, iqr_multiplier: Decimal
) -> DataFrame:
    p25, p75 = col("p25"), col("p75")
    margin = (p75 - p25) * lit(iqr_multiplier)
    with_fences = rows.withColumns(
        {"lower_fence": p25 - margin, "upper_fence": p75 + margin}
    )
    return with_fences.withColumn(
        "is_outlier", ~col(value_col).between(col("lower_fence"), col("upper_fence"))
    )
