"""Market share and concentration metrics at any grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    min_by,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

from forecourt.functions.ratios import roundable_share_pct
from forecourt.functions.squares import (
    terms_to_double,
    terms_greater_equal,
    nudge_down,
    square_terms,
    to_abs_thousandths,
)
from forecourt.operators.ranking import top_n


def compute_market_totals(
    volumes: DataFrame, market_keys: Sequence[str], measure: str
) -> DataFrame:
    """Return one row per market with the ``total`` of ``measure``."""
    return volumes.groupBy(*market_keys).agg(F.sum(measure).alias("total"))


def get_top_entities(
    volumes: DataFrame,
    market_keys: Sequence[str],
    entity_keys: Sequence[str],
    measure: str,
    n: int,
) -> DataFrame:
    """Return each market's ``n`` largest entities, with their rank in ``place`` and the whole market's ``total``.

    ``volumes`` has one row per market and entity. Ties are broken by ``entity_keys`` in ascending order.
    """
    top_entities = top_n(volumes, market_keys, [desc(measure), *entity_keys], n)
    return top_entities.join(
        compute_market_totals(volumes, market_keys, measure), list(market_keys)
    )


def compute_concentration(
    volumes: DataFrame, market_keys: Sequence[str], entity_key: str, measure: str
) -> DataFrame:
    """Compute market concentration metrics from one positive ``measure`` per market and entity.

    Returns the market keys with ``participants``, ``total``, ``hhi`` (the Herfindahl-Hirschman index: the
    sum of squared percentage shares), ``top3_share_pct``, ``leader`` and ``leader_share_pct``. Only partial
    sums and each task's three largest rows are shuffled, so large markets do not cause skew.

    For integers and decimals with a scale of up to 3, results are unrounded doubles, and comparing or rounding them
    gives the same answer as the exact fractions would, at any magnitude. Any other measure is treated as a double.
    """
    value = col(measure)
    data_type = volumes.schema[measure].dataType
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale <= 3
    ):
        sum_squares = array(
            [F.sum(term) for term in square_terms(to_abs_thousandths(value))]
        )
        with_hhi = _with_exact_hhi
        share_pct = roundable_share_pct
    else:
        sum_squares = F.sum(F.pow(value, 2))
        with_hhi = _with_floating_hhi
        share_pct = _floating_share
    aggregates = (
        count("*").alias("participants"),
        F.sum(value).alias("total"),
        sum_squares.alias("_squares"),
    )
    market_stats = with_hhi(volumes.groupBy(*market_keys).agg(*aggregates)).select(
        *market_keys, "participants", "total", "hhi"
    )
    top3_stats = (
        top_n(volumes, market_keys, [value.desc(), entity_key], 3)
        .groupBy(*market_keys)
        .agg(
            F.sum(value).alias("_top3"),
            F.max(value).alias("_largest"),
            min_by(entity_key, "place").alias("leader"),
        )
    )
    return market_stats.join(top3_stats, list(market_keys)).select(
        *market_stats.columns,
        share_pct("_top3", "total").alias("top3_share_pct"),
        "leader",
        share_pct("_largest", "total").alias("leader_share_pct"),
    )


def _floating_share(part: str, total: str) -> Column:
    return col(part).cast("double") / col(total) * 100


def _with_floating_hhi(sums: DataFrame) -> DataFrame:
    """Add the HHI using double arithmetic, rounded to remove floating-point noise."""
    return sums.withColumn(
        "hhi", F.round(col("_squares") / F.pow("total", 2) * 10_000, 8)
    )


def _with_exact_hhi(sums: DataFrame) -> DataFrame:
    """Add the HHI as a double on the same side of the nearest multiple of 0.5 as the exact value.

    Multiples of 0.5 cover every integer threshold and every boundary for rounding to an integer.
    """
    total_terms = square_terms(to_abs_thousandths(col("total")))
    sum_squares, total_squared = (
        [col(name)[index] for index in range(len(total_terms))]
        for name in ("_squares", "_total")
    )
    estimate = greatest(
        terms_to_double(sum_squares) * 10_000 / terms_to_double(total_squared),
        10_000 / col("participants"),
    )
    hhi = col("hhi")
    half_units = F.round(col("hhi") * 2).cast("smallint")
    meets_threshold = terms_greater_equal(
        [term * 20_000 for term in sum_squares],
        [term * half_units for term in total_squared],
    )
    return (
        sums.withColumn("_total", array(total_terms))
        .withColumn("hhi", least(estimate, lit(10_000.0)))
        .withColumn(
            "hhi",
            when(meets_threshold, greatest(hhi, half_units / 2)).otherwise(
                least(hhi, nudge_down(half_units / 2))
            ),
        )
    )
