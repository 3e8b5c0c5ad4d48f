"""Skew-aware partitioning by group key, so that multiple per-group operations can share one shuffle."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc

from forecourt.operators.joins import SALTED_KEYS, lookup_join
from forecourt.runtime.workload import repartition_for_memory

# Groups above this row count are treated as skewed and are not assigned to a single task.
CROWDED_ROWS = 250_000


class SkewSplit(NamedTuple):
    """A table split into non-skewed groups partitioned by key (``gathered``) and skewed groups (``crowded``)."""

    gathered: DataFrame
    crowded: DataFrame


def split_by_skew(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None = None
) -> SkewSplit:
    """Shuffle non-skewed groups into small partitions. Rows with hot keys keep their existing partitioning."""
    hot_keys = broadcast(find_hot_keys(rows, keys) if hot_keys is None else hot_keys)
    non_skewed = lookup_join(rows, hot_keys, keys, "left_anti")
    return SkewSplit(
        repartition_for_memory(non_skewed, *keys),
        lookup_join(rows, hot_keys, keys, "left_semi"),
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of the largest groups with more than ``CROWDED_ROWS`` rows.

    At most ``SALTED_KEYS`` keys are returned; any group beyond that limit holds under 0.1% of the rows.
    """
    key_counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_size"))
        .filter(col("_size") > CROWDED_ROWS)
    )
    return key_counts.orderBy(desc("_size"), *keys).limit(SALTED_KEYS).select(*keys)
