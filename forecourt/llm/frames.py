"""DataFrame helpers shared by several operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

from forecourt.operators.components import MAX_EDGES_IN_MEMORY, connected_components
from forecourt.operators.joins import lookup_join
from forecourt.runtime import scratch

_HASH_BIN_BITS = 12
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def wrap_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct so that ``temp_cols`` can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items())
    )


def unwrap_rows(rows: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``output_cols``, replacing input columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: column.alias(name) for name, column in output_cols.items()}
        ).values()
    )


def digest(*columns: str | Column) -> Column:
    """Return a 128-bit hash as a struct. A 64-bit hash would have collisions at ten billion distinct values."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def materialize_with_cleanup(rows: DataFrame) -> DataFrame:
    """Run ``scratch.materialize`` and have Spark delete this step's shuffle files immediately.

    The files are not needed once the result is stored. They would otherwise remain until the next garbage
    collection and accumulate on executor disks during a long job.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def find_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` on the largest partitions that fit in memory, which saves most iterations."""
    materialized = scratch.materialize(edges)
    return connected_components(
        materialized.coalesce(
            max(1, math.ceil(materialized.count() / MAX_EDGES_IN_MEMORY))
        )
    )


def hash_bin(hash_col: str) -> Column:
    """Return range bins for ``with_exclusive_prefix_sum`` when rows are ordered by a 64-bit hash."""
    return shiftright(hash_col, 64 - _HASH_BIN_BITS)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    bins: Column,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over preceding rows with the same ``keys``, sorted by ``order_by``.

    ``bins`` splits the sort order into consecutive ranges. Rows are sorted only within their bin and joined to the
    total of the preceding bins, so even a skewed key is spread over many tasks. ``rows`` is read twice.
    """

    def exclusive_sum(amount: Column, window: Window) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    binned = rows.withColumn("_bin", bins)
    bin_totals = binned.groupBy(*keys, "_bin").agg(F.sum(value).alias("_base"))
    offsets = bin_totals.withColumn(
        "_base", exclusive_sum(col("_base"), Window.partitionBy(*keys).orderBy("_bin"))
    )
    local_sums = binned.withColumn(
        name, exclusive_sum(value, Window.partitionBy(*keys, "_bin").orderBy(*order_by))
    )
    return (
        lookup_join(local_sums, offsets, [*keys, "_bin"])
        .withColumn(name, col(name) + col("_base"))
        .drop("_bin", "_base")
    )
