"""Lookup joins and unions."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, desc, expr, lit

from forecourt.runtime import scratch
from forecourt.runtime.workload import enable_shuffle_reuse, fits_broadcast

ROWS_PER_SALT = 10_000
SALTED_KEYS = 1000
DIMENSION_COPIES = 64


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table``, which has one row per key, using null-safe equality.

    There is no broadcast hint: Spark broadcasts the table when its size is under the session's threshold
    and shuffles otherwise. In a shuffle join, adaptive execution can split a hot key only if both
    sides come straight from an exchange, which a table just aggregated on ``keys`` does not.
    Null-safe join keys force that exchange.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def dimension_lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a ``lookup_join`` from ``rows``, which may have hot keys, to a much smaller derived dimension.

    Unless Spark's size estimate already allows a broadcast, the dimension is materialized to get its actual size.
    If it is still too large, the keys of ``rows`` are counted. The referenced dimension rows often fit a broadcast;
    if not, only those with hot keys are replicated. A stream cannot be counted, so for streaming input the whole
    dimension is replicated ``DIMENSION_COPIES`` times and each row is salted by a hash of its values.
    """
    if fits_broadcast(dimension):
        return lookup_join(rows, dimension, keys)
    materialized = scratch.materialize(dimension)
    if fits_broadcast(materialized):
        return lookup_join(rows, materialized, keys)
    if not rows.isStreaming:
        key_counts = rows.groupBy(*keys).agg(count("*").alias("_size"))
        key_lookup = scratch.materialize(
            lookup_join(key_counts, materialized.withColumn("_known", lit(True)), keys)
        )
        # The number of unmatched keys, such as misspelt names, grows with the input. They matter only if they are hot.
        matched = scratch.materialize(
            key_lookup.filter("_known").select(*materialized.columns)
        )
        if fits_broadcast(matched):
            return lookup_join(rows, matched, keys)
        return salted_lookup(rows, key_lookup.drop("_known"), keys, "_size").drop(
            "_size"
        )
    replicated = materialized.withColumn(
        "_salt", expr(f"explode(sequence(0, {DIMENSION_COPIES - 1}))")
    )
    salted = rows.withColumn("_salt", expr(f"pmod(hash(*), {DIMENSION_COPIES})"))
    return lookup_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def salted_lookup(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Run a salted ``lookup_join`` to ``groups``, an aggregate of ``rows`` with row counts in the ``size`` column.

    A large group's aggregate is replicated once per ``ROWS_PER_SALT`` rows. Each input row is salted by a hash of
    its values and partition id, which is stable across retries. To assign salts, the keys of the ``SALTED_KEYS``
    largest groups are broadcast. Any other group holds under 0.1% of the rows and uses salt 0.
    """
    groups = enable_shuffle_reuse(groups).withColumn(
        "_salts", ceil(col(size) / ROWS_PER_SALT)
    )
    hot_keys = (
        groups.filter("_salts > 1")
        .select(*keys, "_salts")
        .orderBy(desc("_salts"), *keys)
        .limit(SALTED_KEYS)
    )
    salt = expr("if(_salts IS NULL, 0, pmod(hash(*, spark_partition_id()), _salts))")
    salted = (
        lookup_join(rows, broadcast(hot_keys), keys)
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    replicated = groups.withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    ).drop("_salts")
    return lookup_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def attach_group_stats(
    rows: DataFrame, keys: Sequence[str], **stats: Column
) -> DataFrame:
    """Add group-level aggregates to each row, avoiding the single task per group that a window would need."""
    groups = rows.groupBy(*keys).agg(
        count("*").alias("_size"), *(stat.alias(name) for name, stat in stats.items())
    )
    return salted_lookup(rows, groups, keys, "_size").drop("_size")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
