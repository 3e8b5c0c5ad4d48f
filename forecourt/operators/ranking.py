"""Top-n selections and complete rankings within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from forecourt.functions import ColumnOrName
from forecourt.runtime import scratch


def top_n(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark applies the limit before the shuffle too, so a group contributes at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Keep the first row per key, sorting by ``order_by`` and then the remaining columns, ascending with nulls last."""
    return top_n(rows, keys, total_order(rows, keys, order_by), 1).drop("place")


def total_order(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> list[ColumnOrName]:
    """Extend ``order_by`` with all other non-key columns, so that only identical rows tie."""
    used_cols = {*keys, *(name for name in order_by if isinstance(name, str))}
    remaining_cols = [name for name in rows.columns if name not in used_cols]
    return [asc_nulls_last(name) for name in (*order_by, *remaining_cols)]


def rank_by_measure(
    rows: DataFrame, keys: Sequence[str], measure: str, tie_break: str
) -> DataFrame:
    """Add each row's rank in its group by descending ``measure`` as ``place``, and the group's ``total``.

    Rows are range-partitioned in ranking order into partitions of similar size, so even a group of equal measures is
    split. Rows are numbered within each partition and offset by the row counts of the preceding ones. The partitions
    are materialized because both steps must see the same sampled range boundaries.
    """
    range_partitioned = rows.repartitionByRange(*keys, desc(measure), tie_break)
    materialized = scratch.materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*keys, "_slice"]
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        materialized.groupBy(*partition_keys)
        .agg(count("*").alias("_rows"), F.sum(measure).alias("_sum"))
        .select(
            *partition_keys,
            (F.sum("_rows").over(offset_window) - col("_rows")).alias("_offset"),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(desc(measure), tie_break)
    )
    return (
        materialized.join(offsets, partition_keys)
        .withColumn("place", (col("_offset") + local_rank).cast("int"))
        .drop("_slice", "_offset")
    )


def top_and_bottom(rows: DataFrame, measure: str, tie_break: str, n: int) -> DataFrame:
    """Return the ``n`` highest and ``n`` lowest rows by ``measure``, flagged ``is_top`` and ``is_bottom``.

    ``tie_break`` uniquely identifies a row and sorts ascending in both selections. A row in both appears once.
    """
    top = (
        rows.orderBy(desc_nulls_last(measure), tie_break)
        .limit(n)
        .withColumn("_top", lit(True))
    )
    bottom = (
        rows.orderBy(asc_nulls_last(measure), tie_break)
        .limit(n)
        .withColumn("_top", lit(False))
    )
    return (
        top.unionByName(bottom)
        .groupBy(*rows.columns)
        .agg(bool_or("_top").alias("is_top"), (~bool_and("_top")).alias("is_bottom"))
    )
