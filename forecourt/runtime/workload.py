"""Partitioning and query plan helpers. Spark ignores per-row cost when it sizes tasks and pushes down filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, monotonically_increasing_id

from forecourt.functions import ColumnOrName

SOURCE_BYTES_PER_PARTITION = 4 << 20
MOST_PARTITIONS = 2000


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if its input splits would leave most of them idle.

    Feeds compress so well that one split can hold a million rows to parse. Large tables already have
    more splits than cores and are returned unchanged, without a shuffle.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if 2 * scan_df.rdd.getNumPartitions() >= parallelism:
        return scan_df
    # A row's position in its split is deterministic across task retries and unaffected by data skew.
    return scan_df.repartition(parallelism, monotonically_increasing_id())


def repartition_across_cores(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition small but expensive rows, such as paths of files to read, across all cores."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, unique_key
    )


def repartition_for_memory(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by ``keys`` for steps that buffer a whole partition, such as sorts or high-cardinality aggregations.

    Spark coalesces shuffle partitions by compressed size, which can put millions of narrow rows in one task. This
    derives the partition count from the source table sizes instead. If those are small or unknown, Spark decides.
    """
    num_partitions = small_partition_count(rows)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def small_partition_count(rows: DataFrame) -> int | None:
    """Return the partition count that ``repartition_for_memory`` uses for ``rows``, or None to let Spark decide."""
    spark = rows.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    num_partitions = source_bytes // SOURCE_BYTES_PER_PARTITION
    if (
        num_partitions <= spark.sparkContext.defaultParallelism
        or source_bytes >= sql_conf.defaultSizeInBytes()
    ):
        return None
    return min(num_partitions, max(MOST_PARTITIONS, sql_conf.numShufflePartitions()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes. A negative value means it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def prevent_filter_pushdown(rows: DataFrame, column: str) -> DataFrame:
    """Add a no-op explode so that downstream filters on ``column`` reuse its value instead of recomputing it.

    Spark pushes a filter below a projection by copying the expression, which for parsed text doubles the
    work and prunes nothing. It does not push one below a generator.
    """
    return rows.withColumn(column, explode(array(column)))


def enable_shuffle_reuse(aggregated_df: DataFrame) -> DataFrame:
    """Add a no-op filter so that multiple branches of a plan can reuse an aggregation's shuffle.

    Spark reuses a shuffle only between identical plans. Column pruning makes the branches differ, so the
    whole input would be scanned again. An always-true filter on every column prevents that pruning.
    """
    return aggregated_df.filter(expr("hash(*) <= 2147483647"))
