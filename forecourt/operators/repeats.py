"""Duplicate-key flags. No rows are dropped, so audits can count the rows excluded from the fact tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.functions import ColumnOrName
from forecourt.operators.joins import salted_lookup
from forecourt.operators.ranking import total_order
from forecourt.runtime import scratch
from forecourt.runtime.workload import get_broadcast_threshold

# Maximum number of 64-bit words in the Bloom filter of duplicate keys, regardless of table size.
BITMAP_WORDS = 1 << 19

# Number of bits each key sets in its word. With only one, false positives grow quadratically with table size.
BITS_PER_KEY = 5


def flag_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``repeated``, true on every row whose key occurs more than once."""
    return _flag_with_hash_prefilter(
        rows,
        keys,
        lambda candidates: _flag_duplicates_by_count(candidates, keys),
        repeated=False,
    )


def flag_survivors(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``repeated`` and ``survivor``, which is true on exactly one row per key: the first by ``order_by``."""
    return _flag_with_hash_prefilter(
        rows,
        keys,
        lambda candidates: _flag_survivors_by_rank(candidates, keys, order_by),
        repeated=False,
        survivor=True,
    )


def _flag_with_hash_prefilter(
    rows: DataFrame,
    keys: Sequence[str],
    flag_candidates: Callable[[DataFrame], DataFrame],
    **unique_flags: bool,
) -> DataFrame:
    """Apply ``flag_candidates`` to possible duplicates, and set ``unique_flags`` on other rows without shuffling them.

    The input is materialized once, and only its key hashes are shuffled. Duplicate hashes are added to a bounded-size
    Bloom filter, which is broadcast. Any unset bit proves a key unique, and false positives go through
    ``flag_candidates`` along with true duplicates, so the flags are exact. If broadcasts are disabled, every row is
    treated as a candidate.
    """
    if get_broadcast_threshold(rows.sparkSession) < 0:
        return flag_candidates(rows)
    hashed = scratch.materialize(rows).withColumn("_hash", xxhash64(*keys))
    word_index = expr(f"pmod(shiftright(_hash, {6 * BITS_PER_KEY}), {BITMAP_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
    )
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bloom_filter = scratch.materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
    )
    joined = hashed.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_unique = zeroifnull("_bits").bitwiseAND(bitmask) != bitmask
    unique_rows = joined.filter(is_unique).select(
        *rows.columns, *(lit(value).alias(name) for name, value in unique_flags.items())
    )
    return unique_rows.unionByName(
        flag_candidates(
            scratch.materialize(joined.filter(~is_unique).select(*rows.columns))
        )
    )


def _flag_duplicates_by_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``flag_duplicates`` flag. Only keys are shuffled for the count; duplicate keys are joined back."""
    duplicate_keys = (
        rows.groupBy(*keys).agg(count("*").alias("_copies")).filter("_copies > 1")
    )
    with_counts = salted_lookup(rows, duplicate_keys, keys, "_copies")
    return with_counts.withColumn("repeated", isnotnull("_copies")).drop("_copies")


def _flag_survivors_by_rank(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Compute the ``flag_survivors`` flags by ranking each key's rows.

    Ranking has two stages. The local stage ranks rows by key within each input partition (``_heat``). The
    global stage compares only the first row from each partition, while the rest stay distributed by input
    partition, so even billions of identical rows never end up in one task.

    The remaining columns act as tie-breakers, so a partition recomputed after an executor is lost sends
    the same rows to the global stage.
    """
    rank_window = Window.partitionBy(*keys, "_heat").orderBy(
        *total_order(rows, keys, order_by)
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = row_number().over(rank_window) == 1
    locally_ranked = rows.withColumn("_heat", spark_partition_id()).withColumns(
        {
            "_heat": when(~is_first, col("_heat")),
            "_entrants": count("*").over(group_window),
        }
    )
    return locally_ranked.select(
        *rows.columns,
        (F.sum("_entrants").over(group_window) > 1).alias("repeated"),
        (isnull("_heat") & is_first).alias("survivor"),
    )
