"""Exact edit-distance matching using equi-joins on signatures, with no false negatives or all-pairs comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, levenshtein, xxhash64

from forecourt.runtime.workload import repartition_across_cores

# The number of deletion variants grows polynomially with length, so longer strings are matched by segments instead.
MAX_DELETION_TEXT_LENGTH = 40


def link_by_single_edit(texts: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Return edges that put any two distinct strings one edit apart in the same connected component.

    Two strings are at most one edit apart if and only if they share a prefix and a suffix with zero or one
    characters in between. Each string emits all its (prefix, suffix) splits, so strings that share a split are
    linked without a verification step. ``texts`` must be distinct; a split is then shared by at most one
    string per character of the alphabet. Splits are hashed, which keeps shuffle size linear in string length.
    """
    splits = (
        repartition_across_cores(texts, node_col)
        .selectExpr(
            node_col,
            f"`{text_col}` AS _text",
            f"explode(sequence(0, 2 * length(`{text_col}`))) AS _split",
        )
        .selectExpr(
            node_col,
            "left(_text, _split div 2) AS _head",
            "substring(_text, (_split + 1) div 2 + 1) AS _tail",
        )
    )
    signature = expr(
        "unhex(md5(concat(length(_head), ':', _head, _tail))) AS _signature"
    )
    min_node = F.min(node_col).over(Window.partitionBy("_signature")).alias("_smallest")
    return (
        splits.select(node_col, signature)
        .select(node_col, min_node)
        .filter(f"`{node_col}` != _smallest")
    )


def levenshtein_join(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_distance: int,
) -> DataFrame:
    """Find all pairs with equal ``keys`` and a Levenshtein distance of at most ``max_distance``.

    Returns the keys, ``text_col``, ``match`` and ``distance``.

    Short strings that match have a common subsequence reachable by up to ``max_distance`` deletions from each.
    A long string split into ``max_distance + 1`` segments keeps one of them intact at a nearby offset (Li et al.,
    "Pass-Join", 2011). Neither filter has false negatives; the few candidates are verified on the full strings.
    """

    def build_signatures(rows: DataFrame, tolerance: int) -> DataFrame:
        """Build deletion or segment signatures. Target length decides the method, so probes near the limit use both."""
        texts = repartition_across_cores(
            rows.select(*keys, col(text_col).alias("_text")).distinct(), "_text"
        )
        short_texts = texts.filter(
            length("_text") <= MAX_DELETION_TEXT_LENGTH + tolerance
        )
        long_texts = texts.filter(
            length("_text") > MAX_DELETION_TEXT_LENGTH - tolerance
        )
        return _deletion_signatures(short_texts, max_distance).unionByName(
            _segment_signatures(long_texts, max_distance, tolerance)
        )

    # Force a sort-merge join: Spark's size estimate ignores the signature explosion, so a broadcast is unsafe.
    target_signatures = (
        build_signatures(targets, 0).withColumnRenamed("_text", "match").hint("merge")
    )
    return (
        build_signatures(probes, max_distance)
        .join(target_signatures, [*keys, "_signature"])
        .select(*keys, col("_text").alias(text_col), "match")
        .distinct()
        .withColumn("distance", levenshtein(text_col, "match", max_distance))
        .filter("distance >= 0")
    )


def _deletion_signatures(texts: DataFrame, max_deletions: int) -> DataFrame:
    """Generate a signature for each way to delete up to ``max_deletions`` characters.

    Deletions are applied right to left. Position 0 deletes nothing.
    """
    variants = texts.selectExpr(
        "*", "_text AS _variant", "length(_text) + 1 AS _position"
    )
    for _ in range(max_deletions):
        variants = variants.selectExpr(
            *texts.columns,
            "_variant",
            "explode(sequence(0, greatest(_position - 1, 0))) AS _position",
        ).withColumn(
            "_variant",
            expr(
                "concat(left(_variant, _position - 1), substring(_variant, _position + 1))"
            ),
        )
    return variants.select(*texts.columns, xxhash64("_variant").alias("_signature"))


def _segment_signatures(
    texts: DataFrame, max_distance: int, tolerance: int
) -> DataFrame:
    """Generate a signature per segment for every length difference and position shift within ``tolerance``."""
    num_segments = max_distance + 1
    start = f"(_length * _part div {num_segments})"
    end = f"(_length * (_part + 1) div {num_segments})"
    return (
        texts.selectExpr(
            "*",
            f"explode(sequence(length(_text) - {tolerance}, length(_text) + {tolerance})) AS _length",
        )
        .selectExpr("*", f"explode(sequence(0, {max_distance})) AS _part")
        .selectExpr("*", f"explode(sequence(-{tolerance}, {tolerance})) AS _shift")
        .selectExpr(
            *texts.columns,
            f"xxhash64(_length, _part, substring(_text, {start} + _shift + 1, {end} - {start})) AS _signature",
        )
    )
