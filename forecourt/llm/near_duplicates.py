"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Identical shingle sets are collapsed into one point. ``shingles`` partitions the points into candidate components, and
``metric_join`` finds the similar pairs in each using pivots, windows and recursive partitioning. The duplicate groups
are the connected components of the resulting graph.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from forecourt.llm.frames import (
    find_components,
    digest,
    materialize_with_cleanup,
    unwrap_rows,
    wrap_rows,
)
from forecourt.llm.metric_join import MAX_TASK_LOAD, join_regions
from forecourt.llm.shingles import compute_shingle_features, find_candidate_components
from forecourt.llm.similarity import SimilaritySettings
from forecourt.llm.voronoi import JaccardSpace
from forecourt.operators.joins import attach_group_stats, salted_lookup
from forecourt.runtime import scratch


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = False,
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component of similar texts.

    With ``count_links``, also add ``n_links``, the number of other rows with a similar text. This requires comparing
    all pairs in a near-duplicate group, whereas finding the component takes about one comparison per member.

    Texts that are null or have no words never match. All rows are returned: rows with the same id are matched
    independently by text, and ``component_id`` is null only if every id in the group is null.
    """
    grouped = _with_duplicate_groups(docs, similarity, count_links, task_load)
    link_columns = {"n_links": col("n_links")} if count_links else {}
    return unwrap_rows(
        grouped,
        n_shingles=col("n_shingles"),
        component_id=col("first.doc_id"),
        **link_columns
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the row with the minimum ``doc_id``, unchanged, from each ``group_near_duplicates`` group.

    Identical rows are deduplicated too, unless they have no words, in which case each is its own group.
    """
    representatives = _with_duplicate_groups(
        docs, similarity, False, MAX_TASK_LOAD
    ).filter("key = first.key")
    numbered = representatives.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return unwrap_rows(numbered.filter("copy = 1 OR n_shingles = 0"))


def _with_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings, count_links: bool, task_load: int
) -> DataFrame:
    """Return wrapped rows with ``key``, ``n_shingles``, ``n_links`` and their group's representative, ``first``."""
    rows = wrap_rows(docs, key=digest("doc_id", "text"))
    texts = rows.select(
        col("row.doc_id").cast("long").alias("doc_id"), "key", "row.text"
    )
    features = compute_shingle_features(texts, similarity.width, similarity.fraction)
    sets = materialize_with_cleanup(
        features.withColumn("node", monotonically_increasing_id())
    )

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    points = scratch.materialize(
        sets.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("weight"),
            F.min(sort_key).alias("place"),
        )
    )
    regions = find_candidate_components(
        sets.join(points, "node", "left_semi")
    ).withColumnRenamed("island", "region")
    members = sets.filter("fingerprint IS NOT NULL").join(
        regions.join(points.select("node", "weight"), "node"), "node"
    )
    links = scratch.materialize(
        join_regions(members, JaccardSpace(similarity.fraction, count_links), task_load)
    )

    points_with_roots = (
        points.join(find_components(links.select("node", "root")), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    groups = scratch.materialize(
        attach_group_stats(points_with_roots, ["root"], first=F.min("place")).drop(
            "node"
        )
    )
    distinct_docs = sets.select("doc_id", "key", "n_shingles", "fingerprint").distinct()
    candidates = salted_lookup(
        distinct_docs.filter("fingerprint IS NOT NULL"),
        groups,
        ["fingerprint"],
        "weight",
    ).select(
        "key", "n_shingles", "first", expr("coalesce(links, 0) + weight - 1 AS n_links")
    )
    singletons = distinct_docs.filter("fingerprint IS NULL").select(
        "key", "n_shingles", sort_key, lit(0)
    )
    return rows.join(candidates.union(singletons), "key")
