"""Test that sharding co-locates linked documents and keeps shards balanced regardless of the links."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from forecourt.llm.sharding import shard_documents
from forecourt.runtime.literals import create_local_dataframe
from tests.llm.corpus import assert_passthrough_columns_preserved, documents


def assert_shards_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (s, slot) for s in counts for slot in range(counts[s])
    }


def test_identical_texts_share_a_shard_regardless_of_partitioning(spark):
    texts = [f"group {n}" for n in range(30) for _ in range(2 + n % 3)] + [
        f"single {n}" for n in range(300)
    ]
    rows = [
        *enumerate([*texts, None, None, "", "long " * 100_000]),
        (None, "no id"),
        (1, "group 0"),
        (1, "other"),
    ]
    result, repartitioned_result = (
        shard_documents(documents(spark, rows, partitions), 7).collect()
        for partitions in (1, 5)
    )
    assert len(result) == len(rows)
    assert_shards_balanced_and_contiguous(result, 7)
    assert_passthrough_columns_preserved(result)
    shards_by_text = defaultdict(set)
    for row in result:
        shards_by_text[row.text].add(row.shard)
    assert all(
        len(shards) == 1 for text, shards in shards_by_text.items() if text is not None
    )
    assert Counter(result) == Counter(repartitioned_result)


def test_oversized_group_fills_an_entire_shard(spark):
    result = shard_documents(
        documents(spark, [(n, "hot" if n % 3 == 0 else str(n)) for n in range(300)]), 10
    ).collect()
    assert_shards_balanced_and_contiguous(result, 10)
    assert max(Counter(row.shard for row in result if row.text == "hot").values()) == 30


def test_swaps_reduce_edge_cut_when_shards_are_full(spark):
    rng = random.Random(5)
    edges = [
        (n, n // 50 * 50 + rng.randrange(50)) for n in range(200) for _ in range(6)
    ]
    links = create_local_dataframe(
        spark, [*edges, (None, 1), (2, 999)], "citing long, cited long"
    )
    docs = documents(spark, [(n, None) for n in range(200)]).withColumn(
        "shard", lit("stale")
    )
    result = shard_documents(docs, 4, links=links, max_iterations=6).collect()
    assert_shards_balanced_and_contiguous(result, 4)
    shard_by_id = {row.doc_id: row.shard for row in result}
    # Random shard assignment would cut 75% of the edges.
    assert sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges) < 0.45 * len(
        edges
    )


def test_more_shards_than_rows(spark):
    assert_shards_balanced_and_contiguous(
        shard_documents(documents(spark, [(1, "a"), (2, "a"), (3, "b")]), 40).collect(),
        40,
    )
