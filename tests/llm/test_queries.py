"""Test the named corpus queries and the pipeline on sample and empty tables."""

import inspect
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from forecourt.llm import queries, statements
from forecourt.runtime import scratch
from forecourt.sources.parquet import read_table
from tests.helpers import assert_same_rows, connect

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("name", ["nearest_vectors", "jaccard_components"])
def test_query_matches_reference_sql(spark, medium_data, name):
    result = getattr(queries, name)(spark, medium_data)
    expected = connect(medium_data).sql(getattr(statements, name.upper()))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_held_out_accuracy_on_the_sample_corpus(spark, medium_data):
    for query, table, num_folds, held_out_fold, match_expr, min_accuracy in [
        (queries.toxicity_scores, "labels", 3, 1, "predicted = toxic", 0.94),
        (queries.language_id, "documents", 5, 0, "lang_pred = lang", 0.98),
    ]:
        predictions = query(spark, medium_data).join(
            read_table(spark, medium_data, table), "doc_id"
        )
        rows = predictions.select(
            "doc_id", "held_out", expr(match_expr).alias("right")
        ).collect()
        assert all(
            row.held_out
            == (zlib.crc32(str(row.doc_id).encode()) % num_folds == held_out_fold)
            for row in rows
        )
        is_correct = [row.right for row in rows if row.held_out]
        assert sum(is_correct) >= min_accuracy * len(is_correct) > 0


def test_each_stage_of_the_pipeline_takes_effect(spark, small_data):
    sample = read_table(spark, small_data, "documents")
    benchmark_text = read_table(spark, small_data, "benchmark").first().text
    original_text = sample.filter("n_chars > 3000").orderBy("doc_id").first().text
    # Synthetic rows: null text, no letters, a near-duplicate, a benchmark leak, and a duplicated, mostly null row.
    edge_cases = [
        (-1, None),
        (-2, "12 34"),
        (9001, f"{original_text} more"),
        (9002, f"Was it {benchmark_text}"),
    ]
    edge_cases += [(None, "the and of")] * 2
    edge_case_docs = spark.createDataFrame(edge_cases, "doc_id long, text string")
    docs = sample.unionByName(edge_case_docs, allowMissingColumns=True).withColumns(
        {"score": lit("x"), "size": lit("x")}
    )

    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, scratch.materialize(
            stage(spark, docs, small_data)
        )
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs.filter("score = 'x' AND size = 'x'").collect()
        )
    language_filtered, deduplicated, decontaminated, mixed, sharded = (
        id_counts_by_stage.values()
    )
    assert (
        not {-1, -2} & set(language_filtered)
        and language_filtered.total() == sample.count() + 4
    )
    assert (
        deduplicated < language_filtered
        and deduplicated[None] == 1
        and 9001 not in deduplicated
        and 9002 in deduplicated
    )
    assert (
        decontaminated < deduplicated
        and 9002 not in decontaminated
        and decontaminated.total() > 0.9 * deduplicated.total()
    )
    assert (
        set(mixed) <= set(decontaminated)
        and set(mixed.values()) == {1, 2}
        and sharded == mixed
    )
    assert docs.select("shard", "slot").distinct().count() == mixed.total()
