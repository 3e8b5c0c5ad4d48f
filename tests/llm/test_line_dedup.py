"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from forecourt.llm import line_dedup
from forecourt.llm.frames import wrap_rows
from forecourt.llm.line_dedup import deduplicate_lines
from forecourt.llm.similarity import SimilaritySettings
from forecourt.runtime import scratch
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    shingles,
)
from tests.test_footprint import collect_shuffle_metrics


def reference_line_dedup(rows, similarity):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            shingle_set = shingles(line.lower(), similarity.width)
            if shingle_set and any(
                len(shingle_set & other)
                >= similarity.fraction * len(shingle_set | other)
                for other in seen
            ):
                removed.append(index)
            seen.add(shingle_set)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append(
            (doc_id, None if text is None else deduplicated_text, len(lines), removed)
        )
    return results


@pytest.mark.parametrize(
    ("similarity", "probed"),
    [
        (SimilaritySettings(), 0.0),
        (SimilaritySettings(), 0.3),
        (SimilaritySettings(width=1, threshold=0.6), 0.1),
    ],
)
def test_removes_later_duplicates_regardless_of_hot_token_sampling(
    spark, monkeypatch, similarity, probed
):
    monkeypatch.setattr(line_dedup, "_PROBED_SHARE", probed)
    rng = random.Random(8)
    lines = [random_text(rng, rng.randint(1, 70)) for _ in range(120)]
    for _ in range(250):
        lines.append(apply_random_edits(rng, rng.choice(lines), rng.randint(0, 3)))
    hot_line = random_text(rng, 60)
    numbers = [str(number) for number in range(14)]
    lines += [
        apply_random_edits(rng, hot_line, rng.randint(1, 2)) for _ in range(120)
    ] + ["Home | About"] * 100
    lines += [
        " ".join(numbers),
        " ".join(numbers[:12]),
        " ".join(numbers[3:]),
        "HOME\t|  about\r",
        "",
        "",
        " ",
        " ",
    ]
    rng.shuffle(lines)
    long_text = random_text(rng, 20_000)
    texts = ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]
    rows = list(
        enumerate(
            [
                *texts,
                None,
                "",
                "\n\n",
                long_text,
                apply_random_edits(rng, long_text, 20),
                "again\n" * 3000,
            ]
        )
    )
    result = deduplicate_lines(documents(spark, rows), similarity).collect()
    assert_same_rows(
        [(r.doc_id, r.text, r.n_lines, r.removed_lines) for r in result],
        reference_line_dedup(rows, similarity),
    )
    assert_passthrough_columns_preserved(result)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "b\nc\nd"), (2, "c")]
    result = deduplicate_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result, [(1, "a\nb"), (1, "a\nb"), (None, "d"), (2, "c")])


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    plans = []
    original_materialize = scratch.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_materialize(df)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    deduplicated = deduplicate_lines(documents(spark, []))
    assert deduplicated.collect() == []
    assert not any(
        keyword in plan
        for plan in [*plans, get_executed_plan(deduplicated)]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_candidate_search_shuffles_at_most_24_bytes_per_token(spark):
    rng = random.Random(9)
    lines = [random_text(rng, 60) for _ in range(200)]
    wrapped_docs = wrap_rows(
        documents(spark, list(enumerate([*lines, f"{lines[0]} more"])))
    )
    candidates = line_dedup._find_candidate_lines(wrapped_docs, SimilaritySettings())
    num_postings, shuffle_bytes = max(
        zip(
            collect_shuffle_metrics(candidates),
            collect_shuffle_metrics(candidates, "dataSize"),
            strict=True,
        )
    )
    assert shuffle_bytes <= 24 * num_postings
    assert 2 <= candidates.count() < 20
