"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from forecourt.llm.shingles import build_shingle_sets
from forecourt.llm.similarity import SimilaritySettings
from forecourt.llm.voronoi import JaccardSpace
from forecourt.operators.components import local_connected_components
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    shingles,
)

SIMILARITY = SimilaritySettings(width=4, threshold=0.85)


def find_similar_pairs(sets, threshold):
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left and len(left & right) >= threshold * len(left | right)
    ]


def reference_near_duplicates(rows, similarity=SIMILARITY):
    """Return the expected ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row."""
    sets = [
        shingles(
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
            similarity.width,
        )
        for _, text in rows
    ]
    edges = (
        np.array(find_similar_pairs(sets, similarity.fraction), int).reshape(-1, 2).T
    )
    roots = local_connected_components(len(rows), edges)
    component_ids = {}
    for (doc_id, _), root in zip(rows, roots):
        if doc_id is not None:
            component_ids[root] = min(doc_id, component_ids.get(root, doc_id))
    return [
        (row[0], len(sets[i]), component_ids.get(roots[i]), int((edges == i).sum()))
        for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = [random_text(rng, rng.randint(1, 150)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)) for _ in range(80)
    ]
    hot_text = random_text(rng, 120)
    shared_prefix = random_text(rng, 100)
    chained_text = random_text(rng, 90)
    texts += [apply_random_edits(rng, hot_text, rng.randint(0, 3)) for _ in range(120)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(1, 30))}" for _ in range(30)
    ]
    for _ in range(60):
        texts.append(chained_text := apply_random_edits(rng, chained_text, 1))
    numbers = [str(number) for number in range(23)]
    at_threshold = " ".join(numbers[:20])
    below_threshold = " ".join(numbers[4:])
    long_text = random_text(rng, 30_000)
    texts += [
        " ".join(numbers),
        at_threshold,
        below_threshold,
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a b",
        "x x x x x x",
        "x x x x",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "another text"),
        (None, hot_text),
        (None, "all alone"),
        (-1, ""),
        (-1, ""),
    ]


def test_groups_match_brute_force(spark, rows):
    result = group_near_duplicates(documents(spark, rows), SIMILARITY).collect()
    assert_same_rows(
        [(r.doc_id, r.n_shingles, r.component_id) for r in result],
        [r[:3] for r in reference_near_duplicates(rows)],
    )
    assert_passthrough_columns_preserved(result)


@pytest.mark.parametrize("count_links", [False, True])
def test_regions_exceeding_task_load_preserve_all_links(spark, rows, count_links):
    result = group_near_duplicates(
        documents(spark, rows), SIMILARITY, count_links, task_load=30_000
    )
    columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
    assert_same_rows(
        result.select(columns),
        [row[: len(columns)] for row in reference_near_duplicates(rows)],
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rng = random.Random(1)
    text = random_text(rng, 200)
    rows = [
        (5, text),
        (2, apply_random_edits(rng, text, 1)),
        (None, text),
        (7, "once"),
        (7, "once"),
        (8, None),
        (9, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 7, 8, 9]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.frozensets(st.integers(0, 12), min_size=1), max_size=60),
    st.sampled_from([50, 85, 100]),
)
def test_voronoi_recursion_finds_each_link_once(sets, percent):
    threshold = Fraction(percent, 100)
    masks = np.zeros(len(sets), np.int64)
    arrays = [np.array(sorted(shingle_set), np.uint64) for shingle_set in sets]
    expected = find_similar_pairs(sets, threshold)
    all_links = JaccardSpace(threshold, every_link=True).links(arrays, masks, 0)
    assert sorted(tuple(sorted(pair)) for pair in all_links.T.tolist()) == expected
    spanning_links = JaccardSpace(threshold, every_link=False).links(arrays, masks, 0)
    assert (
        local_connected_components(len(sets), spanning_links)
        == local_connected_components(len(sets), all_links)
    ).all()


def test_connects_dense_group_without_all_pairs_comparison():
    sets = [np.array([*range(100), 1000 + member], np.uint64) for member in range(500)]
    links = JaccardSpace(Fraction(4, 5), every_link=False).links(
        sets, np.zeros(500, np.int64), 0
    )
    assert links.shape[1] == 500 and not local_connected_components(500, links).any()


def test_partitioning_work_is_bounded_for_overlapping_windows(monkeypatch):
    rng = random.Random(4)
    original_cells = JaccardSpace.cells
    input_sizes = []
    base_text = random_text(rng, 150)
    values, offsets = build_shingle_sets(
        pa.array(
            [apply_random_edits(rng, base_text, rng.randint(1, 8)) for _ in range(600)]
        ),
        5,
    )

    def cells_spy(space, sets, *args):
        input_sizes.append(len(sets))
        assert sum(input_sizes) < 20 * 600
        return original_cells(space, sets, *args)

    monkeypatch.setattr(JaccardSpace, "cells", cells_spy)
    sets = np.split(values, offsets[1:-1])
    links = JaccardSpace(Fraction(4, 5), every_link=True).links(
        sets, np.zeros(600, np.int64), 0
    )
    assert links.shape[1] == len(
        find_similar_pairs(
            [set(shingle_set.tolist()) for shingle_set in sets], Fraction(4, 5)
        )
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \n\x0b\x1c ", max_size=30)), st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, width):
    _, offsets = build_shingle_sets(pa.array(texts, pa.string()), width)
    assert np.diff(offsets).tolist() == [len(shingles(text, width)) for text in texts]
