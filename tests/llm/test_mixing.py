"""Test water-filling allocation against an exact reference, and check that samples meet their targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from forecourt.llm import mixing
from forecourt.runtime.literals import create_local_dataframe
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import assert_passthrough_columns_preserved, documents


def exact_targets(sizes, weights, budget, max_epochs):
    targets, unallocated = {}, {source for source in sizes if weights[source] > 0}
    while unallocated:
        level = (Fraction(budget) * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, unallocated)
        )
        over_cap = {
            source
            for source in unallocated
            if level * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(level * weights[source], max_epochs * sizes[source])
            for source in over_cap or unallocated
        }
        unallocated -= set(targets)
    return {source: float(targets.get(source, 0)) for source in sizes}


@pytest.mark.parametrize("budget", [0, 0.25, 1.5, 1.95, 3])
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, budget):
    rng = random.Random(2)
    sizes = {
        source: rng.choice([0, 10, 1000, rng.randrange(10**6)]) for source in range(30)
    }
    weights = {source: rng.randint(0, 9) for source in sizes}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources = create_local_dataframe(
        spark, rows, "source int, source_size long, weight int"
    )
    result = mixing.allocate_capped_targets(sources, budget, 2).select(
        "source", "target"
    )
    assert_same_rows(result, exact_targets(sizes, weights, budget, 2).items())


def test_mix_meets_targets_regardless_of_query_plan(spark, monkeypatch):
    rng = random.Random(3)
    sources = ["", "B", "a", "hot", "wordless", "é", "😀", None]
    nonempty_sources = [*sources[:4], "hot", "hot", *sources[5:]]
    rows = [
        (n, "w " * rng.randint(1, 40), None, rng.choice(nonempty_sources))
        for n in range(900)
    ]
    rows += [
        (-1, None, None, "wordless"),
        (-2, " \t\r\n", None, "a"),
        (None, "no\xa0id here", None, "a"),
        rows[0],
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = exact_targets(sizes, dict(zip(sources, [5, 2, 1] * 3)), 1.5, 2)
    mix = mixing.MixSettings(mixing.cyclic_weights([5, 2, 1]), budget=1.5)

    result = mixing.mix_sources(documents(spark, rows), mix).collect()
    assert len(result) == len(rows) and all(
        row.taken == row.repeats * row.size <= 2 * row.size for row in result
    )
    assert {row.source: row.source_size for row in result} == dict(sizes)
    assert all(row.target == pytest.approx(targets[row.source]) for row in result)
    for source, target in targets.items():
        assert sum(
            row.taken for row in result if row.source == source
        ) == pytest.approx(target, abs=40)
    assert_passthrough_columns_preserved(result)

    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    docs = documents(spark, rows[::-1], partitions=7)
    sample = mixing.sample_mix(docs, mix)
    assert sample.columns == docs.columns
    assert Counter(values(sample, "doc_id")) == Counter(
        row.doc_id for row in result for _ in range(row.repeats)
    )


def test_named_weights_exclude_unlisted_sources_and_sample_depends_on_seed(spark):
    docs = documents(spark, [(n, "one", None, "ab"[n % 2]) for n in range(200)])
    mixes = (
        mixing.MixSettings(mixing.named_weights({"a": 1.0}), budget=0.25, seed=seed)
        for seed in (1, 2)
    )
    first_ids, second_ids = (
        values(mixing.sample_mix(docs, mix), "doc_id") for mix in mixes
    )
    assert (
        first_ids != second_ids
        and len(first_ids) == len(second_ids) == 50
        and not any(doc_id % 2 for doc_id in first_ids + second_ids)
    )
