"""Test that decontamination detects injected benchmark items without flagging clean documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakSettings,
    drop_contaminated,
    find_leaks,
    smith_waterman,
)
from forecourt.runtime.literals import create_local_dataframe
from tests.helpers import values
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i, j] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=30)
)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_detects_exact_edited_and_frequent_copies(spark, block_bytes):
    rng = random.Random(10)
    items = [random_text(rng, rng.randint(30, 60)) for _ in range(20)]

    def add_filler(passage, prefix_words=50):
        return f"{random_text(rng, prefix_words, 'cc')} İ! {passage} – {random_text(rng, 50, 'bb')}"

    contaminated = [
        (add_filler(items[0]), [0]),
        (add_filler(items[1].upper().replace(" ", ",\n")), [1]),
        (items[2], [2]),
    ]
    contaminated += [
        (add_filler(apply_random_edits(rng, items[n], 6)), [n]) for n in range(3, 10)
    ]
    contaminated += [
        (add_filler(items[10], 200_000), [10]),
        (f"{apply_random_edits(rng, items[11], 3)} {items[12]}", [12, 11]),
    ]
    contaminated += [(add_filler(items[13]), [13]) for _ in range(100)] + [
        (" ".join([items[14]] * 300), [14])
    ]
    clean = [random_text(rng, 300) for _ in range(150)] + [
        None,
        "",
        "?!",
        "ka lo",
        add_filler(" ".join(items[15].split()[:6])),
    ]
    clean += [" ".join(reversed(items[16].split()))]
    cases = [*contaminated, *((text, []) for text in clean)]
    docs = documents(spark, [*enumerate(text for text, _ in cases), (0, cases[0][0])])
    benchmark_rows = [*enumerate(items), (99, items[0]), (98, None), (97, "ka lo")]
    benchmark = create_local_dataframe(
        spark, benchmark_rows, "item_id int, text string"
    )

    result = find_leaks(
        docs, benchmark, LeakSettings(block_bytes=block_bytes)
    ).collect()
    assert len(result) == len(cases) + 1
    for row in result:
        assert [leak.item_id for leak in row.leaks] == cases[row.doc_id][
            1
        ] and row.contaminated == bool(row.leaks)
    exact_match = next(row for row in result if row.doc_id == 0)
    assert (
        exact_match.text[exact_match.leaks[0].start : exact_match.leaks[0].end]
        == items[0]
        and exact_match.leaks[0].similarity == 1
    )
    assert_passthrough_columns_preserved(result)


def test_flags_templated_items_but_not_the_shared_template(spark):
    rng = random.Random(11)
    template = random_text(rng, 10, "cc")
    items = [f"{template} {random_text(rng, 20)}" for _ in range(200)]
    docs = documents(
        spark, [(1, f"{template} {random_text(rng, 20, 'bb')}"), (2, items[77])]
    )
    result = find_leaks(
        docs,
        create_local_dataframe(spark, enumerate(items), "item_id long, text string"),
    )
    assert sorted(
        (row.doc_id, [leak.item_id for leak in row.leaks]) for row in result.collect()
    ) == [(1, []), (2, [77])]


@pytest.mark.parametrize(
    ("items", "kept"),
    [([], [1, 2]), ([(1, "?")], [1, 2]), ([(None, "One, two, three.")], [2])],
)
def test_drop_contaminated_handles_empty_benchmarks_and_null_item_ids(
    spark, items, kept
):
    docs = documents(spark, [(1, "one two three"), (2, None)])
    clean = drop_contaminated(
        docs, create_local_dataframe(spark, items, "item_id long, text string")
    )
    assert clean.columns == docs.columns and values(clean, "doc_id") == kept
