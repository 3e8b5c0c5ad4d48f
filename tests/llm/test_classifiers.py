"""Test toxicity scoring and language identification on held-out documents and edge cases."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from forecourt.llm import language, toxicity
from forecourt.llm.logistic import fit_logistic, sigmoid
from forecourt.runtime.literals import create_local_dataframe
from tests.helpers import values
from tests.llm.corpus import (
    SYLLABLES,
    assert_passthrough_columns_preserved,
    documents,
    random_text,
    words,
)

# Made-up insults.
TOXIC_WORDS = ("zorblax", "Grumpf", "quixxet")


def labelled_texts(count):
    rng = random.Random(1)
    for doc_id in range(count):
        tokens = words(rng, rng.randint(5, 200))
        is_toxic = doc_id % 7 == 0
        tokens += rng.choices(TOXIC_WORDS, k=is_toxic * (1 + len(tokens) // 40))
        yield doc_id, " ".join(rng.sample(tokens, len(tokens))), int(is_toxic)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def test_scores_toxicity_of_held_out_and_edge_case_documents(spark):
    rows = list(labelled_texts(600))
    clean_text = random_text(random.Random(2), 150_000)
    toxic_suffix_text = " ".join([clean_text, *TOXIC_WORDS * 1000])
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, "ZORBLAX!"),
        (-3, clean_text),
        (-4, toxic_suffix_text),
        rows[7][:2],
    ]
    docs = documents(spark, [row[:2] for row in rows] + edge_cases).withColumn(
        "SCORE", lit("stale")
    )
    labels = make_labels_df(
        spark,
        [(doc_id, toxic) for doc_id, _, toxic in rows[:400]]
        + [(None, 1), (1, None), (7, 0)],
    )
    model = toxicity.fit_toxicity_model(
        docs, labels, toxicity.ToxicitySettings(max_labels=350, rows_per_fit=200)
    )
    result = toxicity.score_toxicity(docs, model).collect()
    predicted, scores = (
        {row.doc_id: row[name] for row in result} for name in ("predicted", "score")
    )
    assert len(result) == 606 and all(0 <= score <= 1 for score in scores.values())
    assert sum(predicted[doc_id] == toxic for doc_id, _, toxic in rows[400:]) >= 198
    assert [predicted[doc_id] for doc_id, _ in edge_cases] == [
        0,
        0,
        1,
        0,
        1,
        1,
    ] and scores[-1] == scores[-2]
    assert scores[7] == model.scores(pa.array([rows[7][1]]))[0].as_py()
    assert_passthrough_columns_preserved(result)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1)], 2 / 3)]
)
def test_toxicity_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "a text"), (2, None)])
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, make_labels_df(spark, labels))
    )
    assert values(scored, "score") == pytest.approx([score] * 2)


def test_toxicity_score_is_half_when_training_texts_have_no_ngrams(spark):
    docs = documents(spark, [(1, ""), (2, None)])
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, make_labels_df(spark, [(1, 0), (2, 1)]))
    )
    assert values(scored, "score") == [0.5, 0.5]


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0, 0.5])
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(len(features)) < sigmoid(
        features @ true_weights[:3] + true_weights[3]
    )
    rows, columns = np.indices(features.shape).reshape(2, -1)
    assert fit_logistic(
        rows, columns, features.ravel(), labels, 3, 0.001
    ) == pytest.approx(true_weights, abs=0.1)


def test_identifies_languages_of_held_out_and_edge_case_documents(spark):
    rng = random.Random(3)
    langs = [lang for _ in range(100) for lang in SYLLABLES]
    rows = [
        (doc_id, random_text(rng, rng.randint(3, 80), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    bilingual_text = f"{random_text(rng, 2000, 'aa')} {random_text(rng, 200_000, 'bb')}"
    unknown_script = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(20_000))
    edge_cases = [
        (-1, None, "aa"),
        (-2, "", "dd"),
        (-3, "12 + 3 \u0301!", None),
        (None, "ДАНИ"),
        (-4, bilingual_text),
    ]
    docs = documents(spark, [*rows, *edge_cases, (-5, unknown_script, None)])
    profiles = language.fit_language_profiles(docs.filter("doc_id < 200"))
    result = language.identify_languages(docs, profiles).collect()
    by_id = {row.doc_id: row for row in result}
    assert profiles.languages == ("aa", "bb", "cc") and all(
        0 <= row.score <= 1 for row in result
    )
    assert all(by_id[doc_id].lang_pred == lang for doc_id, _, lang in rows[200:])
    assert [by_id[row[0]].lang_pred for row in edge_cases] == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
    ]
    assert_passthrough_columns_preserved(result)

    filtered = language.filter_by_language_score(docs, profiles)
    assert filtered.columns == docs.columns and values(filtered, "doc_id") == [
        None,
        -4,
        *range(300),
    ]


def test_language_is_undetermined_without_profiles_and_ties_break_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    for labelled, lang in ((docs.limit(0), "und"), (docs, "yy")):
        assert (
            values(
                language.identify_languages(
                    docs, language.fit_language_profiles(labelled)
                ),
                "lang_pred",
            )
            == [lang] * 2
        )


def test_profiles_preserve_trigram_cosine_similarity():
    def compute_trigram_weights(text):
        counts = Counter(
            f" {word} "[i : i + 3] for word in text.split() for i in range(len(word))
        )
        return {trigram: math.sqrt(count) for trigram, count in counts.items()}

    rng = random.Random(4)
    texts = [random_text(rng, 30), random_text(rng, 30), random_text(rng, 30)[::-1]]
    profiles = language.LetterVectorSpace(dimensions=16_384).bundle(pa.array(texts))
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    for index in (1, 2):
        left, right = compute_trigram_weights(texts[0]), compute_trigram_weights(
            texts[index]
        )
        dot_product = sum(
            weight * right.get(trigram, 0) for trigram, weight in left.items()
        )
        expected = (
            dot_product / math.hypot(*left.values()) / math.hypot(*right.values())
        )
        assert profiles[0] @ profiles[index] == pytest.approx(expected, abs=0.03)
