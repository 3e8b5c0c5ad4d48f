"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram vector binds its three letters by rotating their vectors
by position and multiplying them. A text vector bundles (sums) its trigram vectors, and a language prototype bundles
those of all its training texts. A text is assigned the language whose prototype has the highest cosine similarity.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, make_valid_utf8, sort_array, struct

from forecourt.llm.texts import (
    SPACE,
    chunks,
    normalize_texts,
    map_texts,
    offsets_to_segment_ids,
    padded_code_points,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_LETTER_BITS = 21
_TRIGRAM_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LetterVectorSpace:
    """Letter vectors derived deterministically from the seed, so every task can compute them for any alphabet."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 8:
            raise ValueError("dimensions must be a multiple of 8, and at least 64")

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return one vector per trigram. Signs stay bit-packed until the end, so multiplication is an XOR."""
        packed = np.zeros((len(trigrams), self.dimensions // 8), np.uint8)
        for position in range(3):
            codes, letters = pd.factorize(
                (trigrams >> (position * _LETTER_BITS)) % (1 << _LETTER_BITS)
            )
            packed ^= np.roll(
                np.stack([self._letter(letter) for letter in letters]), position, axis=1
            )[codes]
        return (1 - 2 * np.unpackbits(packed, axis=1).view(np.int8)).astype(np.float32)

    def bundle(self, texts: pa.Array) -> np.ndarray:
        """Return one vector per text: the weighted sum of its trigram vectors."""
        trigrams, text_indices = _extract_trigrams(texts)
        codes, unique_trigrams = pd.factorize(trigrams)
        profiles = np.zeros((len(texts), self.dimensions))
        for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
            batch = unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE]
            flat_indices = (text_indices * len(batch) + (codes - start))[
                (codes >= start) & (codes < start + len(batch))
            ]
            counts = np.bincount(
                flat_indices, minlength=len(texts) * len(batch)
            ).reshape(len(texts), -1)
            profiles += _dampen_counts(counts.astype(np.float32)) @ self.bind(batch)
        return profiles

    def _letter(self, code_point: int) -> np.ndarray:
        random_bits = hashlib.shake_128(f"{self.seed}:{code_point}".encode()).digest(
            self.dimensions // 8
        )
        return np.frombuffer(random_bits, np.uint8)


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, in alphabetical order."""

    space: LetterVectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def closest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and its cosine similarity to that language's prototype."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            similarities = (
                _l2_normalize(self.space.bundle(texts)[has_letters]) @ self.prototypes.T
            ).round(9)
            labels[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["language", "score"]
        )


def fit_language_profiles(
    labelled_docs: DataFrame, space: LetterVectorSpace = LetterVectorSpace()
) -> LanguageProfiles:
    """Fit a prototype on all ``text`` of each non-null ``lang``. Duplicate rows count each time.

    Trigram counts are pre-aggregated before the shuffle so that a dominant language does not become a hot key, then
    summed and bundled. Only the prototypes are collected to the driver. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """

    def bundle_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, _), rows in batch.groupby(
                ["lang", np.arange(len(batch)) // _TRIGRAM_BATCH_SIZE]
            ):
                vector = np.einsum(
                    "t,td->d",
                    _dampen_counts(rows["count"].to_numpy()),
                    space.bind(rows["trigram"].to_numpy()),
                )
                yield pd.DataFrame(
                    {"lang": lang, "axis": np.arange(space.dimensions), "value": vector}
                )

    prototypes = (
        labelled_docs.where("lang IS NOT NULL")
        .select(col("lang").cast("string"), make_valid_utf8("text").alias("text"))
        .mapInArrow(_count_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInPandas(bundle_counts, "lang string, axis long, value double")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("vector"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    vectors = (
        prototypes["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, space.dimensions)
    )
    return LanguageProfiles(
        space, tuple(prototypes["lang"].to_pylist()), _l2_normalize(vectors)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity, 0 to 1) using only each row's full ``text``. No shuffle.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the profiles are empty.
    Ties between languages are broken alphabetically.
    """
    prediction = map_texts(
        col("text"), "struct<language: string, score: double>", profiles.closest
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Return the documents that ``identify_languages`` scores above ``min_score``, unchanged. Always drops ``und``.

    The default threshold is twice the standard deviation of the cosine similarity between unrelated vectors. It
    rejects most text in a script that no prototype covers, and keeps nearly all single words of a known language.
    """
    threshold = (
        2 / profiles.space.dimensions**0.5 if min_score is None else max(min_score, 0)
    )
    return docs.where(
        map_texts(
            col("text"), "double", lambda texts: profiles.closest(texts).field("score")
        )
        > threshold
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character trigrams of space-padded words, packed as integers, and the text index of each."""
    code_points, offsets = padded_code_points(normalize_texts(texts, keep_digits=False))
    code_points = code_points.astype(np.int64)
    is_letter = code_points[1:-1] != SPACE
    trigrams = (
        ((code_points[:-2] << _LETTER_BITS) | code_points[1:-1]) << _LETTER_BITS
    ) | code_points[2:]
    return trigrams[is_letter], offsets_to_segment_ids(offsets)[1:-1][is_letter]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            chunk_counts = pa.chunked_array(
                [
                    pc.value_counts(_extract_trigrams(chunk)[0])
                    for chunk in chunks(texts)
                ]
            )
            totals = (
                pa.Table.from_struct_array(chunk_counts)
                .group_by("values")
                .aggregate([("counts", "sum")])
            )
            columns = {
                "lang": pa.repeat(lang, len(totals)),
                "trigram": totals["values"],
                "count": totals["counts_sum"],
            }
            yield from pa.table(columns).to_batches()


def _dampen_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts sublinearly so common trigrams do not dominate. Rounding makes sums independent of order."""
    return np.rint(4 * np.sqrt(counts))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
