"""Detect benchmark contamination in training documents, including edited or loosely paraphrased items.

Rare word n-grams from the items serve as seeds. The passage around each seed match in a document is aligned with the
item using Smith-Waterman, and the score determines whether it is a leak. Words are lowercased alphanumeric sequences.

A seed is rare if its words are unlikely to co-occur by chance, based on their unigram frequencies in the corpus. The
n-gram's own frequency would be misleading: the more an item has leaked, the more frequent its n-grams are.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    xxhash64,
)

from forecourt.llm.frames import (
    hash_bin,
    with_exclusive_prefix_sum,
    unwrap_rows,
    wrap_rows,
)
from forecourt.llm.texts import (
    chunks,
    normalize_texts,
    hash_ngrams,
    hash_words,
    map_texts,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
)
from forecourt.runtime import scratch

MATCH, MISMATCH, GAP = 2, -1, -1

_LEAK_TYPE = pa.struct(
    {
        "similarity": pa.float64(),
        "item_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_LEAKS_DDL = "array<struct<similarity: double, item_id: long, start: long, end: long>>"


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for leak detection.

    Seeds are n-grams of ``seed_words`` words that have a per-position probability of at most ``seed_chance`` and occur
    at most ``template_uses`` times across the items. The rarer half of each item's n-grams are always seeds.

    A passage must score at least as high as an exact match of a ``min_similarity`` fraction of the item. That length
    is clamped between ``min_words`` and ``enough_words``, and never exceeds the length of the item.

    Items are sent to tasks in blocks of at most ``block_bytes`` plus one item. Each extra block rescans the corpus.
    """

    seed_words: int = 3
    seed_chance: float = 1e-7
    template_uses: int = 50
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 20
    block_bytes: int = 8 << 20


@dataclass(frozen=True)
class SeedIndex:
    """Inverted index from each distinct seed to its start positions in the hashed words of a block of items."""

    settings: LeakSettings
    item_ids: list[int | None]
    words: np.ndarray
    offsets: np.ndarray
    seeds: pd.Index
    seed_offsets: np.ndarray
    seed_positions: np.ndarray

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the best-matching passage for each leaked item in each text."""
        normalized, words, offsets = _words(texts)
        best_matches: list[dict[int, tuple[float, int, int]]] = [
            {} for _ in range(len(texts))
        ]
        for doc, item, span_start, span_end in self._passages(words, offsets):
            item_words = self.words[self.offsets[item] : self.offsets[item + 1]]
            score, start, end = smith_waterman(item_words, words[span_start:span_end])
            similarity = score / (MATCH * len(item_words))
            span_offset = span_start - offsets[doc]
            if (
                score >= MATCH * self._needed(len(item_words))
                and similarity > best_matches[doc].get(item, (0,))[0]
            ):
                best_matches[doc][item] = (
                    similarity,
                    span_offset + start,
                    span_offset + end,
                )
        return pa.array(
            [
                self._located(normalized[doc], matches)
                for doc, matches in enumerate(best_matches)
            ],
            pa.list_(_LEAK_TYPE),
        )

    def _needed(self, item_length: int) -> float:
        settings = self.settings
        return min(
            item_length,
            max(
                settings.min_words,
                min(settings.min_similarity * item_length, settings.enough_words),
            ),
        )

    def _passages(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate passages around seed matches, merging overlapping spans for the same document and item."""
        ngram_size = self.settings.seed_words
        seed_ids = self.seeds.get_indexer(hash_ngrams(words, ngram_size))
        hits = np.flatnonzero(seed_ids >= 0)
        match_counts = (
            self.seed_offsets[seed_ids[hits] + 1] - self.seed_offsets[seed_ids[hits]]
        )
        doc_positions = np.repeat(hits, match_counts)
        item_positions = self.seed_positions[
            concat_ranges(self.seed_offsets[seed_ids[hits]], match_counts)
        ]
        docs = np.searchsorted(offsets, doc_positions, "right") - 1
        items = np.searchsorted(self.offsets, item_positions, "right") - 1
        # Allow one insertion per item word on either side of the seed.
        span_starts = np.maximum(
            doc_positions - 2 * (item_positions - self.offsets[items]), offsets[docs]
        )
        span_ends = np.minimum(
            doc_positions + 2 * (self.offsets[items + 1] - item_positions),
            offsets[docs + 1],
        )
        spans = np.column_stack([docs, items, span_starts, span_ends])[
            doc_positions + ngram_size <= offsets[docs + 1]
        ]
        passage = None
        for doc, item, span_start, span_end in sorted(spans.tolist()):
            if passage and passage[:2] == (doc, item) and span_start <= passage[3]:
                passage = (*passage[:3], max(span_end, passage[3]))
                continue
            if passage:
                yield passage
            passage = (doc, item, span_start, span_end)
        if passage:
            yield passage

    def _located(
        self, normalized: pa.StringScalar, matches: dict[int, tuple[float, int, int]]
    ) -> list[tuple]:
        """Build leak records from the matches, converting word offsets to character offsets."""
        spans = (
            [word.span() for word in re.finditer("[^ ]+", normalized.as_py())]
            if matches
            else []
        )
        return [
            (similarity, self.item_ids[item], spans[start][0], spans[end - 1][1])
            for item, (similarity, start, end) in matches.items()
        ]


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end positions in ``passage``.

    Each cell stores ``score * scale + start``, so no traceback is needed. Horizontal gaps are computed with a
    running maximum, so the only loop is over the item's words.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_penalties = -GAP * scale * initial_row
    row, best = initial_row, (0, 0, 0)
    for word in item:
        cells = np.maximum(initial_row, row + GAP * scale)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells + gap_penalties) - gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), scale)
        if score > best[0]:
            best = (score, start, end)
    return best


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of the ``benchmark`` items (``item_id``, ``text``) in each text.

    Each leak has ``similarity`` (1 for an exact copy), ``item_id``, and zero-based ``start`` and ``end`` character
    offsets. Leaks are sorted by descending similarity. Texts are searched in full without a shuffle. Null and empty
    texts are never flagged, and an empty benchmark flags nothing. Items shorter than a seed are too short to indicate
    a leak and are ignored. Items are deduplicated by text, keeping the smallest id.
    """
    leaks = sort_array("leaks", asc=False)
    return unwrap_rows(
        _with_leaks(docs, benchmark, settings),
        contaminated=size("leaks") > 0,
        leaks=leaks,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags and return the rest unchanged."""
    return unwrap_rows(_with_leaks(docs, benchmark, settings).where(size("leaks") == 0))


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    items = (
        benchmark.where("text IS NOT NULL")
        .groupBy(make_valid_utf8("text").alias("text"))
        .agg(F.min(col("item_id").cast("long")).alias("item_id"))
    )
    hashed_items = scratch.materialize(items.withColumn("draw", xxhash64("text")))
    items_with_offsets = with_exclusive_prefix_sum(
        hashed_items,
        "ahead",
        octet_length("text"),
        [],
        hash_bin("draw"),
        ["draw", "text"],
    )
    num_blocks = math.ceil(
        (hashed_items.agg(F.sum(octet_length("text"))).first()[0] or 0)
        / settings.block_bytes
    )
    wrapped_docs = wrap_rows(docs, leaks=array().cast(_LEAKS_DDL))
    for block in range(num_blocks):
        if block:
            # Materialize the previous block's results so that no task holds two indexes in memory.
            wrapped_docs = scratch.materialize(wrapped_docs)
        index = _index(
            docs,
            items_with_offsets.where(
                f"ahead DIV {settings.block_bytes} = {block}"
            ).toArrow(),
            settings,
        )
        wrapped_docs = wrapped_docs.withColumn(
            "leaks",
            concat("leaks", map_texts(col("row.text"), _LEAKS_DDL, index.leaks)),
        )
    return wrapped_docs


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    normalized = normalize_texts(texts, keep_digits=True)
    words, offsets = split_words(normalized)
    return normalized, hash_words(words), offsets


def _index(docs: DataFrame, items: pa.Table, settings: LeakSettings) -> SeedIndex:
    _, words, offsets = _words(items["text"].combine_chunks().cast(pa.string()))
    codes, vocabulary = pd.factorize(words)
    word_log_probs = np.log(_estimate_word_probabilities(docs, pd.Index(vocabulary)))[
        codes
    ]
    ngrams = hash_ngrams(words, settings.seed_words)
    item_indices = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(
        item_indices[: len(ngrams)] == item_indices[settings.seed_words - 1 :]
    )
    ngram_log_probs = pd.Series(
        sum(word_log_probs[starts + i] for i in range(settings.seed_words))
    )
    # Template boilerplate does not distinguish items, so assign it probability 1 (log probability 0).
    ngram_log_probs[
        ngram_log_probs.groupby(ngrams[starts]).transform("size")
        > settings.template_uses
    ] = 0
    thresholds = np.maximum(
        ngram_log_probs.groupby(item_indices[starts]).transform("median"),
        math.log(settings.seed_chance),
    )
    starts = starts[ngram_log_probs <= thresholds]
    starts = starts[np.argsort(ngrams[starts], kind="stable")]
    seeds, first_indices = np.unique(ngrams[starts], return_index=True)
    seed_offsets = np.append(first_indices, len(starts))
    return SeedIndex(
        settings,
        items["item_id"].to_pylist(),
        words,
        offsets,
        pd.Index(seeds),
        seed_offsets,
        starts,
    )


def _estimate_word_probabilities(docs: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Return the smoothed unigram probability in the corpus of each word in ``vocabulary``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for texts in chunks(batch["text"]):
                counts += np.bincount(
                    vocabulary.get_indexer(_words(texts)[1]) + 1, minlength=len(counts)
                )
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(make_valid_utf8("text").alias("text")).mapInArrow(
        count_words, "word long, count long"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    # Index 0 counts all out-of-vocabulary words.
    counts = np.ones(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] += totals["count"].to_numpy()
    return counts[1:] / counts.sum()
