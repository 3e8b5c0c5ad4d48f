"""Toxicity scoring with a linear classifier over character n-grams (NBSVM; Wang and Manning, 2012).

Each n-gram gets a naive Bayes log-count ratio of its frequency in toxic versus non-toxic texts. A text's features are
its n-gram counts scaled by those ratios, and logistic regression learns the feature weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from forecourt.llm.logistic import fit_logistic, sigmoid
from forecourt.llm.texts import (
    SPACE,
    chunks,
    map_texts,
    offsets_to_segment_ids,
    padded_code_points,
)
from forecourt.runtime import scratch

_HASH_BITS = 22


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    Training uses at most ``max_labels`` labelled documents, sampled by a hash of their id. N-grams of the given
    ``widths`` are ranked by information gain and the top ``features`` are selected. Each task fits about
    ``rows_per_fit`` documents with an L2 ``penalty``, and the resulting weights are averaged.
    """

    widths: tuple[int, ...] = (3, 4, 5, 6)
    features: int = 2048
    max_labels: int = 50_000
    rows_per_fit: int = 10_000
    penalty: float = 0.001


@dataclass(frozen=True)
class NgramFeatures:
    """The selected n-grams, as sorted hashes, and their naive Bayes log-count ratios."""

    widths: tuple[int, ...]
    ngrams: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format (rows, columns, values), sorted by row.

        Counts are normalized by the square root of the text length, so one or two insults can flag a short text
        while a long one needs more than a chance occurrence.
        """
        feature_mask = np.zeros(1 << _HASH_BITS, bool)
        feature_mask[self.ngrams] = True
        packed_keys, counts = np.unique(
            _encode_ngram_occurrences(texts, self.widths, feature_mask),
            return_counts=True,
        )
        rows = packed_keys >> _HASH_BITS
        columns = np.searchsorted(self.ngrams, packed_keys % (1 << _HASH_BITS))
        return (
            rows,
            columns,
            counts
            * self.ratios[columns]
            / np.sqrt(pc.utf8_length(texts).to_numpy()[rows] + 2),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted linear classifier with one weight per feature. ``bias`` is the log-odds of a text with no features."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, columns, values = self.features.of(texts)
        return pa.array(
            sigmoid(
                np.bincount(rows, values * self.weights[columns], len(texts))
                + self.bias
            )
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the full ``text`` of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Labels with a null id or value are ignored, and a document is toxic if any of its labels is. Documents are
    deduplicated by id, keeping the lexicographically greatest text. With only one class, or no labels, the model
    predicts the smoothed proportion of toxic examples for every text.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.max_labels)
    )
    examples = scratch.materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(make_valid_utf8(F.max("text")).alias("text"))
    )
    total_count, toxic_count = examples.agg(count("*"), count_if("toxic")).first()
    if toxic_count in (0, total_count):
        empty_features = NgramFeatures(
            settings.widths, np.empty(0, np.int64), np.empty(0)
        )
        return ToxicityModel(
            empty_features,
            np.empty(0),
            math.log((toxic_count + 1) / (total_count - toxic_count + 1)),
        )
    features = _select_features(
        examples, toxic_count, total_count - toxic_count, settings
    )
    weights = _fit_weights(
        examples,
        features,
        math.ceil(total_count / settings.rows_per_fit),
        settings.penalty,
    )
    return ToxicityModel(features, weights[:-1], weights[-1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``), without a shuffle.

    Each ``text`` is scored as a whole. A null text is treated as empty, and an empty text gets the model's base rate.
    """
    score = map_texts(col("text"), "double", model.scores)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _encode_ngram_occurrences(
    texts: pa.Array, widths: tuple[int, ...], feature_mask: np.ndarray | None = None
) -> np.ndarray:
    """Pack each n-gram occurrence into an integer, with the row index in the high bits and the hash in the low bits.

    If ``feature_mask`` is given, only the n-grams it selects are included.
    """
    code_points, offsets = padded_code_points(pc.utf8_lower(texts))
    code_points = np.maximum(code_points, SPACE)
    row_ids = offsets_to_segment_ids(offsets)
    rolling_hashes = np.zeros_like(code_points)
    packed_keys = []
    for width in range(1, max(widths) + 1):
        last_chars = code_points[width - 1 :]
        rolling_hashes = (rolling_hashes[: len(last_chars)] + last_chars) * np.uint32(
            0x9E3779B1
        )
        if width in widths:
            hashes = rolling_hashes >> (32 - _HASH_BITS)
            starts = (
                np.arange(len(hashes))
                if feature_mask is None
                else np.flatnonzero(feature_mask.take(hashes))
            )
            starts = starts[row_ids[starts] == row_ids[starts + (width - 1)]]
            packed_keys.append((row_ids[starts] << _HASH_BITS) | hashes[starts])
    return np.concatenate(packed_keys)


def _select_features(
    examples: DataFrame, toxic_count: int, clean_count: int, settings: ToxicitySettings
) -> NgramFeatures:
    """Compute per-class document frequencies and select the n-grams with the highest information gain."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for batch in batches:
            for label in (False, True):
                for texts in chunks(
                    batch["text"].filter(pc.equal(batch["toxic"], label)), 1 << 18
                ):
                    packed_keys = np.sort(
                        _encode_ngram_occurrences(texts, settings.widths)
                    )
                    doc_ngrams = packed_keys[np.diff(packed_keys, prepend=-1) > 0] % (
                        1 << _HASH_BITS
                    )
                    np.add.at(counts[int(label)], doc_ngrams, np.int32(1))
        seen_ngrams = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "ngram": seen_ngrams,
                "clean": counts[0, seen_ngrams],
                "toxic": counts[1, seen_ngrams],
            }
        )

    # Additive smoothing: one pseudocount, split in proportion to class size, keeps a rare n-gram's log ratio near 0.
    smoothing = 1 / (toxic_count + clean_count)
    p_toxic = F.sum("toxic") / toxic_count + smoothing
    p_clean = F.sum("clean") / clean_count + smoothing
    p_overall = (F.sum("toxic") + F.sum("clean")) / (
        toxic_count + clean_count
    ) + smoothing
    gain = toxic_count * p_toxic * log(
        p_toxic / p_overall
    ) + clean_count * p_clean * log(p_clean / p_overall)
    top_ngrams = (
        examples.select("text", "toxic")
        .mapInArrow(count_document_frequencies, "ngram long, clean int, toxic int")
        .groupBy("ngram")
        .agg(log(p_toxic / p_clean).alias("ratio"), gain.alias("gain"))
        .orderBy(desc("gain"), "ngram")
        .limit(settings.features)
        .toArrow()
        .sort_by("ngram")
    )
    return NgramFeatures(
        settings.widths, top_ngrams["ngram"].to_numpy(), top_ngrams["ratio"].to_numpy()
    )


def _fit_weights(
    examples: DataFrame, features: NgramFeatures, num_shards: int, penalty: float
) -> np.ndarray:
    """Fit a logistic regression on each of ``num_shards`` disjoint shards and average the weights. The bias is last."""

    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        rows, columns, values = features.of(texts)
        entries = pa.StructArray.from_arrays(
            [pa.array(columns, pa.int32()), pa.array(values)], ["column", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), entries
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        entries = shard["entries"].combine_chunks()
        columns, values = (field.to_numpy() for field in entries.flatten().flatten())
        rows = entries.value_parent_indices().to_numpy()
        labels = shard["toxic"].to_numpy()
        weights = fit_logistic(
            rows, columns, values, labels, len(features.ngrams), penalty
        )
        return pa.table({"part": shard["part"][:1], "weights": [weights]})

    shard_models = (
        examples.select(
            "doc_id",
            "toxic",
            pmod(F.hash("doc_id"), lit(num_shards)).alias("part"),
            map_texts(
                col("text"), "array<struct<column: int, value: double>>", to_sparse_rows
            ).alias("entries"),
        )
        .groupBy("part")
        .applyInArrow(fit_shard, "part int, weights array<double>")
        .collect()
    )
    return np.mean([row.weights for row in sorted(shard_models)], axis=0)
