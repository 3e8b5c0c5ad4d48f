"""Build sets of hashed word shingles and partition them into candidate components by prefix filtering.

Unrelated texts have a Jaccard distance at or near 1 from each other and from any pivot, so the triangle inequality
cannot prune them. Prefix filtering can: with shingles sorted by ascending frequency, two sets with similarity t share
a shingle in the first (1 - t) fraction of each. A set whose prefix shingles occur nowhere else has no match. The other
sets form components connected by shared prefix shingles, and a similar pair never spans two components.
"""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, octet_length, pmod

from forecourt.llm.frames import find_components
from forecourt.llm.texts import (
    chunks,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_words,
)
from forecourt.operators.joins import attach_group_stats

SLICE_BYTES = 6 << 20

_COUNTS_DDL = "slice int, bucket int, keys binary, counts binary"
_SETS_DDL = "n_shingles long, fingerprint binary, shingles binary, rarest array<long>"


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces a single
    shingle of all its words, and a text with no words produces none.
    """
    values = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for chunk in chunks(texts):
        words, offsets = split_words(pc.ascii_lower(chunk))
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - (width - 1), np.minimum(lengths, 1))
        padded = np.insert(hash_words(words), np.repeat(offsets[1:], width - 1), 0)
        hashes = hash_ngrams(padded, width)[
            concat_ranges(offsets[:-1] + (width - 1) * np.arange(len(chunk)), counts)
        ]
        shingle_offsets = lengths_to_offsets(counts)
        for start, stop in zip(
            shingle_offsets[:-1].tolist(), shingle_offsets[1:].tolist(), strict=True
        ):
            hashes[start:stop].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[shingle_offsets[:-1][counts > 0]] = True
        values.append(hashes[is_first])
        sizes.append(segment_sums(is_first, shingle_offsets))
    return np.concatenate(values), lengths_to_offsets(np.concatenate(sizes))


def compute_shingle_features(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute ``n_shingles`` for each (``doc_id``, ``key``, ``text``) row, and its shingle set if it may have a match.

    The set is returned as ``shingles``, with a ``fingerprint`` and its prefix, ``rarest``, which overlaps the prefix of
    any match. Texts are hash-partitioned into slices of about ``SLICE_BYTES``. Shingle counts are pre-aggregated per
    slice and summed per bucket, and totals above 1 are sent back to the slices, so even a shingle that occurs in every
    document is shuffled only once per slice. Counting uses truncated hashes; a collision overestimates a shingle's
    frequency but cannot cause a missed match.
    """
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 100)).first()[0] or 0
    )
    num_slices = max(
        math.ceil(total_bytes / SLICE_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    shift = np.uint64(32 - (num_slices - 1).bit_length())

    def count_shingles(rows: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            build_shingle_sets(rows["text"], width)[0] >> shift, return_counts=True
        )
        buckets = (keys >> np.uint64(32)).astype(np.int32)
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        slice_ids = np.full(len(starts), rows["slice"][0].as_py())
        return _pack_counts(
            slice_ids, buckets[starts], keys, counts, np.append(starts, len(keys))
        )

    def build_features(rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        values, offsets = build_shingle_sets(rows["text"], width)
        keys, totals, bucket_offsets = _unpack_counts(global_counts)
        buckets = np.repeat(
            global_counts["bucket"].to_numpy().astype(np.uint64),
            np.diff(bucket_offsets),
        )
        key_idx = pd.Index(buckets << np.uint64(32) | keys).get_indexer(values >> shift)
        frequencies = np.append(totals, np.uint32(1))[key_idx]
        base_columns = {
            "doc_id": rows["doc_id"],
            "key": rows["key"],
            "n_shingles": np.diff(offsets),
        }
        return pa.table(
            base_columns
            | _encode_candidate_sets(values, offsets, frequencies, threshold)
        )

    by_slice = texts.withColumn(
        "slice", pmod(col("key.high"), lit(num_slices)).cast("int")
    ).groupBy("slice")
    totals = (
        by_slice.applyInArrow(count_shingles, _COUNTS_DDL)
        .groupBy("bucket")
        .applyInArrow(_merge_counts, _COUNTS_DDL)
    )
    schema = f"{texts.select('doc_id', 'key').schema.toDDL()}, {_SETS_DDL}"
    return by_slice.cogroup(totals.groupBy("slice")).applyInArrow(
        build_features, schema
    )


def find_candidate_components(sets: DataFrame) -> DataFrame:
    """Return the component id (``island``) of each ``node`` that shares a ``rarest`` shingle with another node."""
    postings = sets.select("node", explode("rarest").alias("shingle"))
    edges = (
        attach_group_stats(postings, ["shingle"], hub=F.min("node"))
        .select("node", "hub")
        .where("node != hub")
    )
    components = find_components(edges.distinct())
    return components.union(components.select("root", "root").distinct()).toDF(
        "node", "island"
    )


def _encode_candidate_sets(
    values: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> dict:
    sizes = np.diff(offsets)
    num_shared = segment_sums(frequencies > 1, offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    fingerprints, sets, prefixes = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero((sizes > 0) & (num_shared >= min_overlap)):
        segment = slice(offsets[row], offsets[row + 1])
        order = np.argsort(frequencies[segment], kind="stable")
        prefixes[row] = values[segment][
            order[sizes[row] - num_shared[row] : sizes[row] - min_overlap[row] + 1]
        ].view(np.int64)
        sets[row] = values[segment].tobytes()
        fingerprints[row] = xxhash.xxh3_128_digest(sets[row])
    return {
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "shingles": pa.array(sets, pa.binary()),
        "rarest": pa.array(prefixes, pa.list_(pa.int64())),
    }


def _merge_counts(rows: pa.Table) -> pa.Table:
    keys, counts, offsets = _unpack_counts(rows)
    codes, _ = pd.factorize(keys)
    totals = np.minimum(np.bincount(codes, counts), np.iinfo(np.uint32).max)[codes]
    is_shared = totals > 1
    merged = _pack_counts(
        rows["slice"],
        rows["bucket"],
        keys[is_shared],
        totals[is_shared],
        lengths_to_offsets(is_shared)[offsets],
    )
    return merged.filter(pc.greater(pc.binary_length(merged["keys"]), 0))


def _pack_counts(
    slice_ids, bucket_ids, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Build one row per slice and bucket, with the low 32 bits of its keys and their counts as packed arrays."""

    def pack_uint32(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(values.astype(np.uint32)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    id_columns = {
        "slice": np.asarray(slice_ids, np.int32),
        "bucket": np.asarray(bucket_ids, np.int32),
    }
    return pa.table(
        id_columns | {"keys": pack_uint32(keys), "counts": pack_uint32(counts)}
    )


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = (
        np.frombuffer(b"".join(rows[name].to_pylist()), np.uint32)
        for name in ("keys", "counts")
    )
    return (
        keys,
        counts,
        lengths_to_offsets(pc.binary_length(rows["keys"]).to_numpy() // 4),
    )
