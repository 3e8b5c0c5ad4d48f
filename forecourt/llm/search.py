"""Exact top-k search by inner product, with columnar branch-and-bound (BOND; de Vries et al., 2002).

Vectors are packed into columnar blocks, and every query block is paired with every candidate block. For each pair, a
task accumulates scores a few dimensions at a time. The contribution of the remaining dimensions is bounded by the
product of the two remaining norms, so candidates that cannot reach the current k-th best score are pruned, and the
rest are compacted before the next dimensions are read.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
)

from forecourt.runtime import scratch

_INT64_INFO = np.iinfo(np.int64)
_MAX_TASKS = 100_000
_QUERY_BATCH_SIZE = 64
# Above this fraction of active pairs, a dense matrix product is cheaper than gathering the active pairs.
_COMPACTION_THRESHOLD = 0.1


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. They do not affect the result.

    A block holds about ``block_values`` components. Larger blocks reduce replication in the shuffle. A task processes
    a block's candidates in stripes of size ``stripe``, and prunes after every ``step`` dimensions.
    """

    block_values: int = 1 << 22
    stripe: int = 8192
    step: int = 8


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        "vec_id", vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, 1-based ``rank``, ``vec_id``, inner product ``score``.

    Both inputs must be in the format returned by ``quantize``. Candidates with the query's id are excluded, and ties
    are broken by ascending id. Duplicate rows count as separate queries or candidates. Shorter vectors are
    zero-padded, and scores that overflow 64 bits are clipped. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, candidate_block in zip(
                batch["queries"], batch["candidates"], strict=True
            ):
                yield from _search_blocks(
                    _deserialize_block(query_block),
                    _deserialize_block(candidate_block),
                    k,
                    layout,
                )

    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    query_blocks, num_query_blocks = _blocks(queries, "queries", layout.block_values, 1)
    candidate_blocks, num_candidate_blocks = _blocks(
        candidates, "candidates", layout.block_values, parallelism
    )
    join_keys = ["queries_block", "candidates_block"]
    num_tasks = min(num_query_blocks * num_candidate_blocks, _MAX_TASKS)
    query_replicas = query_blocks.withColumn(
        join_keys[1], explode(sequence(lit(0), lit(num_candidate_blocks - 1)))
    )
    candidate_replicas = candidate_blocks.withColumn(
        join_keys[0], explode(sequence(lit(0), lit(num_query_blocks - 1)))
    )
    block_pairs = query_replicas.repartition(num_tasks, *join_keys).join(
        candidate_replicas.repartition(num_tasks, *join_keys).hint("merge"), join_keys
    )
    matches = block_pairs.mapInArrow(
        search_partition, "query_row long, query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _blocks(
    vectors: DataFrame, name: str, block_values: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Pack vectors into serialized columnar blocks. Return the blocks and the number of possible block ids."""

    def serialize_block(rows: pa.Table) -> pa.Table:
        vector_array = rows["vector"].combine_chunks()
        lengths = vector_array.value_lengths().to_numpy()
        padded = np.zeros((len(rows), lengths.max()), np.int64)
        padded[np.arange(lengths.max()) < lengths[:, None]] = (
            vector_array.flatten().to_numpy()
        )
        min_dtype = np.min_scalar_type(
            min(int(padded.min(initial=0)), -1 - int(padded.max(initial=0)))
        )
        sink = io.BytesIO()
        np.savez(
            sink,
            rows=rows["row"],
            ids=rows["vec_id"],
            columns=np.ascontiguousarray(padded.T, min_dtype),
        )
        return pa.table({f"{name}_block": rows["block"][:1], name: [sink.getvalue()]})

    num_vectors, num_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = max(
        min_blocks, math.ceil(num_vectors * max(num_dims or 0, 32) / block_values)
    )
    numbered = vectors.select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("long"),
        col("vector").cast("array<long>"),
    )
    bucketed = scratch.materialize(numbered).withColumn(
        "block", pmod(F.hash("row"), lit(num_blocks))
    )
    return (
        bucketed.groupBy("block").applyInArrow(
            serialize_block, f"{name}_block int, {name} binary"
        ),
        num_blocks,
    )


def _deserialize_block(block: pa.BinaryScalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(block.as_py())))


def _search_blocks(
    queries: dict, candidates: dict, k: int, layout: SearchLayout
) -> Iterator[pa.RecordBatch]:
    num_dims = min(len(queries["columns"]), len(candidates["columns"]))
    query_matrix = queries["columns"][:num_dims]
    candidate_matrix = candidates["columns"][:num_dims]
    # Process the highest-energy dimensions first so that the bound on the remaining ones tightens fastest.
    energy = np.square(query_matrix, dtype=float).sum(axis=1) * np.square(
        candidate_matrix, dtype=float
    ).sum(axis=1)
    dim_order = np.argsort(-energy, kind="stable")
    # Doubles represent integers below 2**53 exactly. Larger scores are summed as Python integers.
    score_bound = (
        np.abs(query_matrix, dtype=float).max(initial=0)
        * np.abs(candidate_matrix, dtype=float).max(initial=0)
        * num_dims
    )
    dtype = float if score_bound < 2**53 else object
    query_matrix, thresholds = query_matrix[dim_order].astype(dtype), np.full(
        query_matrix.shape[1], -np.inf
    )
    for stripe in _iter_slices(candidate_matrix.shape[1], layout.stripe):
        columns = candidate_matrix[dim_order, stripe].astype(dtype)
        ids = candidates["ids"][stripe]
        tail_norms = remaining_norms(columns, layout.step)
        for batch in _iter_slices(len(thresholds), _QUERY_BATCH_SIZE):
            allowed = queries["ids"][batch, None] != ids
            batch_queries = query_matrix[:, batch]
            batch_thresholds = thresholds[batch]
            query_idx, candidate_idx, scores = branch_and_bound(
                batch_queries,
                columns,
                tail_norms,
                allowed,
                batch_thresholds,
                k,
                layout.step,
            )
            scores = np.clip(scores, -_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
            ranked = np.lexsort((ids[candidate_idx], -scores, query_idx))
            best = ranked[
                np.arange(len(ranked)) - np.searchsorted(query_idx, query_idx[ranked])
                < k
            ]
            query_keys = {
                "query_row": queries["rows"][batch][query_idx[best]],
                "query_id": queries["ids"][batch][query_idx[best]],
            }
            yield pa.record_batch(
                query_keys | {"vec_id": ids[candidate_idx[best]], "score": scores[best]}
            )


def _iter_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def branch_and_bound(
    queries: np.ndarray,
    candidates: np.ndarray,
    candidate_tail_norms: np.ndarray,
    allowed: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    step: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and full score of each ``allowed`` pair that was not pruned.

    ``thresholds`` holds a lower bound on each query's k-th best score and is tightened in place.
    """
    query_tail_norms = remaining_norms(queries, step)
    num_steps = math.ceil(len(queries) / step)
    partial_scores = np.zeros(allowed.shape, queries.dtype)
    active = allowed
    steps_done = 0
    while steps_done < num_steps and active.mean() >= _COMPACTION_THRESHOLD:
        dims = slice(steps_done * step, (steps_done + 1) * step)
        partial_scores += queries[dims].T @ candidates[dims]
        steps_done += 1
        np.maximum(
            thresholds,
            _kth_score_lower_bound(
                queries, candidates, np.where(active, partial_scores, -np.inf), k
            ),
            out=thresholds,
        )
        active = active & (
            partial_scores
            + np.outer(query_tail_norms[steps_done], candidate_tail_norms[steps_done])
            >= thresholds[:, None]
        )
    query_idx, candidate_idx = np.nonzero(active)
    scores = partial_scores[query_idx, candidate_idx]
    for steps_done in range(steps_done + 1, num_steps + 1):
        for dim in range((steps_done - 1) * step, min(steps_done * step, len(queries))):
            scores += queries[dim, query_idx] * candidates[dim, candidate_idx]
        keep_mask = (
            scores
            + query_tail_norms[steps_done, query_idx]
            * candidate_tail_norms[steps_done, candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        scores = scores[keep_mask]
    return query_idx, candidate_idx, scores


def _kth_score_lower_bound(
    queries: np.ndarray, candidates: np.ndarray, partial_scores: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score by fully scoring the best partial match per segment."""
    num_segments = min(4 * k, partial_scores.shape[1])
    if num_segments < k:
        return np.full(len(partial_scores), -np.inf)
    segment_size = partial_scores.shape[1] // num_segments
    best_idx = (
        partial_scores[:, : num_segments * segment_size]
        .reshape(len(partial_scores), num_segments, segment_size)
        .argmax(axis=2)
    )
    best_idx += np.arange(num_segments) * segment_size
    scores = (queries[:, :, None] * candidates[:, best_idx]).sum(axis=0).astype(float)
    scores[np.take_along_axis(partial_scores, best_idx, axis=1) == -np.inf] = -np.inf
    return np.sort(scores, axis=1)[:, -k]


def remaining_norms(columns: np.ndarray, step: int) -> np.ndarray:
    """Return each vector's tail norms, inflated to cover rounding error. Row ``i`` excludes the first ``i`` steps."""
    squares = np.square(columns.astype(float))
    suffix_sums = np.vstack(
        [np.cumsum(squares[::-1], axis=0)[::-1][::step], np.zeros(columns.shape[1])]
    )
    return np.sqrt(suffix_sums) + 1e-6 * np.sqrt(suffix_sums[0])
