"""Write and read a corpus as one stream of token ids in compressed binary files. File I/O runs on the executors.

The file format is defined in ``planes``. A Parquet manifest, committed last, lists the files in order. Orphan files
from failed or speculative tasks are not listed, so they are never read.
"""

import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, shiftright, xxhash64

from forecourt.llm.encoding import TextEncoder
from forecourt.llm.frames import with_exclusive_prefix_sum
from forecourt.llm.planes import ID_TYPE, PlaneFile, encode_file
from forecourt.llm.texts import chunks, lengths_to_offsets
from forecourt.runtime import scratch, storage
from forecourt.runtime.workload import repartition_across_cores

MANIFEST = "manifest"

_MANIFEST_SCHEMA = "part int, number int, file string, n_tokens long"
_CHUNK_BYTES = 4 << 20
_READ_BATCH_IDS = 1 << 21


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 16,
    file_ids: int = 1 << 22,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null text is treated as empty and produces only ``end_id``. Null document ids sort first, and rows with duplicate
    ids are all kept, ordered by text hash. Files roll over at a document boundary after reaching ``file_ids`` tokens
    and are compressed in blocks of ``block_ids`` tokens. Empty input produces an empty manifest. The write fails if
    ``output_dir`` already contains a manifest.
    """
    spark = docs.sparkSession
    output_dir = scratch.qualify_path(spark, output_dir)
    # Python workers reuse broadcast values across tasks, which preserves the encoder and its word cache.
    worker_state = spark.sparkContext.broadcast(
        {"tokenizer": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, pa.Table]]:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(state["tokenizer"])
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in chunks(batch["text"], _CHUNK_BYTES):
                encoded = state["encoder"].encode(texts)
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                documents = pa.table(
                    {"doc_id": doc_ids[: len(texts)], "n_tokens": np.diff(offsets) + 1}
                )
                yield np.insert(
                    encoded.values.to_numpy(), offsets[1:], end_id
                ), documents
                doc_ids = doc_ids[len(texts) :]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, (token_ids, documents) in enumerate(
            _batch_into_files(encode_batches(batches), file_ids)
        ):
            file_name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:8]}.planes"
            storage.write_file(
                storage.join(output_dir, file_name),
                encode_file(token_ids, documents, block_ids),
            )
            manifest_key = {
                "part": np.int32([partition_id]),
                "number": np.int32([file_index]),
            }
            yield pa.record_batch(
                manifest_key | {"file": [file_name], "n_tokens": [len(token_ids)]}
            )

    sort_keys = ["doc_id", "tie"]
    normalized_docs = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    sorted_docs = (
        normalized_docs.withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        storage.join(output_dir, MANIFEST)
    )
    worker_state.unpersist()


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the whole stream. ``ids`` is a binary column of little-endian unsigned
    32-bit integers.
    """
    input_dir = scratch.qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with storage.open_file(
                    storage.join(input_dir, entry["file"])
                ) as source:
                    yield from _read_document_batches(PlaneFile(source), entry["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        storage.join(input_dir, MANIFEST)
    )
    files = with_exclusive_prefix_sum(
        manifest,
        "start",
        col("n_tokens"),
        [],
        shiftright("part", 8),
        ["part", "number"],
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return repartition_across_cores(files.select("file", "start"), "file").mapInArrow(
        read_partition, schema
    )


def _batch_into_files(
    encoded_chunks: Iterator[tuple[np.ndarray, pa.Table]], file_ids: int
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    token_buffer, document_buffer = [], []
    for token_ids, documents in encoded_chunks:
        token_buffer.append(token_ids)
        document_buffer.append(documents)
        if sum(map(len, token_buffer)) >= file_ids:
            yield np.concatenate(token_buffer), pa.concat_tables(document_buffer)
            token_buffer, document_buffer = [], []
    if token_buffer:
        yield np.concatenate(token_buffer), pa.concat_tables(document_buffer)


def _read_document_batches(
    file: PlaneFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = file.documents["doc_id"].combine_chunks()
    offsets = lengths_to_offsets(file.documents["n_tokens"].to_numpy())
    batch_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _READ_BATCH_IDS, prepend=-1)
    ).tolist()
    for start, stop in zip(
        batch_starts, [*batch_starts[1:], len(doc_ids)], strict=True
    ):
        bounds = offsets[start : stop + 1]
        doc_tokens = np.split(file.ids(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0])
        packed_ids = pa.array(
            [
                token_ids.astype(ID_TYPE, copy=False).tobytes()
                for token_ids in doc_tokens
            ],
            pa.binary(),
        )
        columns = [
            doc_ids[start:stop],
            file_start + bounds[:-1],
            np.diff(bounds),
            packed_ids,
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
