"""Landing-zone file listings as DataFrames with one row per path.

The columns are ``relative_path``, ``is_dir``, ``size_bytes`` and ``sha256`` (the last two are null for an unreadable
file), plus the file contents, either inline in ``content`` or referenced by ``uri``. Tasks stream a ``uri`` from
storage, so those files can be any size and their contents are never shuffled.
"""

import hashlib
import io
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, lower, substr, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.functions import ColumnOrName
from forecourt.runtime import scratch, storage
from forecourt.runtime.literals import create_local_dataframe
from forecourt.runtime.workload import repartition_across_cores

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Record = dict[str, Any]

# A file's contents are read through one of these columns.
CONTENT_COLUMNS = ("content", "uri")

BLOCK_BYTES = 1 << 20
_BATCH_BYTES = 16 * BLOCK_BYTES
_ROW_BYTES = 2048


def from_table(landing_files: DataFrame) -> DataFrame:
    """Build a file listing from a table of ``relative_path``, ``is_dir`` and ``content``."""
    return landing_files.selectExpr(
        "relative_path",
        "is_dir",
        "bigint(length(content)) AS size_bytes",
        "sha2(content, 256) AS sha256",
        "content",
        "string(NULL) AS uri",
    )


def from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Build a recursive listing of the files and directories under ``root``."""
    root = scratch.qualify_path(spark, root).rstrip("/")
    top_level = [
        (storage.join(root, name), is_dir) for name, is_dir in storage.list_folder(root)
    ]
    entries = list_recursively(
        create_local_dataframe(spark, top_level, "uri string, is_dir boolean")
    )
    return from_paths(
        entries.select(substr("uri", lit(len(root) + 2)).alias("relative_path")), root
    )


def list_recursively(entries: DataFrame, skip_hidden: bool = False) -> DataFrame:
    """Return ``entries`` (``uri``, ``is_dir``) and their descendants, which inherit any other columns.

    Executors list one level at a time, so even the subdirectories of a single entry are listed in parallel.
    """

    def list_children(parent: Record) -> Iterator[Record]:
        for name, is_dir in storage.list_folder(parent["uri"]):
            if not (skip_hidden and name.startswith(".")):
                yield {"uri": storage.join(parent["uri"], name), "is_dir": is_dir}

    current_level = entries
    inherited_columns = entries.drop("uri", "is_dir").columns
    while not (directories := current_level.where("is_dir")).isEmpty():
        children = map_files(
            repartition_across_cores(directories, "uri"),
            list_children,
            inherited_columns,
            "uri string, is_dir boolean",
        )
        current_level = scratch.materialize(children)
        entries = entries.unionByName(current_level)
    return entries


def from_paths(paths: DataFrame, root: str) -> DataFrame:
    """Build a listing of each ``relative_path`` that exists under ``root``. Files are hashed eagerly and only once."""
    spark = paths.sparkSession
    root = scratch.qualify_path(spark, root)

    def read_metadata(entry: Record) -> Iterator[Record]:
        uri = storage.join(root, entry["relative_path"])
        metadata = {"uri": uri, "is_dir": False}
        with suppress(OSError):
            metadata["is_dir"] = storage.is_folder(uri)
            with open_bytes(metadata) as stream:
                digest = hashlib.file_digest(stream, "sha256")
                metadata |= {
                    "size_bytes": stream.seek(0, io.SEEK_END),
                    "sha256": digest.hexdigest(),
                }
        if metadata["is_dir"] is not None:
            yield metadata

    partitioned_paths = repartition_across_cores(
        paths.select("relative_path"), "relative_path"
    )
    metadata_ddl = (
        "is_dir boolean, size_bytes bigint, sha256 string, content binary, uri string"
    )
    return scratch.checkpoint(
        map_files(partitioned_paths, read_metadata, ["relative_path"], metadata_ddl)
    )


def with_content(files: DataFrame) -> DataFrame:
    """Return ``relative_path`` and ``content``, reading ``uri`` if set. Each file must be readable and fit in a row."""

    def read_content(file: Record) -> Iterator[Record]:
        with open_bytes(file) as stream:
            yield {"content": stream.read()}

    fetched_df = map_files(
        files.where("uri IS NOT NULL"),
        read_content,
        ["relative_path"],
        "content binary",
    )
    return files.where("uri IS NULL").select(*fetched_df.columns).union(fetched_df)


def is_readable() -> Column:
    """Return a predicate that matches readable files."""
    return expr("NOT is_dir AND size_bytes IS NOT NULL")


def has_suffix(suffix: str) -> Column:
    """Return a case-insensitive predicate for paths ending in ``suffix``, which must be lowercase."""
    return lower("relative_path").endswith(suffix)


def base_name(path: ColumnOrName) -> Column:
    """Return the path component after the last slash or backslash."""
    return substring_index(substring_index(path, "/", -1), "\\", -1)


def open_bytes(file: Record) -> BinaryIO:
    """Open a file record's contents as a seekable binary stream. Runs on executors."""
    if file.get("content") is not None:
        return io.BytesIO(file["content"])
    source = storage.open_file(file["uri"])
    if source.size() > BLOCK_BYTES:
        return io.BufferedReader(source, BLOCK_BYTES)
    with source:
        return io.BytesIO(source.read())


def compute_sha256(file: Record) -> str:
    """Compute the SHA-256 hex digest of a file's current contents. Runs on executors."""
    with open_bytes(file) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def map_files(
    files: DataFrame,
    func: Callable[[Record], Iterable[Record]],
    passthrough_columns: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each file on the executors. The records it yields must match the ``result_ddl`` schema.

    Output is flushed based on the size of ``text`` or ``content``, so a task buffers only a few blocks at a time.
    """
    schema = StructType(
        [
            *(files.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(result_ddl),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file in (row for batch in batches for row in batch.to_pylist()):
            for record in func(file):
                buffer.append(
                    {name: file[name] for name in passthrough_columns} | record
                )
                buffered_bytes += _ROW_BYTES + len(
                    record.get("text") or record.get("content") or ""
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files.mapInArrow(process_partition, schema)
