"""Shared working storage. Everything lies below ``spark.checkpoint.dir``, so it outlives any executor."""

import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_ROOT_VARIABLE = "FORECOURT_LOCAL_SCRATCH"

# Unlike Spark's default codec, zstd uses entropy coding, which halves the hex row keys that dominate the fact tables.
# Parquet v2 also dictionary-encodes wide decimals and stores the lengths of unique strings separately from their bytes.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "PARQUET_2_0",
}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that Spark and ``runtime.storage`` resolve the same location."""
    path = os.fspath(path)
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path):
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path on {default_fs}, not {path}")
    return default_fs.rstrip("/") + path


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Only a local session may leave it unconfigured. It then falls back to the environment variable named by
    ``LOCAL_ROOT_VARIABLE``, or else to a directory under the warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = os.environ.get(LOCAL_ROOT_VARIABLE) or storage.join(
            spark.conf.get("spark.sql.warehouse.dir"), "scratch"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return qualify_path(spark, root)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return storage.join(
        get_checkpoint_root(spark), f"forecourt_{purpose}_{uuid.uuid4().hex[:12]}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read it back, giving later joins accurate sizes and column pruning."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
