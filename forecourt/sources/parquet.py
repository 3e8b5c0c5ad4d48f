"""Readers for previously loaded raw tables, stored in one directory as ``<table>.parquet`` files or subdirectories."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.batches import RawBatch

LEDGER_TABLE = "load_log"


def table_path(folder: str, table: str) -> str:
    """Return the table's Parquet path under ``folder``."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, table))


def open_batch(
    spark: SparkSession, folder: str, batch_id: str | None = None
) -> RawBatch:
    """Open the feeds in ``folder`` for ``batch_id``, defaulting to the latest committed batch."""
    read = cache(partial(read_table, spark, folder))
    return RawBatch(read, partial(read, LEDGER_TABLE), batch_id)
