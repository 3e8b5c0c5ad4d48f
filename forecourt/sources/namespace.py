"""Access to the Spark catalog schema that holds the raw, model and audit tables."""

import posixpath
import re
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from forecourt.runtime import scratch, storage
from forecourt.runtime.literals import create_local_dataframe
from forecourt.runtime.workload import small_partition_count

_IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)
_QUALIFIED_NAME_PATTERN = re.compile(r"\w+(\.\w+)?", re.ASCII)


class Namespace:
    """Reads and publishes tables by name. The schema is created by the first write.

    Without a ``location``, tables are managed by the session's catalog. With one, they are external tables in
    its subdirectories, and ``attach`` registers them in a session that has no persistent metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        file_format: str = "parquet",
    ):
        if not _QUALIFIED_NAME_PATTERN.fullmatch(name.strip()):
            raise ValueError(
                f"A namespace is 'schema' or 'catalog.schema', not {name!r}"
            )
        self.spark = spark
        self.name = name.strip()
        self.location = scratch.qualify_path(spark, location) if location else None
        self.file_format = file_format
        self._creating = threading.Lock()

    @classmethod
    def in_scratch(cls, spark: SparkSession, purpose: str) -> "Namespace":
        """Return a new, empty namespace in shared scratch storage."""
        path = scratch.new_scratch_path(spark, purpose)
        return cls(spark, posixpath.basename(path), path)

    def identifier(self, table: str) -> str:
        """Validate the table name and return its qualified SQL identifier."""
        if not _IDENTIFIER_PATTERN.fullmatch(table):
            raise ValueError(f"Not a table name: {table!r}")
        return f"{self.name}.{table}"

    def has(self, table: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.identifier(table))

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.identifier(table))

    def publish(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table's schema and data in all partitions, and return the stored table."""
        writer = (
            self._writer(table, df)
            .partitionBy(*partition_by)
            .option("partitionOverwriteMode", "static")
        )
        writer.mode("overwrite").saveAsTable(self.identifier(table))
        return self.measured(table) if partition_by else self.read(table)

    def measured(self, table: str) -> DataFrame:
        """Compute size statistics and return the table. Without them, Spark assumes a partitioned table is huge."""
        self.spark.sql(
            f"ANALYZE TABLE {self.identifier(table)} COMPUTE STATISTICS NOSCAN"
        )
        return self.read(table)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows by column name, evolving the schema for new columns without rewriting existing files."""
        if self.has(table):
            target_types = dict(self.read(table).dtypes)
            if new_columns := [
                f"`{name}` {dtype}"
                for name, dtype in df.dtypes
                if name not in target_types
            ]:
                self.spark.sql(
                    f"ALTER TABLE {self.identifier(table)} ADD COLUMNS ({', '.join(new_columns)})"
                )
            df = df.withColumns(
                {
                    name: lit(None).cast(dtype)
                    for name, dtype in target_types.items()
                    if name not in df.columns
                }
            )
        self._writer(table, df).mode("append").partitionBy(*partition_by).saveAsTable(
            self.identifier(table)
        )

    def append_partition(
        self, table: str, df: DataFrame, column: str, value: str | int
    ) -> None:
        """Append to a static partition. Every row must have ``value`` in the partition ``column``.

        A dynamic partition insert would sort each task's rows by that column and spill on large inputs.
        """
        self.append(table, df.limit(0), [column])
        # An empty partition would leave a directory from which ``attach`` cannot infer a schema.
        if df.isEmpty():
            return
        target_columns = self.read(table).drop(column).columns
        aligned_df = df.selectExpr(
            *(
                f"`{name}`" if name in df.columns else f"NULL AS `{name}`"
                for name in target_columns
            )
        )
        target = f"{self.identifier(table)} PARTITION (`{column}` = :value)"
        self.spark.sql(
            f"INSERT INTO {target} SELECT * FROM {{rows}}",
            {"value": value},
            rows=aligned_df,
        )

    def bucketed(
        self, df: DataFrame, keys: Sequence[str], sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``df`` as small buckets in scratch storage so later jobs can group by ``keys`` without a shuffle.

        Bucketing requires a catalog table. It is dropped immediately, but the returned DataFrame still reads its files.
        """
        path = scratch.new_scratch_path(self.spark, "buckets")
        name = self.identifier(posixpath.basename(path))
        num_buckets = (
            small_partition_count(df) or self.spark.sparkContext.defaultParallelism
        )
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys, *sort_by)
        )
        self._create()
        try:
            writer.saveAsTable(name, "parquet", path=path, **scratch.PARQUET_OPTIONS)
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def expose(self, view: str, table: str) -> None:
        """Create or replace a view that aliases the table without copying it."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier(view)} WITH SCHEMA EVOLUTION"
            f" AS SELECT * FROM {self.identifier(table)}"
        )

    def tables(self) -> dict[str, str]:
        """Map each table name in the namespace to its type: ``TABLE`` or ``VIEW``."""
        if not self.spark.catalog.databaseExists(self.name):
            return {}
        view_names, all_names = (
            {
                row[1]
                for row in self.spark.sql(
                    f"SHOW {object_type} IN {self.name}"
                ).collect()
                if not row.isTemporary
            }
            for object_type in ("VIEWS", "TABLES")
        )
        return {
            name: "VIEW" if name in view_names else "TABLE"
            for name in sorted(all_names | view_names)
        }

    def inventory(self) -> DataFrame:
        """Return ``tables`` as a DataFrame of ``table_name`` and ``table_type``."""
        return create_local_dataframe(
            self.spark, self.tables().items(), "table_name string, table_type string"
        )

    def attach(self) -> "Namespace":
        """Register the table directories that an earlier session wrote under ``location``."""
        for table, is_dir in self._visible_entries():
            if (
                is_dir
                and _IDENTIFIER_PATTERN.fullmatch(table)
                and self._is_detached(table)
            ):
                self._create()
                path = storage.join(self.location, table)
                self.spark.catalog.createTable(
                    self.identifier(table), path, self.file_format, mergeSchema="true"
                )
                if any(
                    is_partition for _, is_partition in self._visible_entries(table)
                ):
                    self.spark.catalog.recoverPartitions(self.identifier(table))
        return self

    def _visible_entries(self, *names: str) -> list[tuple[str, bool]]:
        entries = (
            storage.list_folder(storage.join(self.location, *names))
            if self.location
            else []
        )
        return [(name, is_dir) for name, is_dir in entries if name[0] not in "._"]

    def _is_detached(self, table: str) -> bool:
        return bool(self._visible_entries(table)) and not self.has(table)

    def _create(self) -> None:
        escaped_location = (
            (self.location or "").replace("\\", "\\\\").replace("'", "\\'")
        )
        with self._creating:
            if not self.spark.catalog.databaseExists(self.name):
                location_clause = (
                    f"LOCATION '{escaped_location}'" if escaped_location else ""
                )
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {self.name} {location_clause}"
                )

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        # Spark clears a table's directory when it creates the table, even in append mode.
        if self._is_detached(table):
            raise FileExistsError(
                f"{self.location}/{table} holds files but is not a table of {self.name}; attach it"
            )
        self._create()
        writer = df.write.format(self.file_format)
        if self.file_format == "parquet":
            writer = writer.options(**scratch.PARQUET_OPTIONS)
        return (
            writer.option("path", storage.join(self.location, table))
            if self.location
            else writer
        )
