"""Parquet-backed tables with exactly-once writes for incremental jobs.

Each step of a job (a micro-batch or a load) writes a new data folder, then a commit file that references it.
Readers see only committed folders, so partial writes from a failed step are invisible. Replayed steps are
detected by id, and stored files are immutable.
"""

import json
import uuid
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, lit
from pyspark.sql.types import StructType

from forecourt.operators.ranking import top_n
from forecourt.runtime import scratch, storage

StepId = int | str


class NoCommittedStepError(LookupError):
    """Raised when a table has no committed steps, so its schema is unknown."""


class AppendLog:
    """An append-only table with one commit per step. Concurrent writers are not supported.

    If ``period`` is set, each step is partitioned by that column so that filters on it can prune partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str | None = None):
        self.spark = spark
        self.period = period
        self.folder = scratch.qualify_path(spark, folder)
        self._commit_folder = storage.join(self.folder, "_commits")

    def steps(self) -> list[StepId]:
        """Return the committed step ids, oldest first."""
        return list(self._commits())

    def append(self, step: StepId, df: DataFrame) -> None:
        """Write and commit ``df`` as ``step``. Do nothing if the step is already committed."""
        commits = self._commits()
        if step not in commits:
            part_id = f"{len(commits):08d}-{uuid.uuid4().hex[:8]}"
            writer = (
                df.hint("rebalance", self.period).write.partitionBy(self.period)
                if self.period
                else df.write
            )
            writer.parquet(self._part_folder(part_id))
            commit_name = f"{part_id}_{quote(json.dumps(step), safe='')}"
            storage.write_json(
                storage.join(self._commit_folder, commit_name), df.schema.toDDL()
            )

    def read(self, steps: Sequence[StepId] | None = None) -> DataFrame:
        """Read the rows of the given steps, or of all committed steps by default."""
        commits = self._commits()
        if not commits:
            raise NoCommittedStepError(f"Nothing is stored in {self.folder} yet")
        schema = storage.read_json(
            storage.join(self._commit_folder, max(commits.values()))
        )
        folders = [
            self._part_folder(commits[step])
            for step in (commits if steps is None else steps)
        ]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*folders)
        )
        return df.select(*StructType.fromDDL(schema).names)

    def _commits(self) -> dict[StepId, str]:
        """Map each step id to its commit file name, oldest first.

        The file name encodes the part id and the step id. The file contains the schema.
        """
        names = (
            name
            for name, _ in storage.list_folder(self._commit_folder)
            if not name.startswith(".")
        )
        return {json.loads(unquote(name.partition("_")[2])): name for name in names}

    def _part_folder(self, commit_name: str) -> str:
        return storage.join(self.folder, f"log_part={commit_name.partition('_')[0]}")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by steps with increasing ids.

    Each step stores only the keys it changes, and reads return the latest row per key. Every ``compact_after``
    steps the table is compacted into a snapshot, which bounds the read cost. ``period`` is the partition
    column: a low-cardinality key column, such as the month.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_after: int = 16,
        period: str | None = None,
    ):
        self.keys = list(keys)
        self.compact_after = compact_after
        self.period = period
        self._changes = AppendLog(spark, storage.join(folder, "changes"), period)
        self._snapshots = AppendLog(spark, storage.join(folder, "snapshots"), period)

    def steps(self) -> list[int]:
        """Return the committed step ids, oldest first."""
        return self._changes.steps()

    def upsert(
        self, step: int, df: DataFrame, affected_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete any keys in ``affected_keys`` that are missing from ``df``."""
        changes = df.withColumn("_exists", lit(True))
        if affected_keys is not None:
            changes = affected_keys.select(*self.keys).join(changes, self.keys, "left")
        self._changes.append(
            step, changes.withColumn("_step", lit(step).cast("bigint"))
        )
        if len(self._pending()) >= self.compact_after:
            self._snapshots.append(self.steps()[-1], self._latest())

    def changed_keys(self, step: int) -> DataFrame:
        """Return the keys that a committed step upserted or deleted."""
        return self._changes.read([step]).select(*self.keys)

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``key_filter``, which must contain only key columns."""
        return self._latest(key_filter).drop("_exists", "_step")

    def _pending(self) -> list[int]:
        last_compacted_step = max(self._snapshots.steps(), default=None)
        return [
            step
            for step in self.steps()
            if last_compacted_step is None or step > last_compacted_step
        ]

    def _latest(self, key_filter: DataFrame | None = None) -> DataFrame:
        pending_steps = self._pending()
        snapshot_steps = self._snapshots.steps()[-1:]
        df = self._changes.read(pending_steps)
        if snapshot_steps:
            df = df.unionByName(self._snapshots.read(snapshot_steps))
        if key_filter is not None:
            if self.period in key_filter.columns:
                df = df.filter(
                    col(self.period).isin(
                        key_filter.agg(collect_set(self.period)).first()[0]
                    )
                )
            df = df.join(key_filter, key_filter.columns, "left_semi").select(
                *df.columns
            )
        if len(pending_steps) + len(snapshot_steps) > 1:
            df = top_n(df, self.keys, [desc("_step")], 1).drop("place")
        return df.filter("_exists")
