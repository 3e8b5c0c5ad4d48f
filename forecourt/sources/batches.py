"""Batch tracking for the append-only raw tables.

A load appends to several tables and then commits by appending to the ledger. Readers select batches
only from the ledger, so rows from an incomplete load are never visible and need no cleanup.
"""

import secrets
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, timestamp_add, unix_micros
from pyspark.sql.types import TimestampType

from forecourt.sources.feeds import BATCH_ID, FEED_NAME, LOADED_AT, Feed


class BatchError(LookupError):
    """Raised when no complete batch is available."""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def new_batch_id(loaded_at: datetime) -> str:
    """Generate a unique batch ID that sorts by load time, to the second."""
    return f"carga_{loaded_at:%Y%m%dT%H%M%S}_{secrets.token_hex(4)}"


def add_lineage_columns(
    df: DataFrame, feed_name: str | Column, batch_id: str | Column, loaded_at: datetime
) -> DataFrame:
    """Add the feed name, batch ID and load time to a DataFrame that already has the source file column."""
    return df.withColumns(
        {
            FEED_NAME: lit(feed_name),
            BATCH_ID: lit(batch_id),
            LOADED_AT: timestamp_ntz_literal(loaded_at),
        }
    )


def get_current_batch_id(ledger: DataFrame) -> str | None:
    """Return the latest committed batch ID, or None. Ties on load time are broken by the highest ID."""
    latest = (
        ledger.select(LOADED_AT, BATCH_ID)
        .orderBy(desc(LOADED_AT), desc(BATCH_ID))
        .first()
    )
    return latest[BATCH_ID] if latest else None


def filter_committed_rows(raw_table: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows that belong to committed batches."""
    return raw_table.join(ledger, BATCH_ID, "left_semi")


def list_committed_batch_ids(raw_table: DataFrame, ledger: DataFrame) -> list[str]:
    """Return the committed batch IDs present in the table, oldest first. Collects only one row per load."""
    load_times = ledger.groupBy(BATCH_ID).agg(F.max(LOADED_AT).alias(LOADED_AT))
    committed_batches = raw_table.select(BATCH_ID).distinct().join(load_times, BATCH_ID)
    return [
        batch_id
        for _, batch_id in sorted(
            committed_batches.select(LOADED_AT, BATCH_ID).collect()
        )
    ]


@dataclass
class RawBatch:
    """A reader for the raw feeds of one batch: ``requested_id`` if set, otherwise the latest committed batch.

    ``read`` opens a raw table by its feed's table name and ``read_ledger`` opens the ledger. Both are
    called lazily. A table without a batch ID column belongs to every batch.
    """

    read: Callable[[str], DataFrame]
    read_ledger: Callable[[], DataFrame]
    requested_id: str | None = None

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger of all batches."""
        return _with_utc_load_time(self.read_ledger())

    @cached_property
    def batch_id(self) -> str | None:
        """The selected batch ID, resolved once so that a concurrent commit cannot cause reads to mix batches."""
        return self.requested_id or get_current_batch_id(self.ledger)

    def history(self, feed: Feed) -> DataFrame:
        """Return the feed's rows from all batches, including uncommitted ones."""
        return feed.apply_contract(_with_utc_load_time(self.read(feed.table)))

    def rows(self, feed: Feed) -> DataFrame:
        """Return the feed's rows for this batch. Filtering on a literal ID enables partition and row group pruning."""
        df = self.history(feed)
        return (
            df.filter(col(BATCH_ID) == self.batch_id) if BATCH_ID in df.columns else df
        )


def _with_utc_load_time(df: DataFrame) -> DataFrame:
    if LOADED_AT in df.columns and isinstance(
        df.schema[LOADED_AT].dataType, TimestampType
    ):
        epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return df.withColumn(
            LOADED_AT, timestamp_add("MICROSECOND", unix_micros(LOADED_AT), epoch)
        )
    return df
