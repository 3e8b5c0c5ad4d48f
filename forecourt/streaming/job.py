"""Base class and feed reader shared by the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.runtime import scratch, storage
from forecourt.sources.feeds import LOADED_AT, SOURCE_FILE, Feed
from forecourt.sources.versions import NoCommittedStepError


def stream_feed(
    spark: SparkSession, feed: Feed, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a raw feed's Parquet files as a stream, using the feed's declared schema."""
    string_columns_ddl = ", ".join(
        f"{name} string" for name in (*feed.columns, SOURCE_FILE)
    )
    reader = spark.readStream.schema(f"{string_columns_ddl}, {LOADED_AT} timestamp_ntz")
    # The file source requires a directory or a glob. Converting the path to a glob also supports single files.
    parent, _, name = scratch.qualify_path(spark, path).rstrip("/").rpartition("/")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{parent}/{{{name}}}"
    )


class StreamingJob(ABC):
    """Base class for jobs that apply micro-batches of a raw feed to tables under ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = scratch.qualify_path(spark, folder)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's folder."""
        return storage.join(self.folder, name)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def figures(self, df: DataFrame) -> DataFrame:
        """Compute the result from the given ``prepare`` output alone, without reading stored state."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of ``prepare``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from storage."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        With a ``trigger_interval`` such as ``1 minute``, the query keeps running. Otherwise it stops once all
        available input is processed.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result, which is empty if no data has arrived yet."""
        self.start(stream).awaitTermination()
        try:
            return self.result()
        except NoCommittedStepError:
            return self.figures(
                self.prepare(self.spark.createDataFrame([], stream.schema))
            )
