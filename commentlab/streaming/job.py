"""Base classes and shared utilities for streaming jobs.

Comments can arrive weeks late and labels at any time, so no watermark could safely evict rows from
Spark's state store. Stateful operators also send all rows for a hot key to one task. The jobs
therefore persist state in a few Parquet parts clustered by key, and process each micro-batch with
batch joins and aggregations. Spark replays an interrupted batch from its checkpoint with the same
batch ID, and stored tables count each batch ID once, which gives exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from commentlab.sources.tables import SCHEMAS

MAX_FILE_AGE_DAYS = 36_500


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
    max_file_age_days: int = MAX_FILE_AGE_DAYS,
) -> DataFrame:
    """Stream Parquet files arriving under a directory, using the table's declared schema.

    Spark tracks each file until it is ``max_file_age_days`` older than the newest one, and ignores
    incoming files beyond that age. The default is large enough that no file is skipped. If file
    timestamps reflect arrival time, a limit of a few days keeps the tracking state bounded.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    reader = reader.option("maxFileAge", f"{max_file_age_days}d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and all its output under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists.

        With a trigger ``interval`` such as ``"5 minutes"``, the job runs until it is stopped.
        Without one, it processes all available data and terminates.
        """
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(stream).awaitTermination()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that connects the stream to the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch. Safe to read while the job runs."""


class MicroBatchJob(StreamJob):
    """A streaming job that processes each micro-batch as a DataFrame via ``foreachBatch``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.narrow(stream).writeStream.foreachBatch(self.process)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Filter rows and prune columns before ``foreachBatch``, to allow pushdown to the scan."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch and persist the results. Implementations must be idempotent."""
