"""Streaming ingestion of comment dumps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from commentlab.sources.dumps import COMMENT_FIELDS, parse_comments
from commentlab.streaming.job import StreamJob

_OUTPUT_SCHEMA = f"line_id bigint, file_name string, {COMMENT_FIELDS}, bad_line string, status string"


class CommentIngestion(StreamJob):
    """Parses a stream of ``line_id``, ``file_name`` and ``line`` into Parquet, without a shuffle.

    Valid records go to ``output/status=record`` and malformed lines to ``output/status=broken``.
    One file sink writes both partitions, so each line is parsed once and both commit atomically.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        status = when(col("bad_line").isNull(), "record").otherwise("broken")
        parsed = parse_comments(stream).withColumn("status", status)
        sink = parsed.writeStream.format("parquet").partitionBy("status")
        return sink.option("path", f"{self.folder}/output")

    def result(self) -> DataFrame:
        return self._committed("record").drop("bad_line")

    def broken_lines(self) -> DataFrame:
        """Return the quarantined malformed lines with their line IDs and source files."""
        return self._committed("broken").select("line_id", "file_name", "bad_line")

    def _committed(self, status: str) -> DataFrame:
        # Spark uses the sink's metadata log to skip failed batches only when reading from its root.
        output = self.spark.read.schema(_OUTPUT_SCHEMA).parquet(f"{self.folder}/output")
        return output.filter(col("status") == status).drop("status")
