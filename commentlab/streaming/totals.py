"""Persistent running totals for streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.sources.stored import StoredTable


class RunningTotals:
    """Maintains sums per key. Every non-key column is treated as a count.

    Each batch writes only its own increments, which may be negative and are aggregated on read.
    Small parts are periodically compacted into larger ones to keep reads cheap.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.table = StoredTable(spark, path, schema)
        self.keys = keys

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add a batch's increments to the totals. Idempotent for a given ``batch_id``."""
        self.table.accumulate(increments, batch_id, combine=self._sum)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the totals, limited to batch IDs less than ``before`` if it is given."""
        return self._sum(self.table.read(before))

    def _sum(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in self.keys]
        return df.groupBy(*self.keys).agg(*sums)
