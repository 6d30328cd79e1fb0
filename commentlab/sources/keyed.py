"""Stored tables that support looking up small batches of keys without a full scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64

from commentlab.sources.stored import COMPRESSION, StoredTable

BUCKETS = 2**16
ROW_GROUP_BYTES = 2**20

_BUCKET = "key_bucket"


class BucketedTable(StoredTable):
    """A table clustered by the hash bucket of its key and stored in small Parquet row groups.

    Lookups push bucket and key range predicates down to the Parquet reader, which skips row groups
    that cannot match. The bucket filter handles arbitrarily ordered keys. The range filter handles
    many keys from a short time period, since IDs mostly increase over time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        super().__init__(spark, path, schema)
        self.key = key

    def near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return all rows matching the single-column ``keys``, possibly with false positives."""
        paths = [part.path for part in self.parts(before)]
        df = self.spark.read.schema(f"{self.schema}, {_BUCKET} int").parquet(*paths)
        return df.filter(self._might_match(keys) if paths else lit(False)).drop(_BUCKET)

    def _might_match(self, keys: DataFrame) -> Column:
        (key_column,) = keys.columns
        stats = keys.agg(
            collect_set(_bucket(key_column)), F.min(key_column), F.max(key_column)
        )
        buckets, min_key, max_key = stats.first()
        if min_key is None:
            return lit(False)
        in_range = col(self.key).between(min_key, max_key)
        # An IN list this long prunes little data but would still be evaluated for every row group.
        if len(buckets) > BUCKETS / 2:
            return in_range
        # A SQL string sends the list in one Py4J call, whereas isin() makes one call per value.
        in_buckets = expr(f"{_BUCKET} IN ({', '.join(map(str, buckets))})")
        return in_buckets & in_range

    def _save(self, df: DataFrame, path: str) -> None:
        bucketed = df.withColumn(_BUCKET, _bucket(self.key)).hint("rebalance", _BUCKET)
        writer = bucketed.sortWithinPartitions(_BUCKET, self.key).write
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression=COMPRESSION
        )


def _bucket(key: str) -> Column:
    return pmod(xxhash64(key), BUCKETS).cast("int")
