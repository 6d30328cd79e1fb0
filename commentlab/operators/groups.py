"""Grouping operations that scale to very large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so a skewed group
    shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def newest(
    rows: DataFrame, key: str = "id", by: Sequence[str] = ("retrieved_on",)
) -> DataFrame:
    """Deduplicate on ``key``, keeping the row with the highest values in the ``by`` columns.

    Partial aggregation means each task shuffles one row per key, regardless of duplicates.
    """
    value_cols = [name for name in rows.columns if name != key]
    latest = rows.groupBy(key).agg(
        max_by(struct(*value_cols), struct(*by)).alias("_newest")
    )
    return latest.select(key, "_newest.*").select(rows.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``join_keys``, treating nulls as equal."""
    aliases = {name: f"_other_{name}" for name in join_keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions).drop(
        *aliases.values()
    )
