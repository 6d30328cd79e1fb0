"""Helpers for repartitioning and scoped caching."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from commentlab.sources.jvm import estimate_input_bytes

SMALL_BYTES_PER_CORE = 64 * 1024 * 1024
PORTION_BYTES = 8 * 1024 * 1024

_MAX_PORTIONS = 2**17
_UNKNOWN_BYTES = 2**63 - 1


def get_parallelism(rows: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return rows.sparkSession.sparkContext.defaultParallelism


def is_small_input(rows: DataFrame) -> bool:
    """Check whether the plan's total input is known to be below the per-core size threshold."""
    return estimate_input_bytes(rows) < SMALL_BYTES_PER_CORE * get_parallelism(rows)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with few files or row groups would otherwise run in only a few tasks. Large inputs
    already have enough splits and are not shuffled.
    """
    return (
        rows.repartition(get_parallelism(rows))
        if not rows.isStreaming and is_small_input(rows)
        else rows
    )


def rebalance(rows: DataFrame) -> DataFrame:
    """Rebalance partitions after an operation that can introduce skew, such as a join."""
    return (
        rows.repartition(get_parallelism(rows))
        if is_small_input(rows)
        else rows.hint("rebalance")
    )


def deal(rows: DataFrame) -> DataFrame:
    """Repartition round-robin before a fan-out. Unlike ``rebalance``, balance rows, not bytes."""
    num_partitions = (
        0
        if is_small_input(rows)
        else int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartition(max(num_partitions, get_parallelism(rows)))


def repartition_by_size(rows: DataFrame) -> DataFrame:
    """Repartition in proportion to input size before exploding texts into terms.

    Larger inputs get more tasks rather than longer ones. Falls back to ``deal`` if size is unknown.
    """
    if rows.isStreaming:
        return rows
    input_bytes = estimate_input_bytes(rows)
    if input_bytes >= _UNKNOWN_BYTES:
        return deal(rows)
    tasks_per_core = max(
        1, math.ceil(input_bytes / PORTION_BYTES / get_parallelism(rows))
    )
    return rows.repartition(min(tasks_per_core * get_parallelism(rows), _MAX_PORTIONS))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
