"""Mix sources to target weights using systematic sampling.

All documents in a source have the same expected copy count: the source's target divided by its
size. A seeded offset is added to the cumulative sum of these counts, and a document is emitted once
for each integer its interval crosses. Documents are sorted by size, so a source's sampled word count
differs from its target by less than the size of its longest document.

The cumulative sum is computed at three levels (sizes per source, hash buckets per size, documents
per bucket) so that a large source or duplicate group is not concentrated in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from commentlab.llm import columns
from commentlab.llm.words import VERBATIM_TRANSLATION, split_words
from commentlab.sources.files import materialize_scratch_table

_NUM_BUCKETS = 4096
_CELL_KEYS = ("source", "size", "lot")
# Use decimal arithmetic so that rounding errors cannot add or drop a copy.
_DECIMAL_TYPE = "decimal(18,12)"


@dataclass(frozen=True)
class MixConfig:
    """Target ``budget`` times the corpus word count, with at most ``max_epochs`` per source."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to sources sorted by code point, nulls last."""
    source_idx = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = get(
        lit([float(weight) for weight in weight_cycle]), source_idx % len(weight_cycle)
    )
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each row, given ``weights`` (``source``, ``weight``).

    Returns ``doc_id``, ``source``, ``size`` (word count, split on ASCII whitespace),
    ``source_size``, ``target`` (the source's target word count) and ``copies``. Any budget a source
    cannot fill within ``max_epochs`` is redistributed to the other sources by weight.

    Null texts have size 0, and a null source is treated as a regular source. Sources with no words
    or no positive weight are not sampled; weights for a repeated source are summed. Rows with null
    or duplicate ids are sampled individually. The plan depends on the rows and seed, not row order.
    """
    plan = _build_mix_plan(docs, col("doc_id"), weights, config)
    return plan.select(
        col("row").alias("doc_id"), "source", "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate rows per ``plan_mix``, keeping all columns and adding a zero-based ``copy`` index.

    If a ``copy`` column already exists, underscores are added to the new column's name.
    """
    sampled = _build_mix_plan(docs, struct("*"), weights, config).filter(
        col("copies") > 0
    )
    copy_idx = explode(sequence(lit(0), col("copies") - 1))
    return sampled.select(
        "row.*", copy_idx.alias(columns.get_unique_column_name(docs, "copy"))
    )


def _build_mix_plan(
    docs: DataFrame, payload: Column, weights: DataFrame, config: MixConfig
) -> DataFrame:
    row_hash = xxhash64("doc_id", "text", lit(config.seed))
    bucketed = docs.select(
        payload.alias("row"),
        "source",
        columns.make_text_udf(_count_words, pa.int64())("text").alias("size"),
        row_hash.alias("draw"),
    ).withColumn("lot", pmod("draw", lit(_NUM_BUCKETS)))
    counts = materialize_scratch_table(bucketed.groupBy(*_CELL_KEYS).count())
    cell_offsets = _compute_cell_offsets(
        counts, _compute_source_targets(counts, weights, config)
    )

    plan = _add_null_safe_key(bucketed, *_CELL_KEYS).join(
        _add_null_safe_key(cell_offsets, *_CELL_KEYS), "key", "left"
    )
    rank_in_source = col("before") + row_number().over(
        Window.partitionBy("key").orderBy("draw")
    )
    plan = plan.select(
        "*", "key.*", rank_in_source.cast("decimal(15,0)").alias("place")
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _DECIMAL_TYPE
    )
    offset = (pmod(xxhash64("source", lit(config.seed)), lit(2**30)) / 2**30).cast(
        _DECIMAL_TYPE
    )
    cumulative_copies = col("place") * expected_copies + offset
    copies = floor(cumulative_copies) - floor(cumulative_copies - expected_copies)
    return plan.withColumn("copies", copies.cast("bigint"))


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(split_words(texts, VERBATIM_TRANSLATION).counts)


def _compute_source_targets(
    counts: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target word count by water-filling over one row per source.

    Sources saturate in order of capacity per unit weight. Assuming a prefix of them is saturated
    gives a candidate level (words per unit weight) for the rest; the true level is the maximum.
    """
    sizes = counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    weights = weights.filter(col("weight") > 0).groupBy("source")
    weights = weights.agg(F.sum(col("weight").cast("double")).alias("weight"))
    sources = _add_null_safe_key(sizes, "source").join(
        _add_null_safe_key(weights, "source"), "key", "left"
    )

    weight = col("weight")
    capacity = when(
        weight.isNotNull(), config.max_epochs * col("source_size")
    ).otherwise(0.0)
    window = Window.orderBy(capacity / weight, "key")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = config.budget * F.sum("source_size").over(
        full_window
    ) - _exclusive_prefix_sum(capacity, window)
    remaining_weight = F.sum(weight).over(full_window) - _exclusive_prefix_sum(
        weight, window
    )
    level = when(weight.isNotNull(), try_divide(remaining_words, remaining_weight))
    target = least(capacity, weight * F.max("level").over(full_window))
    return sources.withColumn("level", level).select(
        "key.*", "source_size", target.alias("target")
    )


def _compute_cell_offsets(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each cell's source size, source target and row offset in the source (``before``)."""
    count = col("count")
    sizes = counts.groupBy("source", "size").agg(F.sum(count).alias("count"))
    size_offset = _exclusive_prefix_sum(
        count, Window.partitionBy("key").orderBy("size")
    )
    sizes = _add_null_safe_key(sizes, "source").join(
        _add_null_safe_key(targets, "source"), "key"
    )
    sizes = sizes.select(
        "key.*", "size", "source_size", "target", size_offset.alias("smaller")
    )
    cells = _add_null_safe_key(counts, "source", "size").join(
        _add_null_safe_key(sizes, "source", "size"), "key"
    )
    cell_offset = col("smaller") + _exclusive_prefix_sum(
        count, Window.partitionBy("key").orderBy("lot")
    )
    return cells.select(
        "key.*", "lot", "source_size", "target", cell_offset.alias("before")
    )


def _exclusive_prefix_sum(value: Column, window: Window) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _add_null_safe_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Replace ``key_cols`` with a ``key`` struct for use as a null-safe join key."""
    return df.withColumn("key", struct(*key_cols)).drop(*key_cols)
