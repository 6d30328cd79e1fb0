"""Seed expansion over the bipartite graph of context patterns and identifier instances.

Patterns and instances are scored alternately. A pattern's confidence is its chance-corrected
precision: the fraction of its distinct instances labelled with one kind, adjusted for the base
rate. An instance's confidence is the noisy-OR of the trusted patterns it occurs in. Edges are
deduplicated, so duplicate documents count once. Both steps use joins and partial aggregation,
which tolerate hot keys.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    product,
    struct,
    try_divide,
)

from commentlab.sources.files import materialize_scratch_table

# Pseudo-count of unlabelled instances, so a few seeds don't inflate the base rate of a small corpus.
_BACKGROUND_INSTANCES = 100


@dataclass(frozen=True)
class BootstrapConfig:
    """A pattern is trusted once it has ``min_support`` labelled instances and ``min_confidence``."""

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6


def expand_seeds(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``instance``, ``kind`` and ``confidence`` for the seeds and all inferred instances.

    ``edges`` has distinct rows of ``pattern`` and ``instance``, and ``seeds`` has ``instance`` and
    ``kind``. Each instance gets its highest-confidence kind; ties go to the kind that sorts last.
    """
    seeds = materialize_scratch_table(
        _select_most_confident_kind(seeds.withColumn("confidence", lit(1.0)))
    )
    degrees = edges.groupBy("pattern").agg(count("*").alias("degree"))
    degrees = materialize_scratch_table(
        degrees.filter(col("degree") >= config.min_support)
    )
    population_size = (
        edges.select("instance").distinct().count() + _BACKGROUND_INSTANCES
    )
    labelled, labelled_count = seeds, seeds.count()
    for _ in range(config.iterations):
        patterns = materialize_scratch_table(
            _find_trusted_patterns(edges, degrees, labelled, population_size, config)
        )
        if patterns.isEmpty():
            break
        error_probability = product(1 - col("confidence"))
        candidates = edges.join(patterns, "pattern").groupBy("instance", "kind")
        candidates = candidates.agg((1 - error_probability).alias("confidence"))
        labelled = materialize_scratch_table(
            _select_most_confident_kind(candidates)
            .join(seeds, "instance", "left_anti")
            .union(seeds)
        )
        previous_count = labelled_count
        labelled_count = labelled.count()
        if labelled_count == previous_count:
            break
    return labelled


def _find_trusted_patterns(
    edges: DataFrame,
    degrees: DataFrame,
    labelled: DataFrame,
    population_size: int,
    config: BootstrapConfig,
) -> DataFrame:
    base_rates = labelled.groupBy("kind").agg(
        (F.sum("confidence") / population_size).alias("chance")
    )
    votes = edges.join(labelled, "instance").groupBy("pattern", "kind")
    votes = votes.agg(F.sum("confidence").alias("votes"), count("*").alias("support"))
    precision = col("votes") / (col("degree") + 1)
    max_gain = greatest(1 - col("chance"), lit(0))
    confidence = try_divide(precision - col("chance"), max_gain)
    return (
        votes.filter(col("support") >= config.min_support)
        .join(degrees, "pattern")
        .join(broadcast(base_rates), "kind")
        .select("pattern", "kind", confidence.alias("confidence"))
        .filter(col("confidence") >= config.min_confidence)
    )


def _select_most_confident_kind(instances: DataFrame) -> DataFrame:
    best = instances.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("instance", "best.kind", "best.confidence")
