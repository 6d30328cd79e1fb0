"""Distributed connected components using randomized graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from commentlab.sources.files import materialize_scratch_table

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) edges to a ``label`` node in its component.

    Each iteration draws a new random ranking, relabels every node with the lowest-ranked nearby
    node, and drops self-loops. This collapses a star in one iteration and shrinks any graph,
    including long chains, by a constant factor. Neighbors are only ever aggregated, so nodes with
    millions of them do not cause task skew. Once at most ``EDGES_PER_TASK`` edges remain, they are
    contracted in a single task. Each iteration is written to shared storage to survive executor
    loss.
    """
    edges = materialize_scratch_table(edges)
    label_mappings = []
    while edges.count() > EDGES_PER_TASK:
        label_mappings.append(
            materialize_scratch_table(
                _choose_representatives(edges, step=len(label_mappings))
            )
        )
        for side in ("left", "right"):
            edges = _relabel_nodes(edges, side, label_mappings[-1])
        edges = materialize_scratch_table(
            edges.filter(col("left") != col("right")).distinct()
        )
    labels = edges.coalesce(1).mapInArrow(
        _compute_local_components, edges.toDF("node", "label").schema
    )
    for mapping in reversed(label_mappings):
        labels = _relabel_nodes(mapping, "label", labels)
    return materialize_scratch_table(labels)


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Pick the lowest-ranked of each node, its min neighbor and that neighbor's min neighbor."""

    def rank_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(step)).alias("rank"), col(node_col).alias("node")
        )

    symmetric_edges = edges.union(edges.select("right", "left")).toDF("node", "other")
    min_neighbors = symmetric_edges.groupBy("node").agg(
        F.min(rank_key("other"))["node"].alias("label")
    )
    min_neighbors = materialize_scratch_table(min_neighbors)
    candidates = _relabel_nodes(
        min_neighbors.withColumn("beyond", col("label")), "beyond", min_neighbors
    )
    return candidates.select(
        "node", least(*map(rank_key, candidates.columns))["node"].alias("label")
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    mapping = mapping.select(col("node").alias(node_col), col("label").alias("new"))
    relabeled = df.join(mapping, node_col, "left").withColumn(
        node_col, coalesce("new", node_col)
    )
    return relabeled.select(*df.columns)


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    endpoints = pa.concat_arrays(pa.concat_batches(batches).columns).dictionary_encode()
    edges = endpoints.indices.to_numpy().reshape(2, -1)
    roots = np.arange(len(endpoints.dictionary))
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    yield pa.record_batch(
        {"node": endpoints.dictionary, "label": endpoints.dictionary.take(roots)}
    )
