"""Cluster near-duplicates from LSH buckets without losing edges or enumerating all bucket pairs.

Two texts are connected by an edge if they share a bucket and pass an exact similarity check. Each
cluster is a connected component. The cost of large buckets is reduced in four steps:

1. Deduplicate identical texts into a single node.
2. Prune nodes from large buckets if they share too few elements with other nodes to have an edge.
   This eliminates large buckets whose members share only a template.
3. Verify each node against a single anchor, the best-connected node in most of its buckets. This
   merges a group of near-duplicates in linear time.
4. Compare the remaining pairs by sketch, in tiles of bounded size and only across clusters. Verify
   each node's top-k pairs, increasing k until no candidate pairs remain.

Steps 2 and 4 prune using exact bounds, so the clusters match those from verifying every pair.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from commentlab.llm import columns
from commentlab.llm.arrays import slice_by_bytes
from commentlab.llm.components import connected_components
from commentlab.llm.parity_sketch import (
    SKETCH_TYPE,
    Multisets,
    compute_pairwise_margins,
    sketch_sets,
)
from commentlab.sources.files import materialize_scratch_table

ElementExtractor = Callable[[pa.Array], tuple[Multisets, np.ndarray]]

LARGE_BUCKET_SIZE = 32
BLOCK_SIZE = 256
PAIRS_PER_NODE = 24

_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityMeasure:
    """Criteria for treating two texts as near-duplicates.

    ``buckets`` returns a text's bucket keys, and ``confirms`` is the exact pairwise check.
    ``elements`` converts a batch of texts to sets, each with a slack, such that the size of the
    symmetric difference of two near-duplicates never exceeds the sum of their slacks.
    """

    buckets: Callable[[Column], Column]
    confirms: Callable[[Column, Column], Column]
    elements: ElementExtractor


def classes(docs: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's minimum ID) and ``class_size``."""
    labeled_docs, summary = _cluster_documents(docs, measure)
    summary = summary.select(
        "label", col("first.doc_id").alias("class_id"), "class_size"
    )
    return labeled_docs.join(columns.prepare_for_skew_join(summary), "label").drop(
        "label", "node"
    )


def keep_cluster_representatives(
    docs: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Keep the single row with the minimum ID in each cluster, preserving all columns."""
    _, summary = _cluster_documents(docs, measure)
    key_col = columns.get_unique_column_name(docs, "identity")
    representative_keys = summary.select(
        struct("first.doc_id", "first.node").alias(key_col)
    )
    keyed_docs = docs.withColumn(
        key_col, struct("doc_id", columns.text_digest().alias("node"))
    )
    representatives = keyed_docs.join(
        representative_keys, key_col, "left_semi"
    ).dropDuplicates([key_col])
    return representatives.drop(key_col)


def _cluster_documents(
    docs: DataFrame, measure: SimilarityMeasure
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their cluster ``label``, and each cluster's size and ``first`` row."""
    texts = docs.select(
        "doc_id",
        columns.text_digest().alias("node"),
        columns.text_or_empty().alias("text"),
    )
    banded = materialize_scratch_table(
        texts.withColumn("buckets", measure.buckets(col("text"))).drop("text")
    )
    labels = _cluster_candidates(_find_candidates(texts, banded, measure), measure)
    labeled_docs = _add_cluster_labels(banded.select("doc_id", "node"), labels)
    first_doc = F.min(struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "node"))
    return labeled_docs, labeled_docs.groupBy("label").agg(
        first_doc.alias("first"), count("*").alias("class_size")
    )


def _find_candidates(
    texts: DataFrame, banded: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return nodes that share a bucket, with their text, sketch, shared buckets and bucket stats."""
    bucket = explode_outer("buckets").alias("bucket")
    node_hash = xxhash64("node")
    bucket_stats = banded.select("node", bucket).groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        count("*").alias("rows"), (F.min(node_hash) != F.max(node_hash)).alias("shared")
    )
    members = banded.select("node", "buckets").distinct().select("node", bucket)
    node_buckets = members.join(
        columns.prepare_for_skew_join(bucket_stats.filter("shared")), "bucket"
    ).groupBy("node")
    node_buckets = node_buckets.agg(
        collect_list("bucket").alias("buckets"),
        F.sum("rows").alias("reach"),
        (F.max("rows") > LARGE_BUCKET_SIZE).alias("in_crowd"),
    )
    candidates = (
        texts.select("node", "text").dropDuplicates(["node"]).join(node_buckets, "node")
    )
    sketch = columns.make_text_udf(
        partial(_sketch_texts, measure.elements), SKETCH_TYPE
    )("text")
    return materialize_scratch_table(candidates.withColumn("sketch", sketch))


def _cluster_candidates(candidates: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return the cluster ``label`` of every ``node`` with at least one edge."""
    members = materialize_scratch_table(_prune_bucket_members(candidates, measure))
    anchor = mode("anchor", deterministic=True)["node"].alias("right")
    pairs = (
        members.groupBy(col("node").alias("left")).agg(anchor).filter("left <> right")
    )
    labels = materialize_scratch_table(
        _verify_pairs(pairs, candidates, measure).toDF("node", "label")
    )
    pairs_per_node = PAIRS_PER_NODE
    while True:
        pairs = materialize_scratch_table(
            _generate_candidate_pairs(
                _add_cluster_labels(members, labels), candidates, pairs_per_node
            )
        )
        edges = _verify_pairs(
            pairs.select("left", "right").distinct(), candidates, measure
        )
        labels = connected_components(edges.union(labels))
        pending_buckets = pairs.filter("more").select("bucket")
        if not pending_buckets.count():
            return labels
        members = materialize_scratch_table(
            members.join(
                columns.prepare_for_skew_join(pending_buckets.distinct()), "bucket"
            )
        )
        pairs_per_node *= PAIRS_PER_NODE + 1


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    for side in ("left", "right"):
        pairs = pairs.join(
            candidates.select("node", "text").toDF(side, f"{side}_text"), side
        )
    is_near_duplicate = measure.confirms(col("left_text"), col("right_text"))
    checked_pairs = pairs.withColumn(
        "near", columns.prevent_recomputation(is_near_duplicate)
    )
    return checked_pairs.filter("near").select("left", "right")


def _prune_bucket_members(
    candidates: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return each (``node``, ``bucket``) that could yield an edge, with the bucket's ``anchor``.

    If set a has p elements found in no other set, its symmetric difference with any set b has at
    least 2p + |b| - |a| elements.
    """
    large_bucket_nodes = candidates.filter("in_crowd").select("node", "text")
    count_elements = partial(_count_element_frequencies, measure.elements)
    frequencies = large_bucket_nodes.mapInArrow(
        count_elements, "element long, count long, node binary"
    ).groupBy("element")
    frequencies = frequencies.agg(
        F.sum("count").alias("count"), F.min("node").alias("node")
    )
    singleton_counts = (
        frequencies.filter(col("count") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    )

    bucket = explode("buckets")
    size = col("sketch.size")
    slack = col("sketch.slack")
    bucket_stats = candidates.withColumn("bucket", bucket).groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.max(struct("reach", "node")).alias("anchor"),
        when(count("*") > LARGE_BUCKET_SIZE, F.min(size - slack)).alias("easiest"),
    )
    members = candidates.join(singleton_counts, "node", "left").select(
        "node",
        (2 * col("private") - size - slack).alias("excess"),
        bucket.alias("bucket"),
    )
    can_prune = coalesce(col("excess") + col("easiest") > _FLOAT_TOLERANCE, lit(False))
    members = members.join(columns.prepare_for_skew_join(bucket_stats), "bucket")
    return members.filter(~can_prune).select("node", "bucket", "anchor")


def _generate_candidate_pairs(
    members: DataFrame, candidates: DataFrame, pairs_per_node: int
) -> DataFrame:
    """Return cross-cluster pairs that pass the sketch filter; ``more`` flags truncated tiles.

    Each bucket is split into blocks, and a tile is a pair of blocks. In a multi-block bucket, the
    largest cluster gets dedicated blocks, which do not need to be compared with each other.
    """
    sizes = members.groupBy("bucket", "label").count().groupBy("bucket")
    largest_cluster = F.max(struct("count", "label"))
    sizes = sizes.agg(F.sum("count").alias("total"), largest_cluster.alias("main"))
    bucket_size = col("total")
    main_size = col("main.count")
    block_layout = sizes.filter(bucket_size > main_size).select(
        "bucket",
        when(bucket_size > BLOCK_SIZE, col("main.label")).alias("main_label"),
        when(bucket_size > BLOCK_SIZE, ceil(main_size / BLOCK_SIZE))
        .otherwise(0)
        .alias("main_blocks"),
        ceil((bucket_size - main_size) / BLOCK_SIZE).alias("blocks"),
    )
    in_main_cluster = col("label") == col("main_label")
    member_hash = xxhash64("node", "bucket")
    num_blocks = col("blocks")
    num_main_blocks = col("main_blocks")
    block_id = when(
        in_main_cluster, num_blocks + pmod(member_hash, num_main_blocks)
    ).otherwise(pmod(member_hash, num_blocks))
    num_partners = when(in_main_cluster, num_blocks).otherwise(
        num_blocks + num_main_blocks
    )
    tiles = (
        members.join(columns.prepare_for_skew_join(block_layout), "bucket")
        .join(candidates.select("node", "sketch"), "node")
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .groupBy(
            "bucket",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
        .agg(collect_list(struct("node", "label", "block", "sketch")).alias("members"))
    )
    compare = partial(_compare_sketches, pairs_per_node)
    pairs = tiles.mapInArrow(
        compare, "bucket bigint, left binary, right binary, more boolean"
    )
    ordered_pair = {"left": least("left", "right"), "right": greatest("left", "right")}
    return pairs.withColumns(ordered_pair)


def _sketch_texts(elements: ElementExtractor, texts: pa.Array) -> pa.Array:
    return sketch_sets(*elements(texts))


def _count_element_frequencies(
    elements: ElementExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each slice, yield every element's node count and one node that contains it."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 4 * columns.SLICE_BYTES):
            sets, _ = elements(batch["text"][row_slice])
            unique_elements, first_indices, _, counts = np.unique_all(sets.elements)
            nodes = batch["node"][row_slice].take(sets.owners()[first_indices])
            yield pa.record_batch(
                {
                    "element": unique_elements.view(np.int64),
                    "count": counts,
                    "node": nodes,
                }
            )


def _compare_sketches(
    pairs_per_node: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        pair_batches = [
            _find_tile_pairs(pairs_per_node, *tile) for tile in zip(*tiles.columns)
        ]
        if pair_batches := [pairs for pairs in pair_batches if pairs is not None]:
            yield pa.concat_batches(pair_batches)


def _find_tile_pairs(
    pairs_per_node: int, bucket, low_block, high_block, members
) -> pa.RecordBatch | None:
    nodes, labels, block_ids, sketches = members.values.flatten()
    labels = labels.dictionary_encode().indices.to_numpy()
    block_ids = block_ids.to_numpy()
    margins = compute_pairwise_margins(sketches)
    is_candidate = (margins >= -_FLOAT_TOLERANCE) & (labels[:, None] != labels)
    if low_block != high_block:
        is_candidate &= block_ids[:, None] != block_ids
    if not is_candidate.any():
        return None
    top_indices = np.argsort(np.where(is_candidate, -margins, np.inf), axis=1)[
        :, :pairs_per_node
    ]
    is_selected = np.zeros_like(is_candidate)
    np.put_along_axis(is_selected, top_indices, True, axis=1)
    is_selected = (is_selected | is_selected.T) & is_candidate
    left, right = np.nonzero(np.triu(is_selected))
    return pa.record_batch(
        {
            "bucket": pa.repeat(bucket, len(left)),
            "left": nodes.take(left),
            "right": nodes.take(right),
            "more": np.full(len(left), (is_selected != is_candidate).any()),
        }
    )


def _add_cluster_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's cluster label. Unlabeled nodes become singleton clusters."""
    return df.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
