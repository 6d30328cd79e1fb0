"""Near-duplicate detection using DartMinHash signatures of weighted word shingles.

A shingle is five consecutive normalised words, weighted by 1 + ln(term frequency) so that repetition
counts but a repeated line cannot dominate. Texts whose signatures share an LSH band are candidate
pairs, and match if their exact weighted Jaccard similarity meets the threshold.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from commentlab.llm import banded_join, columns
from commentlab.llm.arrays import (
    lookup_sorted,
    build_list_array,
    counts_to_offsets,
    expand_group_indices,
)
from commentlab.llm.dart_minhash import compute_band_keys, compute_dart_signatures
from commentlab.llm.parity_sketch import Multisets
from commentlab.llm.words import NORMALISED_TRANSLATION, split_words, window_hashes

_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NearDuplicateConfig:
    """MinHash LSH settings. The defaults miss 6 in 100,000 pairs at the threshold, fewer above it."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_width: int = 6


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` per row.

    Clusters are connected components of matching pairs. A text shorter than the shingle size forms
    a single shingle. Texts with no words match only if identical, with null treated as empty.
    Repeated rows count as duplicates; rows with the same id but different texts are clustered by
    text. Null ids sort last, so ``class_id`` is null only if every id in the cluster is null.
    """
    return banded_join.classes(docs, _build_similarity_measure(rule))


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``cluster_near_duplicates``."""
    return banded_join.keep_cluster_representatives(
        docs, _build_similarity_measure(rule)
    )


def _build_similarity_measure(
    rule: NearDuplicateConfig,
) -> banded_join.SimilarityMeasure:
    similarity_udf = columns.make_text_udf(
        partial(_weighted_jaccard, rule), pa.float64()
    )
    return banded_join.SimilarityMeasure(
        buckets=columns.make_text_udf(
            partial(_compute_lsh_buckets, rule), pa.list_(pa.int64()), 2**17
        ),
        confirms=lambda left, right: similarity_udf(left, right)
        >= rule.threshold - _FLOAT_TOLERANCE,
        elements=partial(_extract_shingles_with_slack, rule),
    )


def _extract_shingles(
    rule: NearDuplicateConfig, texts: pa.Array
) -> tuple[Multisets, np.ndarray]:
    """Return the hashed shingles (at least one per text) and their weights."""
    words = split_words(texts, NORMALISED_TRANSLATION)
    shingle_lengths = np.minimum(words.counts, rule.shingle_words)
    shingle_counts = words.counts - shingle_lengths + 1
    text_indices, starts = expand_group_indices(shingle_counts)
    hashes = window_hashes(
        words.hashes(),
        words.first[text_indices] + starts,
        shingle_lengths[text_indices],
    )
    offsets = counts_to_offsets(shingle_counts)
    for text_idx in np.flatnonzero(shingle_lengths == 0).tolist():
        hashes[offsets[text_idx]] = xxhash.xxh64_intdigest(
            texts[text_idx].as_buffer().to_pybytes()
        )
    shingles = Multisets.of(offsets, hashes)
    return shingles, 1 + np.log(shingles.counts)


def _compute_lsh_buckets(rule: NearDuplicateConfig, texts: pa.Array) -> pa.Array:
    shingles, weights = _extract_shingles(rule, texts)
    signature_size = rule.bands * rule.band_width
    signatures = compute_dart_signatures(
        shingles.owners(), shingles.elements, weights, len(texts), signature_size
    )
    band_keys = compute_band_keys(signatures, rule.bands)
    return build_list_array(np.arange(len(texts) + 1) * rule.bands, band_keys.ravel())


def _extract_shingles_with_slack(
    rule: NearDuplicateConfig, texts: pa.Array
) -> tuple[Multisets, np.ndarray]:
    """Return each text's shingles and its slack.

    At threshold t, near-duplicates differ by at most (1 - t) / (1 + t) of their combined weight.
    Every weight is at least 1, so this also bounds the size of their symmetric difference.
    """
    shingles, weights = _extract_shingles(rule, texts)
    total_weights = np.add.reduceat(weights, shingles.offsets[:-1])
    return shingles, total_weights * (1 - rule.threshold) / (1 + rule.threshold)


def _weighted_jaccard(
    rule: NearDuplicateConfig, lefts: pa.Array, rights: pa.Array
) -> pa.Array:
    (left, left_weights), (right, right_weights) = _extract_shingles(
        rule, lefts
    ), _extract_shingles(rule, rights)
    similarities = []
    for i in range(len(lefts)):
        left_slice = slice(*left.offsets[i : i + 2])
        right_slice = slice(*right.offsets[i : i + 2])
        positions = lookup_sorted(
            right.elements[right_slice], left.elements[left_slice]
        )
        intersection = np.minimum(
            left_weights[left_slice], right_weights[right_slice][positions]
        )[positions >= 0].sum()
        total_weight = left_weights[left_slice].sum() + right_weights[right_slice].sum()
        similarities.append(intersection / (total_weight - intersection))
    return pa.array(similarities, pa.float64())
