"""Toxicity scoring trained on confirmed toxic documents and unlabelled text.

No negative labels are required. Spark takes a bounded sample of each group and selects the words
and word prefixes that are overrepresented in toxic documents. A linear classifier is fitted on
these features with non-negative positive-unlabelled (PU) learning. It scores each full text in a
single pass, without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    xxhash64,
)

from commentlab.llm import columns
from commentlab.llm.arrays import (
    GOLDEN_RATIO_64,
    lookup_sorted,
    build_list_array,
    find_run_boundaries,
    hash_integers,
    slice_by_bytes,
)
from commentlab.llm.pu_learning import SparseExamples, fit_non_negative_pu, sigmoid
from commentlab.llm.words import (
    LOW_BYTE_MASKS,
    NORMALISED_TRANSLATION,
    TokenizedBatch,
    split_words,
)
from commentlab.sources.files import materialize_scratch_table

# Word prefixes of these byte lengths approximate stemming in any language.
_PREFIX_BYTE_LENGTHS = (4, 5, 6, 7, 8, 10, 12)
_MIN_TOXIC_DOCUMENTS = 2
_MIN_PRECISION = 0.3
_L1_PENALTY = 0.02
_PREFILTER_BITS = 18
_SPARSE_ENTRIES_TYPE = pa.list_(
    pa.struct([("column", pa.int32()), ("value", pa.float32())])
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. ``prior`` defaults to the smoothed toxic fraction of labelled documents."""

    max_toxic: int = 5_000
    max_unlabelled: int = 20_000
    max_features: int = 2_048
    prior: float | None = None
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with sorted feature hashes, their weights and a log-odds intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty texts get the minimum score."""

        def score_texts(texts: pa.Array) -> pa.Array:
            row_indices, feature_indices, values = _compute_sparse_entries(
                self.features, texts
            )
            weighted_sums = np.bincount(
                row_indices, self.weights[feature_indices] * values, len(texts)
            )
            return pa.array(sigmoid(weighted_sums + self.intercept))

        return columns.make_text_udf(score_texts, pa.float64())(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model with toxic documents as positives and all documents as the unlabelled set.

    ``labels`` has the columns ``doc_id`` and ``toxic``, where 1 means toxic. Other labels only
    affect the prior. Null labels and labels with unknown or null IDs are ignored. An ID with
    several labels is toxic if any of them is 1. Documents are deduplicated by ID. If there are no
    toxic documents or no discriminative features, every text scores as the prior, capped at 0.5.
    """
    labels_by_doc = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") == 1).alias("toxic")
    )
    population = docs.select("doc_id").distinct().join(labels_by_doc, "doc_id", "left")
    population = materialize_scratch_table(population.filter(col("doc_id").isNotNull()))
    n_docs, n_labelled, n_toxic = population.agg(
        count("*"), count("toxic"), count_if("toxic")
    ).first()
    prior = (n_toxic + 0.5) / (n_labelled + 1) if config.prior is None else config.prior
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    baseline_model = ToxicityModel(
        np.empty(0, np.uint64), np.empty(0), min(_log_odds(prior), 0)
    )
    if not n_toxic:
        return baseline_model

    toxic_ids = _sample_ids(
        population.filter("toxic"), n_toxic, config.max_toxic, config.seed
    )
    unlabelled_ids = _sample_ids(population, n_docs, config.max_unlabelled, config.seed)
    sampled_ids = toxic_ids.withColumn("toxic", lit(True)).union(
        unlabelled_ids.withColumn("toxic", lit(False))
    )
    sample = docs.select("doc_id", columns.text_or_empty().alias("text"))
    sample = sample.join(broadcast(sampled_ids), "doc_id").groupBy("doc_id", "toxic")
    sample = materialize_scratch_table(sample.agg(F.min("text").alias("text")))

    sample_sizes = min(n_toxic, config.max_toxic), min(n_docs, config.max_unlabelled)
    features = _select_features(sample, *sample_sizes, prior, config.max_features)
    if not len(features):
        return baseline_model
    l1_penalty = _L1_PENALTY * prior / math.sqrt(sample_sizes[0])
    weights, intercept = fit_non_negative_pu(
        _build_training_examples(sample, features), prior, l1_penalty
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], min(intercept, 0))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score() < threshold)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sample_ids(
    df: DataFrame, population_size: int, sample_size: int, seed: int
) -> DataFrame:
    """Return the ``sample_size`` IDs with the smallest hashes.

    A prefilter limits the sort to about twice that many rows.
    """
    uniform_hash = pmod(xxhash64("doc_id", lit(seed)), lit(2**53)) / 2**53
    candidates = df.filter(uniform_hash < (2 * sample_size + 100) / population_size)
    return (
        candidates.orderBy(uniform_hash, "doc_id").limit(sample_size).select("doc_id")
    )


def _select_features(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, prior: float, max_features: int
) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic documents."""
    counts = sample.select("toxic", "text")
    counts = counts.mapInArrow(
        _count_features, "feature bigint, toxic bigint, documents bigint"
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "documents"))
    )
    observed = col("toxic")
    expected = (col("documents") - observed + 1) * n_toxic / n_unlabelled
    log_likelihood_ratio = observed * log(observed / expected) - (observed - expected)
    is_discriminative = (observed > expected) & (
        prior * observed / expected > _MIN_PRECISION
    )
    ranked_features = counts.filter(
        is_discriminative & (observed >= _MIN_TOXIC_DOCUMENTS)
    ).orderBy(-log_likelihood_ratio, "feature")
    return np.sort(
        ranked_features.limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's total and toxic document frequencies for each batch slice."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 4 * columns.SLICE_BYTES):
            text_indices, features = _extract_features(
                split_words(batch["text"][row_slice], NORMALISED_TRANSLATION)
            )
            _, unique_indices = np.unique(
                hash_integers(features, text_indices), return_index=True
            )
            unique_indices = unique_indices[np.argsort(features[unique_indices])]
            bounds = find_run_boundaries(features[unique_indices])
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                text_indices[unique_indices]
            ]
            yield pa.record_batch(
                {
                    "feature": features[unique_indices][bounds[:-1]].view(np.int64),
                    "toxic": np.add.reduceat(is_toxic.astype(np.int64), bounds[:-1]),
                    "documents": np.diff(bounds),
                }
            )


def _build_training_examples(sample: DataFrame, features: np.ndarray) -> SparseExamples:
    entries = columns.make_text_udf(
        partial(_vectorize_texts, features), _SPARSE_ENTRIES_TYPE
    )("text")
    table = sample.select("doc_id", "toxic", entries.alias("entries")).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    entry_lists = table["entries"].combine_chunks()
    feature_indices, values = (
        field.to_numpy() for field in entry_lists.flatten().flatten()
    )
    row_indices = entry_lists.value_parent_indices().to_numpy()
    return SparseExamples(
        row_indices, feature_indices, values, len(features), table["toxic"].to_numpy()
    )


def _vectorize_texts(features: np.ndarray, texts: pa.Array) -> pa.Array:
    row_indices, feature_indices, values = _compute_sparse_entries(features, texts)
    entries = pa.StructArray.from_arrays(
        [feature_indices, values.astype(np.float32)], ["column", "value"]
    )
    return build_list_array(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), entries
    )


def _compute_sparse_entries(
    vocabulary: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of each vocabulary feature found in a text.

    Values are partially normalized by text length, so a match carries less weight in a longer text.
    """
    words = split_words(texts, NORMALISED_TRANSLATION)
    text_indices, features = _extract_features(words)
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[vocabulary >> np.uint64(64 - _PREFILTER_BITS)] = True
    candidates = np.flatnonzero(
        prefilter[(features >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)]
    )
    feature_indices = lookup_sorted(vocabulary, features[candidates])
    flat_indices = (text_indices[candidates] * len(vocabulary) + feature_indices)[
        feature_indices >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_indices, feature_indices = np.divmod(flat_indices, max(len(vocabulary), 1))
    return (
        row_indices,
        feature_indices,
        np.sqrt(counts) / ((words.counts[row_indices] + 20) / 300) ** 0.25,
    )


def _extract_features(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix."""
    text_indices = words.owners()
    starts = words.starts
    lengths = words.ends - words.starts
    feature_groups = [(text_indices, words.hashes())]
    for prefix_length in _PREFIX_BYTE_LENGTHS:
        eligible = np.flatnonzero(lengths >= prefix_length)
        text_indices = text_indices[eligible]
        starts = starts[eligible]
        lengths = lengths[eligible]
        prefixes = words.eight_bytes(starts) & LOW_BYTE_MASKS[min(prefix_length, 8)]
        if prefix_length > 8:
            prefixes = hash_integers(
                prefixes,
                words.eight_bytes(starts + 8) & LOW_BYTE_MASKS[prefix_length - 8],
            )
        feature_groups.append((text_indices, prefixes * GOLDEN_RATIO_64))
    return tuple(np.concatenate(column) for column in zip(*feature_groups))
