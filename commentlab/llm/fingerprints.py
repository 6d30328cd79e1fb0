"""Locality-sensitive fingerprints whose Hamming distance tracks whole-text edit distance.

A fingerprint has one hexadecimal digit per sampled output of several random walks over the text
(see ``edit_embedding``). Consecutive digits form LSH bands. Texts that share a band are candidate
pairs, which are then verified by exact edit distance.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    length,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
    zip_with,
)

from commentlab.functions.binding import bind
from commentlab.llm import banded_join, columns
from commentlab.llm.arrays import (
    decode_texts,
    counts_to_offsets,
    hash_integers,
    expand_group_indices,
)
from commentlab.llm.edit_distance import bounded_edit_distance
from commentlab.llm.edit_embedding import EditEmbedding
from commentlab.llm.parity_sketch import Multisets

BAND_DIGITS = 12

# Walks are vectorised across texts, which only pays off with thousands of texts per batch.
_SLICE_BYTES = 2**24
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_NGRAM_CHARS = 3


@dataclass(frozen=True)
class Fingerprinter:
    """Find near-duplicates with edit distance at most ``max_edit_share`` times the longer length.

    Walks misaligned by an edit can take many steps to resynchronise, so LSH recall drops as edit
    distance grows. ``classes`` uses ``join_walks`` walks, more than a stored fingerprint contains.
    """

    walks: int = 4
    bands_per_walk: int = 8
    max_edit_share: float = 0.02
    seed: int = 0
    join_walks: int = 16

    def fingerprint(self, text: Column | str) -> Column:
        """Return a fixed-length string that depends only on the text. Null is treated as empty."""
        fingerprint_batch = partial(
            _compute_fingerprints,
            self.walks,
            self.bands_per_walk * BAND_DIGITS,
            self.seed,
        )
        return columns.make_text_udf(fingerprint_batch, pa.string(), _SLICE_BYTES)(text)

    def edit_distance(self, left: Column, right: Column) -> Column:
        """Return the exact edit distance in code points for near-duplicates, otherwise null."""
        distance_udf = columns.make_text_udf(
            partial(_verify_pairs, self.max_edit_share), pa.int32()
        )
        return distance_udf(left, right)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` per row.

        Clusters are connected components of verified pairs. Null and empty texts are duplicates of
        each other, as are repeated rows. Null ids sort last.
        """
        join_fingerprinter = replace(self, walks=self.join_walks)
        measure = banded_join.SimilarityMeasure(
            buckets=lambda text: compute_band_keys(
                join_fingerprinter.fingerprint(text)
            ),
            confirms=lambda left, right: self.edit_distance(left, right).isNotNull(),
            elements=partial(_extract_numbered_ngrams, self.max_edit_share),
        )
        return banded_join.classes(docs, measure)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching digits: 1 for equal texts, about 0.1 for unrelated ones."""

    def count_mismatches(a: Column, b: Column) -> Column:
        return bind(a.bitwiseXOR(b), lambda x: bit_count(_nonzero_digit_mask(x)))

    mismatch_counts = zip_with(
        _parse_bands(left), _parse_bands(right), count_mismatches
    )
    return 1 - aggregate(
        mismatch_counts, lit(0), lambda acc, count: acc + count
    ) / length(left)


def compute_band_keys(fingerprint: Column) -> Column:
    """Return one LSH bucket key per band. Texts that share a key are candidate pairs."""
    return transform(
        _parse_bands(fingerprint), lambda band, band_idx: xxhash64(band_idx, band)
    )


def _compute_fingerprints(
    walks: int, samples: int, seed: int, texts: pa.Array
) -> pa.Array:
    digits = _HEX_DIGITS[EditEmbedding(walks, samples, seed).embed(decode_texts(texts))]
    return pa.array([row.tobytes() for row in digits], pa.string())


def _verify_pairs(max_edit_share: float, lefts: pa.Array, rights: pa.Array) -> pa.Array:
    distances = [
        bounded_edit_distance(
            left, right, int(max_edit_share * max(len(left), len(right)))
        )
        for left, right in zip(decode_texts(lefts), decode_texts(rights))
    ]
    return pa.array(distances, pa.int32())


def _parse_bands(fingerprint: Column) -> Column:
    hex_bands = regexp_extract_all(fingerprint, lit(f".{{{BAND_DIGITS}}}"), 0)
    return transform(hex_bands, lambda band: conv(band, 16, 10).cast("bigint"))


def _nonzero_digit_mask(value: Column) -> Column:
    """Flag each nonzero hex digit in its high bit. Adding 7 carries any lower set bit into it."""
    low_mask = int("7" * BAND_DIGITS, 16)
    high_mask = int("8" * BAND_DIGITS, 16)
    return (
        (value.bitwiseAND(low_mask) + low_mask).bitwiseOR(value).bitwiseAND(high_mask)
    )


def _extract_numbered_ngrams(
    max_edit_share: float, texts: pa.Array
) -> tuple[Multisets, np.ndarray]:
    """Return each text's character trigrams, numbered by occurrence, and its slack.

    One edit removes at most three trigrams and adds at most three.
    """
    ngrams, lengths = [], []
    for text in decode_texts(texts):
        code_points = np.frombuffer(f"{text}  ".encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        ngrams.append(
            code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
        )
        lengths.append(len(text))
    multisets = Multisets.of(counts_to_offsets(lengths), np.concatenate(ngrams))
    ngram_indices, occurrence_indices = expand_group_indices(multisets.counts)
    occurrence_hashes = hash_integers(
        multisets.elements[ngram_indices], occurrence_indices
    )
    # The longer of two near-duplicates is at most 1 / (2 - max_edit_share) of their combined length.
    slack = 2 * _NGRAM_CHARS * max_edit_share / (2 - max_edit_share) * np.array(lengths)
    return (
        Multisets(
            counts_to_offsets(lengths), occurrence_hashes, np.ones_like(ngram_indices)
        ),
        slack,
    )
