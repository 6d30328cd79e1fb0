"""Compute margins for multiple linear classifiers at once with vectorized Arrow UDFs.

The weights are broadcast once. If embedded in the query plan, they would be copied for every stage
and deserialized by every task.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from commentlab.functions.ngrams import MAX_ORDER
from commentlab.functions.text import PUNCTUATION

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (intercept, weights ordered by vocabulary index)
Coefficients = tuple[float, np.ndarray]


def compute_from_indices(indices: Column, models: Sequence[Coefficients]) -> Column:
    """Return an array of margins: each model's intercept plus its weights at ``indices``."""
    broadcast = SparkSession.active().sparkContext.broadcast(models)

    @arrow_udf("array<double>")
    def margins_udf(batch: pa.Array) -> pa.Array:
        return _sums(
            len(batch),
            _parent_row_indices(batch),
            batch.flatten().to_numpy(),
            broadcast.value,
        )

    return margins_udf(indices)


def compute_from_tokens(
    tokens: Column, terms: Sequence[str], models: Sequence[Coefficients]
) -> Column:
    """Like ``compute_from_indices``, but look up each row's tokens and n-grams in ``terms``."""
    broadcast = SparkSession.active().sparkContext.broadcast(
        (pa.array(terms, pa.string()), models)
    )

    @arrow_udf("array<double>")
    def margins_udf(batch: pa.Array) -> pa.Array:
        vocabulary, coefficients = broadcast.value
        return _sums(len(batch), *_find_term_indices(batch, vocabulary), coefficients)

    return margins_udf(tokens)


def _find_term_indices(
    token_lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, term index) matches as two parallel arrays."""
    tokens = token_lists.flatten().cast(pa.large_string())
    row_indices = _parent_row_indices(token_lists)
    is_word = ~pc.is_in(tokens, pa.array(list(PUNCTUATION))).to_numpy(
        zero_copy_only=False
    )
    is_bigram_start = is_word[:-1] & is_word[1:] & (row_indices[:-1] == row_indices[1:])
    ngrams = tokens
    is_valid = np.full(len(tokens), True)
    matches = []
    for offset in range(MAX_ORDER):
        if offset:
            parts = ngrams[:-1], tokens[offset:], pa.scalar("_", tokens.type)
            ngrams = pc.binary_join_element_wise(*parts)
            is_valid = is_valid[:-1] & is_bigram_start[offset - 1 :]
        term_indices = pc.index_in(ngrams, vocabulary).fill_null(-1).to_numpy()
        starts = np.flatnonzero(is_valid & (term_indices >= 0))
        matches.append(row_indices[starts] << 32 | term_indices[starts])
    pairs = np.sort(np.concatenate(matches))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & (2**32 - 1)


def _parent_row_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _sums(
    num_rows: int,
    row_indices: np.ndarray,
    term_indices: np.ndarray,
    models: Sequence[Coefficients],
) -> pa.Array:
    """Compute margins, adding weights sequentially to match the rounding of ``scores.margin``."""
    totals = np.empty((len(models), num_rows))
    for total, (intercept, weights) in zip(totals, models):
        total[:] = intercept
        # An unpickled array has its own dtype instance, which makes add.at much slower.
        np.add.at(total, row_indices, weights.take(term_indices).view(total.dtype))
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * len(models), totals.T.ravel()
    )
