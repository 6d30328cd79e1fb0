"""Build a feature vocabulary and convert term lists to binary vectors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    coalesce,
    col,
    desc,
    floor,
    inline,
    log2,
    row_number,
    unwrap_udt,
)

from commentlab.operators.corpus import COPIES_COLUMN, TERMS_COLUMN
from commentlab.operators.partitioning import is_small_input
from commentlab.operators.term_counts import count_terms
from commentlab.sources import files, jvm

MIN_ROWS = 10
MAX_TERMS = 262_144

_TERMS_PER_BLOCK = 8_192


class EmptyVocabularyError(ValueError):
    """Raised when no term meets the minimum document frequency."""


@dataclass(frozen=True)
class VocabularyConfig:
    """Selects the ``max_terms`` most frequent terms that appear in at least ``min_rows`` rows."""

    min_rows: int = MIN_ROWS
    max_terms: int = MAX_TERMS

    def rank(self, counts: DataFrame) -> DataFrame:
        """Select terms from ``count_terms`` output and assign each a 0-based index in ``idx``.

        Ties are broken by term, so the indices do not depend on partitioning.
        """
        order_by = [desc("term_freq"), asc("term")]
        candidates = counts.filter(col("doc_freq") >= self.min_rows)
        if not is_small_input(counts):
            candidates = self._contenders(candidates)
        top_terms = candidates.orderBy(*order_by).limit(self.max_terms)
        idx = row_number().over(Window.orderBy(*order_by)) - 1
        return top_terms.select("term", idx.alias("idx"), "doc_freq", "term_freq")

    def choose(self, counts: DataFrame) -> Vocabulary:
        """Collect up to ``max_terms`` terms from ``rank`` into a possibly empty vocabulary."""
        ranked = self.rank(counts).select("idx", "term").toArrow().sort_by("idx")
        return Vocabulary(tuple(ranked["term"].to_pylist()))

    def learn(self, corpus: DataFrame, terms: Column | None = None) -> Vocabulary:
        """Fit a vocabulary on a corpus weighted by ``copies``. Raise if the result is empty."""
        return self.require(corpus_term_counts(corpus, terms))

    def require(self, counts: DataFrame) -> Vocabulary:
        """Like ``choose``, but raise ``EmptyVocabularyError`` if no term is selected."""
        vocabulary = self.choose(counts)
        if not vocabulary:
            raise EmptyVocabularyError(
                f"the vocabulary is empty: no term reaches the minimum of {self.min_rows} rows"
            )
        return vocabulary

    def _contenders(self, candidates: DataFrame) -> DataFrame:
        """Use a frequency histogram to prune terms that cannot rank in the top ``max_terms``.

        Otherwise, every partition would send its local top ``max_terms`` to a single final task.
        The bins grow geometrically, so there are at most a few thousand of them.
        """
        freq_bin = floor(log2("term_freq") * 64)
        histogram = candidates.groupBy(freq_bin.alias("level")).count()
        count_above = F.sum("count").over(Window.orderBy(desc("level"))) - col("count")
        top_bins = histogram.withColumn("better", count_above).filter(
            col("better") < self.max_terms
        )
        return candidates.filter(freq_bin >= top_bins.select(F.min("level")).scalar())


def corpus_term_counts(corpus: DataFrame, terms: Column | None = None) -> DataFrame:
    """Run ``count_terms`` on a weighted corpus, using ``sanitized_text`` by default."""
    return count_terms(
        corpus, col(TERMS_COLUMN) if terms is None else terms, copies=col(COPIES_COLUMN)
    )


@dataclass(frozen=True)
class Vocabulary:
    """Distinct terms ordered by feature index."""

    terms: tuple[str, ...]

    def __len__(self) -> int:
        return len(self.terms)

    def vectorize(
        self, df: DataFrame, terms: Column, output_col: str = "features"
    ) -> DataFrame:
        """Add a sparse binary vector of the vocabulary terms in ``terms``, which may be null.

        The vocabulary is broadcast, so no shuffle is needed.
        """
        with_terms = df.withColumn("_terms", coalesce(terms, F.array()))
        vectorizer = self.vectorizer.setInputCol("_terms").setOutputCol(output_col)
        return vectorizer.transform(with_terms).drop("_terms")

    def table(self, spark: SparkSession, values: Mapping[str, np.ndarray]) -> DataFrame:
        """Return one row per ``term``, with a column per ``values`` array, aligned by index.

        The driver sends blocks that the executors explode into rows. The result is materialized,
        or Spark would use the block count as its row estimate and broadcast it in joins.
        """
        columns = {"term": pa.array(self.terms, pa.string()), **values}
        offsets = [*range(0, len(self), _TERMS_PER_BLOCK), len(self)]
        blocks = {
            name: pa.ListArray.from_arrays(offsets, array)
            for name, array in columns.items()
        }
        df = spark.createDataFrame(pa.table(blocks)).select(inline(arrays_zip(*blocks)))
        return files.materialize_scratch_table(df)

    @cached_property
    def vectorizer(self) -> CountVectorizerModel:
        """The Spark ML model used by ``vectorize``."""
        model = CountVectorizerModel(
            jvm.create_count_vectorizer_model(SparkSession.active(), self.terms)
        )
        return model.setBinary(True)


def active_indices(vector: Column | str) -> Column:
    """Return the sorted indices of the terms present in a ``Vocabulary.vectorize`` vector."""
    return unwrap_udt(vector)["indices"]


def lookup_weights(
    df: DataFrame, vector_col: str, weights: np.ndarray
) -> tuple[DataFrame, Column]:
    """Return ``df`` with a helper column, and an expression for weights at ``active_indices``."""
    output_col = f"_weights_{len(df.columns)}"
    product = ElementwiseProduct(
        scalingVec=DenseVector(weights), inputCol=vector_col, outputCol=output_col
    )
    return product.transform(df), unwrap_udt(output_col)["values"]
