"""Compare vocabulary size and coverage across minimum document frequencies without fitting each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    lit,
    sha2,
    size,
)

from commentlab.functions.counting import sum_if
from commentlab.functions.ngrams import extract_distinct_terms
from commentlab.operators.corpus import COPIES_COLUMN
from commentlab.operators.partitioning import cached, repartition_by_size
from commentlab.operators.vocabulary import VocabularyConfig, active_indices
from commentlab.sources.tables import create_small_dataframe

_SCHEMA = "min_rows int, vocabulary_size bigint, feature_ones bigint, empty_rows bigint"


def compute_sizes_by_min_rows(
    corpus: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count vocabulary terms, nonzero feature values and rows with no features per threshold."""
    texts = repartition_by_size(corpus.select(COPIES_COLUMN, "body"))
    term_sets = texts.select(
        COPIES_COLUMN, extract_distinct_terms(col("body")).alias("terms")
    )
    postings = term_sets.select(COPIES_COLUMN, explode("terms").alias("term"))
    counts = postings.groupBy("term").agg(F.sum(COPIES_COLUMN).alias("doc_freq"))
    doc_freq = col("doc_freq")
    with cached(term_sets), cached(counts):
        sizes, nonzero_counts = counts.select(
            array(*[count_if(doc_freq >= min_rows) for min_rows in thresholds]),
            array(*[sum_if(doc_freq >= min_rows, doc_freq) for min_rows in thresholds]),
        ).first()
        (empty_counts,) = (
            _max_doc_freq_per_set(term_sets, counts, enough=max(thresholds))
            .select(
                array(
                    *[
                        sum_if(doc_freq < min_rows, COPIES_COLUMN)
                        for min_rows in thresholds
                    ]
                )
            )
            .first()
        )
    return create_small_dataframe(
        corpus.sparkSession,
        list(zip(thresholds, sizes, nonzero_counts, empty_counts)),
        _SCHEMA,
    )


def _max_doc_freq_per_set(
    term_sets: DataFrame, counts: DataFrame, enough: int
) -> DataFrame:
    """Return the maximum ``doc_freq`` for every term set whose maximum is below ``enough``.

    A broadcast lookup first drops the sets that contain a very common term, which is nearly all
    of them. Only the rest are joined to the full counts, so the join has no hot keys.
    """
    common_vocab = VocabularyConfig(enough).choose(
        counts.withColumn("term_freq", col("doc_freq"))
    )
    unmatched = common_vocab.vectorize(term_sets, col("terms")).filter(
        size(active_indices("features")) == 0
    )
    distinct_sets = unmatched.groupBy("terms").agg(
        F.sum(COPIES_COLUMN).alias(COPIES_COLUMN)
    )
    keyed = distinct_sets.withColumn("digest", sha2(array_join("terms", " "), 256))
    postings = keyed.select(
        "digest", COPIES_COLUMN, explode_outer("terms").alias("term")
    )
    max_doc_freq = coalesce(F.max("doc_freq"), lit(0)).alias("doc_freq")
    return (
        postings.join(counts, "term", "left")
        .groupBy("digest", COPIES_COLUMN)
        .agg(max_doc_freq)
    )
