"""Term and n-gram counts.

Duplicate terms are detected within each row, so every count is a simple sum. Spark partially
aggregates sums before the shuffle, which prevents the most common words from causing skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
)

from commentlab.functions.counting import sum_if
from commentlab.functions.ngrams import extend, ngrams_by_order, word_or_null
from commentlab.functions.text import tokens_of
from commentlab.operators.partitioning import repartition_by_size, repartition_if_small


def count_terms(
    df: DataFrame,
    terms: Column,
    group_cols: Sequence[str] = (),
    copies: Column | None = None,
) -> DataFrame:
    """Count documents (``doc_freq``) and occurrences (``term_freq``) per group and ``term``.

    ``copies`` is the row weight: the number of original rows that each row represents.
    """
    copies = lit(1) if copies is None else copies
    sorted_terms = df.select(
        *group_cols, copies.alias("copies"), sort_array(terms).alias("ordered")
    )
    # A non-outer explode would make Spark evaluate the array again to check whether it is empty.
    occurrences = sorted_terms.select(
        "*", posexplode_outer("ordered").alias("position", "term")
    )
    is_first_occurrence = ~get("ordered", col("position") - 1).eqNullSafe(col("term"))
    return (
        occurrences.filter(col("term").isNotNull())
        .groupBy(*group_cols, "term")
        .agg(
            sum_if(is_first_occurrence, "copies").alias("doc_freq"),
            F.sum("copies").alias("term_freq"),
        )
    )


def explode_ngram_lists(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Explode each non-null text into three rows, replacing it with order ``n`` and ``ngrams``."""
    by_order = posexplode(ngrams_by_order(tokens_of(col(text_col)))).alias(
        "n", "ngrams"
    )
    return (
        repartition_by_size(df)
        .select("*", by_order)
        .drop(text_col)
        .withColumn("n", col("n") + 1)
    )


def explode_ngrams(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Return one row per n-gram occurrence, replacing the text with ``n`` and ``ngram``.

    Cheaper than exploding the output of ``explode_ngram_lists``, as no n-gram lists are built.
    """
    other_cols = [name for name in df.columns if name != text_col]
    tokenized = repartition_if_small(df).select(
        *other_cols, tokens_of(col(text_col)).alias("tokens")
    )
    exploded = tokenized.select(
        "*", posexplode_outer("tokens").alias("position", "token")
    )

    def get_word(offset: int) -> Column:
        return word_or_null(get("tokens", col("position") + offset))

    bigrams = exploded.withColumns(
        {"unigram": get_word(0), "bigram": extend(get_word(0), get_word(1))}
    )
    by_order = array("unigram", "bigram", extend(col("bigram"), get_word(2)))
    occurrences = bigrams.select(*other_cols, posexplode(by_order).alias("n", "ngram"))
    return occurrences.filter(col("ngram").isNotNull()).withColumn("n", col("n") + 1)
