"""Exact and approximate n-gram statistics for the comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, desc, explode, when

from commentlab.functions.times import utc_month
from commentlab.operators import sketches
from commentlab.operators.corpus import filter_scorable_comments
from commentlab.operators.groups import null_safe_join, top_n_per_group
from commentlab.operators.term_counts import (
    count_terms,
    explode_ngram_lists,
    explode_ngrams,
)
from commentlab.operators.vocabulary import MIN_ROWS
from commentlab.sources.tables import read_table

TOP_NGRAMS = 20
FREQUENT_SHARE = 1 / 2_000
FREQUENT_ERROR = 1 / 10_000


def corpus_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the unigrams, bigrams and trigrams found in at least 10 comments."""
    ngram_lists = explode_ngram_lists(
        read_table(spark, data_dir, "comments").select("body")
    )
    counts = count_terms(ngram_lists, col("ngrams"), ["n"]).filter(
        col("doc_freq") >= MIN_ROWS
    )
    return counts.withColumnsRenamed({"term": "ngram", "term_freq": "occurrences"})


def top_ngrams_by_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forum's top 20 n-grams of each order by document frequency.

    Sarcasm and quotes are excluded.
    """
    comments = filter_scorable_comments(read_table(spark, data_dir, "comments")).select(
        "forum", "body"
    )
    distinct_ngram = explode(array_distinct("ngrams")).alias("ngram")
    counts = (
        explode_ngram_lists(comments)
        .select("forum", "n", distinct_ngram)
        .groupBy("forum", "n", "ngram")
        .agg(count("*").alias("doc_freq"))
    )
    top_ngrams = top_n_per_group(
        counts, ["forum", "n"], [desc("doc_freq"), "ngram"], TOP_NGRAMS
    )
    forum_counts = comments.groupBy("forum").agg(count("*").alias("comments"))
    share = (col("doc_freq") / col("comments")).alias("doc_share")
    return null_safe_join(top_ngrams, forum_counts, ["forum"]).select(
        "forum", "n", "place", "ngram", "doc_freq", share
    )


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct n-grams per month and overall, for vocabulary sizing.

    Only HyperLogLog sketches are shuffled. Monthly sketches are merged for the period ``all``.
    """
    month = utc_month(col("created_utc")).alias("month")
    ngrams = explode_ngrams(
        read_table(spark, data_dir, "comments").select(month, "body")
    )
    return sketches.approx_distinct_counts(ngrams, ["n"], "month", "ngram").select(
        when(col("is_whole"), "all").otherwise(col("month")).alias("period"),
        "n",
        col("total").alias("occurrences"),
        col("distinct").alias("distinct_ngrams"),
    )


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for n-grams that make up at least 1 in 2,000 occurrences of their order.

    Each task keeps a fixed-size frequent-items sketch, so the long tail is never shuffled.
    """
    ngrams = explode_ngrams(read_table(spark, data_dir, "comments").select("body"))
    frequent = sketches.approx_frequent_values(
        ngrams, ["n"], "ngram", FREQUENT_SHARE, FREQUENT_ERROR
    )
    return frequent.withColumnRenamed("estimate", "occurrences")
