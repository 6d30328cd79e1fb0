"""Build the vocabulary and feature vectors from the labeled comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, size, try_divide

from commentlab.functions.counting import sum_if
from commentlab.functions.labels import LABEL_CLASSES, SHORT_NAMES
from commentlab.functions.ngrams import extract_distinct_terms, extract_lookup_terms
from commentlab.functions.times import utc_month
from commentlab.operators.corpus import (
    COPIES_COLUMN,
    build_pair_blocks,
    filter_scorable_comments,
    build_weighted_corpus,
    build_weighted_pairs,
    explode_pair_blocks,
    with_terms,
)
from commentlab.operators.examples import (
    DEFAULT_SEED,
    FETCH_KEY,
    build_example_blocks,
    explode_example_blocks,
    assign_splits,
    build_tasks,
)
from commentlab.operators.partitioning import repartition_if_small
from commentlab.operators.vocabulary import (
    MIN_ROWS,
    VocabularyConfig,
    corpus_term_counts,
    active_indices,
)
from commentlab.operators.vocabulary_sizing import compute_sizes_by_min_rows
from commentlab.sources.files import materialize_scratch_table
from commentlab.sources.tables import read_labels_and_comments

MIN_ROWS_CHOICES = (1, 2, 5, 10, 20, 50, 100)


def term_polarity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document frequency by label class for terms in at least 10 labeled comments."""
    distinct_term = explode(extract_distinct_terms(col("body"))).alias("term")
    class_counts = [
        sum_if(col("label_class") == name, COPIES_COLUMN).alias(
            f"{SHORT_NAMES[name]}_docs"
        )
        for name in LABEL_CLASSES
    ]
    return (
        build_weighted_pairs(*read_labels_and_comments(spark, data_dir))
        .select("label_class", COPIES_COLUMN, distinct_term)
        .groupBy("term")
        .agg(F.sum(COPIES_COLUMN).alias("doc_freq"), *class_counts)
        .filter(col("doc_freq") >= MIN_ROWS)
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the terms found in at least 10 labeled comments, by descending term frequency."""
    corpus = build_weighted_corpus(*read_labels_and_comments(spark, data_dir))
    return VocabularyConfig().rank(corpus_term_counts(corpus))


def binary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labeled comment as the vocabulary indices of the terms it contains."""
    labels, comments = read_labels_and_comments(spark, data_dir)
    bodies = comments.select(*FETCH_KEY, "body")
    blocks = materialize_scratch_table(
        build_pair_blocks(labels.select("input_id", "label"), bodies)
    )
    vocabulary = VocabularyConfig().learn(with_terms(blocks))
    return explode_pair_blocks(
        vocabulary.vectorize(blocks, extract_lookup_terms(col("body")))
    ).select(
        *FETCH_KEY,
        "label",
        lit(len(vocabulary)).alias("vector_size"),
        active_indices("features").alias("indices"),
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each validly labeled example to the train or test split, separately per classifier."""
    pairs = build_weighted_pairs(*read_labels_and_comments(spark, data_dir))
    # The fetch key determines the body, so splits can be assigned without reading the body.
    examples = explode_example_blocks(
        build_example_blocks(pairs.withColumn("body", lit("")))
    )
    return assign_splits(examples, build_tasks(seed=seed)).drop("target")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly vocabulary coverage of the terms in scorable comments.

    Declining coverage indicates language drift and a need for new labels. ``blind_comments``
    counts comments with no in-vocabulary terms, which are scored from the intercept alone.
    """
    labels, comments = read_labels_and_comments(spark, data_dir)
    term_counts = corpus_term_counts(build_weighted_corpus(labels, comments))
    vocabulary = VocabularyConfig().choose(term_counts)
    scorable = repartition_if_small(
        filter_scorable_comments(comments).select("created_utc", "body")
    )
    tokenized = scorable.withColumn("distinct", extract_distinct_terms(col("body")))
    comment_stats = vocabulary.vectorize(tokenized, col("distinct")).select(
        utc_month(col("created_utc")).alias("created_month"),
        size("distinct").alias("terms"),
        size(active_indices("features")).alias("known"),
    )
    return comment_stats.groupBy("created_month").agg(
        count("*").alias("comments"),
        F.sum("terms").alias("terms"),
        F.sum("known").alias("known_terms"),
        try_divide(F.sum("known"), F.sum("terms")).alias("coverage"),
        count_if(col("known") == 0).alias("blind_comments"),
    )


def vocabulary_size_by_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary and feature table sizes for each minimum document frequency."""
    pairs = build_weighted_pairs(*read_labels_and_comments(spark, data_dir))
    return compute_sizes_by_min_rows(pairs, MIN_ROWS_CHOICES)
