"""Join comments with their crowdsourced labels.

The join is exact and preserves duplicates, so duplicate keys on either side multiply the output.
Identical labels are aggregated before the join and exploded afterwards in blocks across many tasks,
so a key that is skewed on both sides never fans out in a single task. Spark broadcasts the labels
only when they are small. Otherwise, a Bloom filter keeps most unlabeled comments out of the
shuffle, and Spark's adaptive skew join splits hot comment IDs. Terms are computed once per block,
and unlabeled comments are never tokenized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, transform

from commentlab.functions.filters import is_scorable
from commentlab.functions.labels import (
    MAIN_TARGET,
    NEGATIVE,
    POSITIVE,
    label_class,
    truth,
)
from commentlab.functions.ngrams import term_list
from commentlab.operators.lookup import prefilter_by_keys
from commentlab.operators.partitioning import deal, rebalance

TERMS_COLUMN = "sanitized_text"
COPIES_COLUMN = "copies"
COPIES_PER_BLOCK = 1_000


def filter_scorable_comments(comments: DataFrame) -> DataFrame:
    """Keep comments that have a body, are not marked as sarcasm and do not start with a quote."""
    return comments.filter(is_scorable(col("body")))


def attach_labels(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Inner join labels to comments on the comment ID, with the label columns first."""
    candidates = prefilter_by_keys(comments, "id", labels.select("input_id"))
    return labels.join(candidates, col("input_id") == col("id"))


def build_pair_blocks(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the ``attach_labels`` pairs as evenly partitioned blocks, each weighted by ``copies``."""
    label_counts = labels.groupBy(*labels.columns).agg(count("*").alias(COPIES_COLUMN))
    remaining_copies = transform(
        block_offsets(col(COPIES_COLUMN)), lambda offset: col(COPIES_COLUMN) - offset
    )
    blocks = label_counts.withColumn(COPIES_COLUMN, explode(remaining_copies))
    blocks = blocks.withColumn(
        COPIES_COLUMN, least(COPIES_COLUMN, lit(COPIES_PER_BLOCK))
    )
    return deal(attach_labels(blocks, comments))


def block_offsets(copies: Column, start: int = 0) -> Column:
    """Return the index of the first copy in each block, beginning at ``start``."""
    return sequence(lit(start), copies - 1, lit(COPIES_PER_BLOCK))


def explode_pair_blocks(blocks: DataFrame) -> DataFrame:
    """Repeat each row from ``build_pair_blocks`` according to its ``copies`` count."""
    return blocks.withColumn(
        COPIES_COLUMN, explode(sequence(lit(1), COPIES_COLUMN))
    ).drop(COPIES_COLUMN)


def with_terms(comments: DataFrame) -> DataFrame:
    """Add the body's term list as ``sanitized_text``."""
    return comments.withColumn(TERMS_COLUMN, term_list(col("body")))


def labeled_corpus(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Return every ``attach_labels`` pair with its term list, leaving the raw labels unchanged."""
    return explode_pair_blocks(with_terms(build_pair_blocks(labels, comments)))


def with_polarity_labels(pairs: DataFrame, target: str = MAIN_TARGET) -> DataFrame:
    """Add the independent binary targets ``poslabel`` and ``neglabel`` from a raw label column."""
    target_class = label_class(col(target))
    return pairs.withColumns(
        {
            "poslabel": truth(target_class, POSITIVE),
            "neglabel": truth(target_class, NEGATIVE),
        }
    )


def class_column(target: str) -> str:
    """Return the name of a target's label class column in aggregated rows."""
    return f"{target}_class"


def with_unit_counts(
    df: DataFrame, targets: Sequence[str] = (MAIN_TARGET,)
) -> DataFrame:
    """Add a class column per target and ``copies`` = 1, so raw labels fit the aggregated schema."""
    class_columns = {
        class_column(target): label_class(col(target)) for target in targets
    }
    return df.withColumns({**class_columns, COPIES_COLUMN: lit(1).cast("bigint")})


def aggregate_labels(
    labels: DataFrame, targets: Sequence[str] = (MAIN_TARGET,)
) -> DataFrame:
    """Group judgements by comment and label classes, storing each group's count in ``copies``.

    This leaves only a few label rows per comment, regardless of how often it was judged.
    """
    classified_labels = with_unit_counts(
        labels.filter(col("input_id").isNotNull()), targets
    )
    return classified_labels.groupBy("input_id", *map(class_column, targets)).agg(
        F.sum(COPIES_COLUMN).alias(COPIES_COLUMN)
    )


def build_weighted_pairs(
    labels: DataFrame, comments: DataFrame, targets: Sequence[str] = (MAIN_TARGET,)
) -> DataFrame:
    """Return the ``attach_labels`` pairs, weighted by ``copies``, for counting and training."""
    return rebalance(attach_labels(aggregate_labels(labels, targets), comments))


def build_weighted_corpus(
    labels: DataFrame, comments: DataFrame, targets: Sequence[str] = (MAIN_TARGET,)
) -> DataFrame:
    """Return the rows from ``build_weighted_pairs`` with their term lists."""
    return with_terms(build_weighted_pairs(labels, comments, targets))
