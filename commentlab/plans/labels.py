"""Summaries and data quality checks for the crowdsourced labels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from commentlab.functions.filters import is_scorable
from commentlab.functions.labels import (
    LABEL_CLASSES,
    SHORT_NAMES,
    TARGETS,
    VALID_CLASSES,
    label_class,
)
from commentlab.operators.corpus import (
    attach_labels,
    build_pair_blocks,
    explode_pair_blocks,
    with_polarity_labels,
)
from commentlab.operators.examples import FETCH_KEY
from commentlab.sources.tables import read_labels_and_comments, read_table

_VOTES = {name: f"{SHORT_NAMES[name]}_votes" for name in LABEL_CLASSES}


def polarity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labeled comments with their two binary targets, both null if the label is invalid."""
    labels, comments = read_labels_and_comments(spark, data_dir)
    pairs = explode_pair_blocks(
        build_pair_blocks(
            labels.select("input_id", "label"), comments.select(*FETCH_KEY)
        )
    )
    return with_polarity_labels(pairs.select(*FETCH_KEY, "label"))


def label_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label keys that are dropped or duplicated by the join to comments.

    Both sides are aggregated before the join, so the audit itself has no fan-out.
    """
    labels, comments = read_labels_and_comments(spark, data_dir)
    comment_keys = comments.select(col("id").alias("input_id"))
    label_counts = labels.groupBy("input_id").agg(F.count("*").alias("label_rows"))
    comment_counts = comment_keys.groupBy("input_id").agg(
        F.count("*").alias("comment_rows")
    )
    label_rows = col("label_rows")
    comment_rows = coalesce("comment_rows", lit(0))
    problem = (
        when(col("input_id").isNull(), "null_key")
        .when(comment_rows == 0, "unmatched")
        .when((label_rows > 1) & (comment_rows > 1), "both_repeated")
        .when(label_rows > 1, "label_repeated")
        .when(comment_rows > 1, "comment_repeated")
    )
    audit = label_counts.join(comment_counts, "input_id", "left").select(
        "input_id",
        problem.alias("problem"),
        label_rows,
        comment_rows.alias("comment_rows"),
        (label_rows * comment_rows).alias("corpus_rows"),
    )
    return audit.filter(col("problem").isNotNull())


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and targets that have conflicting valid labels, with vote counts per class."""
    vote_cols = [_VOTES[name] for name in VALID_CLASSES]
    num_classes = sum((col(name) > 0).cast("int") for name in vote_cols)
    return (
        _votes(spark, data_dir)
        .filter(num_classes > 1)
        .select("input_id", "target", *vote_cols)
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-annotator agreement per target for comments with multiple valid labels.

    ``alpha`` is Krippendorff's alpha: 1 for perfect agreement and 0 for chance-level agreement. A
    classifier's accuracy cannot be expected to be much higher than the inter-annotator agreement.
    """
    votes = [col(_VOTES[name]).cast("double") for name in VALID_CLASSES]
    total_votes = sum(col(_VOTES[name]) for name in VALID_CLASSES)
    observed = F.sum(sum(map(_count_ordered_pairs, votes)) / (total_votes - 1)) / F.sum(
        total_votes
    )
    expected = sum(
        _count_ordered_pairs(F.sum(v)) for v in votes
    ) / _count_ordered_pairs(F.sum(sum(votes)))
    return (
        _votes(spark, data_dir)
        .filter(total_votes > 1)
        .groupBy("target")
        .agg(
            F.count("*").alias("comments"),
            F.sum(total_votes).alias("judgements"),
            observed.alias("agreement"),
            expected.alias("chance_agreement"),
            try_divide(observed - expected, 1 - expected).alias("alpha"),
        )
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labeled corpus rows per target and class, and how many the scoring filter would drop.

    Many dropped rows indicate training-serving skew: training uses comments that are never scored.
    """
    dropped_count = count_if(~is_scorable(col("body")))
    fetch_counts = (
        read_table(spark, data_dir, "comments")
        .groupBy("id")
        .agg(F.count("*").alias("fetches"), dropped_count.alias("dropped"))
    )
    votes_by_class = create_map(
        *[expr for n, v in _VOTES.items() for expr in (lit(n), col(v))]
    )
    votes = attach_labels(_votes(spark, data_dir), fetch_counts).select(
        "target",
        explode(votes_by_class).alias("label_class", "votes"),
        "fetches",
        "dropped",
    )
    class_counts = (
        votes.filter(col("votes") > 0)
        .groupBy("target", "label_class")
        .agg(
            F.sum(col("votes") * col("fetches")).alias("corpus_rows"),
            F.count("*").alias("distinct_comments"),
            F.sum(col("votes") * col("dropped")).alias("dropped_rows"),
        )
    )
    share = col("corpus_rows") / F.sum("corpus_rows").over(Window.partitionBy("target"))
    return class_counts.select(
        "target",
        "label_class",
        "corpus_rows",
        "distinct_comments",
        share.alias("class_share"),
        "dropped_rows",
    )


def _count_ordered_pairs(count: Column) -> Column:
    return count * (count - 1)


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labeled id and target, with the vote count for each class."""
    labels = read_table(spark, data_dir, "comment_labels").filter(
        col("input_id").isNotNull()
    )
    label_classes = labels.withColumns(
        {target: label_class(col(target)) for target in TARGETS}
    )
    target_structs = [
        struct(
            lit(target).alias("target"),
            *[
                count_if(col(target) == name).alias(vote_col)
                for name, vote_col in _VOTES.items()
            ],
        )
        for target in TARGETS
    ]
    vote_counts = label_classes.groupBy("input_id").agg(
        array(*target_structs).alias("targets")
    )
    return vote_counts.select("input_id", inline("targets"))
