"""Monthly walk-forward backtesting of classifiers, using only the labels available at the time."""

from collections.abc import Iterator, Sequence
from itertools import batched, chain

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    min_by,
    struct,
    trunc,
    unix_date,
)

from commentlab.functions.counting import sum_if
from commentlab.functions.labels import INVALID, POLARITIES, label_class
from commentlab.functions.times import utc_day, utc_month
from commentlab.operators.corpus import COPIES_COLUMN, TERMS_COLUMN, with_terms
from commentlab.operators.examples import build_tasks
from commentlab.operators.features import FEATURES, vectorized_set
from commentlab.operators.fitting import Trial, fit_all
from commentlab.operators.lookup import prefilter_by_keys
from commentlab.operators.partitioning import repartition_by_size
from commentlab.operators.term_counts import count_terms
from commentlab.operators.vocabulary import Vocabulary, VocabularyConfig
from commentlab.sources.files import materialize_scratch_table
from commentlab.sources.tables import create_small_dataframe

# Each month can add terms to the shared feature vectors, so limit how many are fitted together.
MONTHS_PER_BATCH = 12

_SCHEMA = (
    "polarity string, judged_month string, train_rows bigint, test_rows bigint,"
    " test_true_rows bigint, vocabulary_size bigint, test_auc double"
)


def backtest(
    judgements: DataFrame,
    comments: DataFrame,
    vocab_config: VocabularyConfig = VocabularyConfig(),
) -> DataFrame:
    """For each polarity and month, train on all earlier judgements and test on newly judged comments.

    To prevent data leakage, each month's vocabulary is built from its own training examples, and
    each comment uses its earliest fetched body. ``test_auc`` is null if the vocabulary is empty or
    a class is missing.
    """
    examples = materialize_scratch_table(_build_monthly_examples(judgements, comments))
    term_counts = materialize_scratch_table(
        _count_terms_by_month(examples, vocab_config)
    )
    is_new = col("month") == col("first_month")
    class_counts = col("tally")
    monthly_stats = examples.groupBy("month", "judged_month").agg(
        F.sum(COPIES_COLUMN).alias("examples"),
        sum_if(is_new, COPIES_COLUMN).alias("test_rows"),
        *[
            sum_if(is_new, class_counts[polarity]).alias(polarity)
            for polarity in POLARITIES
        ],
    )
    monthly_stats, rows, train_rows = sorted(monthly_stats.collect()), [], 0
    results = (
        result
        for month_batch in batched(monthly_stats, MONTHS_PER_BATCH)
        for result in _fit_months(examples, term_counts, month_batch, vocab_config)
    )
    for stats, (vocab_size, aucs) in zip(monthly_stats, results):
        rows += [
            (
                polarity,
                stats.judged_month,
                train_rows,
                stats.test_rows,
                stats[polarity],
                vocab_size,
                auc,
            )
            for polarity, auc in zip(POLARITIES, aucs)
        ]
        train_rows += stats.examples
    return create_small_dataframe(comments.sparkSession, rows, _SCHEMA)


def _build_monthly_examples(judgements: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate to one row per known comment and month, to avoid processing a text per judgement.

    ``tally`` holds the valid judgement counts by class, and ``copies`` holds their total. A month
    is represented by its first day, in days since the Unix epoch.
    """
    judged_at = col("judged_utc")
    valid_judgements = judgements.select(
        "judgement_id",
        col("input_id").alias("id"),
        label_class(col("label")).alias("label_class"),
        unix_date(trunc(utc_day(judged_at), "month")).alias("month"),
        utc_month(judged_at).alias("judged_month"),
    )
    valid_judgements = valid_judgements.filter(
        col("id").isNotNull() & (col("label_class") != INVALID)
    ).distinct()
    group_keys = ("id", "month", "judged_month")
    class_counts = valid_judgements.groupBy(*group_keys, "label_class").count()
    class_count_map = map_from_entries(
        collect_list(struct("label_class", "count"))
    ).alias("tally")
    monthly_counts = materialize_scratch_table(
        class_counts.groupBy(*group_keys).agg(
            class_count_map, F.sum("count").alias(COPIES_COLUMN)
        )
    )
    first_months = monthly_counts.groupBy("id").agg(F.min("month").alias("first_month"))
    fetches = prefilter_by_keys(comments, "id", monthly_counts.select("id")).join(
        first_months, "id"
    )
    first_body = min_by("body", "retrieved_on").alias("body")
    bodies = fetches.groupBy("id", "first_month").agg(first_body)
    return monthly_counts.join(materialize_scratch_table(bodies), "id")


def _count_terms_by_month(
    examples: DataFrame, vocab_config: VocabularyConfig
) -> DataFrame:
    """Count terms by month, dropping those too rare overall to enter any month's vocabulary."""
    term_counts = count_terms(
        with_terms(repartition_by_size(examples)),
        col(TERMS_COLUMN),
        ["month"],
        col(COPIES_COLUMN),
    )
    counts_with_totals = term_counts.withColumn(
        "overall", F.sum("doc_freq").over(Window.partitionBy("term"))
    )
    return counts_with_totals.filter(col("overall") >= vocab_config.min_rows).drop(
        "overall"
    )


def _fit_months(
    examples: DataFrame,
    term_counts: DataFrame,
    monthly_stats: Sequence[Row],
    vocab_config: VocabularyConfig,
) -> Iterator[tuple[int, list[float | None]]]:
    """Yield each month's vocabulary size and its test AUC for each polarity."""
    freq_sums = [F.sum(name).alias(name) for name in ("doc_freq", "term_freq")]
    vocabularies = {
        month: vocab_config.choose(
            term_counts.filter(col("month") < month).groupBy("term").agg(*freq_sums)
        )
        for month in (row.month for row in monthly_stats)
    }
    aucs = _compute_test_aucs(
        examples,
        {month: vocabulary for month, vocabulary in vocabularies.items() if vocabulary},
    )
    for month, vocabulary in vocabularies.items():
        yield len(vocabulary), [aucs.get((month, polarity)) for polarity in POLARITIES]


def _compute_test_aucs(
    examples: DataFrame, vocabularies: dict[int, Vocabulary]
) -> dict[tuple[int, str], float | None]:
    """Return the test AUC for each month and polarity.

    All models share feature vectors and passes over the data. A mask restricts each model to its
    month's vocabulary.
    """
    if not vocabularies:
        return {}
    all_terms = tuple(
        dict.fromkeys(
            chain.from_iterable(
                vocabulary.terms for vocabulary in vocabularies.values()
            )
        )
    )
    trials = {}
    for month, vocabulary in vocabularies.items():
        month_terms = set(vocabulary.terms)
        feature_mask = np.array([term in month_terms for term in all_terms])
        is_new = (col("month") == month) & (col("first_month") == month)
        for task in build_tasks():
            trials[month, task.polarity] = Trial(
                task, col("month") < month, is_new, mask=feature_mask
            )
    dataset = vectorized_set(
        repartition_by_size(examples.drop(COPIES_COLUMN)),
        {FEATURES: Vocabulary(all_terms)},
    )
    return {
        key: fit.test.auc
        for key, fit in zip(trials, fit_all(dataset, list(trials.values())))
    }
