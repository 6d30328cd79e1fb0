"""Score all comments with the saved classifiers and build sentiment reports.

Unless stated otherwise, each query uses the latest classifier for each polarity, excludes sarcasm
and quotes, and counts every fetch of a comment.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    sha2,
    struct,
    unhex,
    when,
)

from commentlab.functions import scores
from commentlab.functions.filters import is_scorable
from commentlab.functions.labels import (
    INVALID,
    MAIN_TARGET,
    NEGATIVE,
    POLARITIES,
    POSITIVE,
    SHORT_NAMES,
    label_class,
)
from commentlab.functions.rows import explode_rows
from commentlab.functions.times import utc_day
from commentlab.jobs.score import score_and_store
from commentlab.operators import sketches
from commentlab.operators.corpus import (
    attach_labels,
    filter_scorable_comments,
    with_terms,
)
from commentlab.operators.examples import FETCH_KEY
from commentlab.operators.groups import newest, top_n_per_group
from commentlab.operators.partitioning import repartition_if_small
from commentlab.operators.scoring import Scorer
from commentlab.operators.sentiment import (
    COUNT_COLUMNS,
    COUNT_FIELDS,
    roll_up_counts,
    count_flags,
    normalize_flair,
    with_shares,
)
from commentlab.sources.exports import export_classifier
from commentlab.sources.files import require_path_absent, new_scratch_path
from commentlab.sources.models import model_folder, read_model_tables
from commentlab.sources.tables import read_labels_and_comments, read_table

TOP_THREADS = 10
MIN_THREAD_COMMENTS = 10
TERMS_PER_FLAG = 3
TEXTS_TO_LABEL = 100
PERCENT_POINTS = (5, 25, 50, 75, 95)


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every scorable comment and write both probabilities and flags to Parquet."""
    comments = read_table(spark, data_dir, "comments")
    models = read_model_tables(spark, data_dir).current()
    return score_and_store(comments, models, new_scratch_path(spark, "scores"))


def score_submission_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest title of every submission. Titles are not filtered."""
    titles = _load_latest_submissions(spark, data_dir, "title")
    return _load_current_scorer(spark, data_dir).sentiment(titles, text="title")


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of positive and negative comments by UTC creation date."""
    day = utc_day(col("created_utc")).alias("created_day")
    return with_shares(
        count_flags(_load_and_score_comments(spark, data_dir, day), "created_day")
    )


def sentiment_by_flair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by author flair (home district), ignoring case and padding."""
    flair = normalize_flair("author_flair").alias("flair")
    counts = count_flags(_load_and_score_comments(spark, data_dir, flair), "flair")
    net_share = (col("pos_comments") - col("neg_comments")) / col("comments")
    return with_shares(counts).withColumn("net_share", net_share)


def sentiment_by_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by thread, adding the submission's latest title and score if available.

    Comments are aggregated before the join, so even a very large thread joins as a single row.
    """
    thread_comments = _load_scorable_bodies(spark, data_dir, "thread_id").filter(
        col("thread_id").isNotNull()
    )
    counts = count_flags(
        _load_current_scorer(spark, data_dir).sentiment(thread_comments), "thread_id"
    )
    submissions = _load_latest_submissions(spark, data_dir, "title", "score")
    threads = counts.join(submissions, col("thread_id") == col("id"), "left")
    score = col("score").alias("submission_score")
    return with_shares(threads.select("thread_id", "title", score, *COUNT_COLUMNS))


def top_threads_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most positive and 10 most negative threads with at least 10 comments."""
    threads = sentiment_by_thread(spark, data_dir).filter(
        col("comments") >= MIN_THREAD_COMMENTS
    )
    shares = threads.withColumnsRenamed(
        {"pos_share": POSITIVE, "neg_share": NEGATIVE}
    ).unpivot(
        ["thread_id", "title", "comments"],
        list(POLARITIES),
        "polarity",
        "flagged_share",
    )
    order_by = [desc("flagged_share"), desc("comments"), "thread_id"]
    return top_n_per_group(shares, ["polarity"], order_by, TOP_THREADS).select(
        "polarity", "place", "thread_id", "title", "comments", "flagged_share"
    )


def sentiment_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by comment vote score and, separately, by submission vote score."""
    grouping_keys = explode_rows(
        [
            (lit("comment"), col("score"), lit(None)),
            (lit("submission"), lit(None), col("thread_id")),
        ],
        "kind string, own_votes bigint, id string",
    )
    scored = _load_and_score_comments(spark, data_dir, "score", "thread_id").select(
        "pos", "neg", grouping_keys
    )
    counts = count_flags(scored, "kind", "own_votes", "id")
    with_submission = counts.join(
        _load_latest_submissions(spark, data_dir, "score"), "id", "left"
    )
    votes = coalesce("own_votes", "score").alias("votes")
    return with_shares(roll_up_counts(with_submission, "kind", votes))


def sentiment_of_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reply sentiment by the parent comment's flags, to show whether sentiment spreads.

    Comments are deduplicated to their latest fetch. Each is keyed by both its own id and its
    parent's, so one aggregation matches parents to replies regardless of the number of replies.
    """
    fetches = read_table(spark, data_dir, "comments")
    scored = _score_latest_fetches(
        fetches, _load_current_scorer(spark, data_dir), "parent_id", "pos", "neg"
    )
    pos = col("pos")
    neg = col("neg")
    null = lit(None)
    parent_and_reply_rows = explode_rows(
        [
            (col("id"), coalesce(pos, lit(0)), coalesce(neg, lit(0)), *[lit(0)] * 3),
            (
                col("parent_id"),
                null,
                null,
                lit(1),
                pos.eqNullSafe(1),
                neg.eqNullSafe(1),
            ),
        ],
        f"id string, parent_pos int, parent_neg int, {COUNT_FIELDS}",
    )
    flag_cols = ("parent_pos", "parent_neg")
    parents = (
        scored.select(parent_and_reply_rows)
        .groupBy("id")
        .agg(
            *[F.max(name).alias(name) for name in flag_cols],
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        )
    )
    parents_with_replies = parents.filter(
        col("parent_pos").isNotNull() & (col("comments") > 0)
    )
    return with_shares(roll_up_counts(parents_with_replies, *flag_cols))


def comments_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 100 unlabeled texts nearest each classifier's threshold (uncertainty sampling).

    A text counts as labeled if it matches any fetch of a validly labeled comment. Identical texts
    are deduplicated, keeping the lowest comment id. Digests are shuffled instead of full texts,
    and only the selected bodies are joined back at the end.
    """
    labels, comments = read_labels_and_comments(spark, data_dir)
    scorer = _load_current_scorer(spark, data_dir)
    digest = unhex(sha2("body", 256)).alias("digest")
    labeled_ids = (
        labels.filter(label_class(col(MAIN_TARGET)) != INVALID)
        .select("input_id")
        .distinct()
    )
    # Spark splits a skewed join key only if both sides are shuffled immediately before the join.
    labeled_digests = attach_labels(
        labeled_ids.hint("rebalance"), comments.select("id", digest)
    ).select("digest")
    probability_cols = {
        c.polarity: f"{SHORT_NAMES[c.polarity]}_probability" for c in scorer.classifiers
    }
    unlabeled = (
        _score_latest_fetches(comments, scorer, digest, *probability_cols.values())
        .groupBy("digest")
        .agg(F.min(struct(*FETCH_KEY, *probability_cols.values())).alias("first"))
        .join(labeled_digests.distinct(), "digest", "left_anti")
        .select("first.*")
    )
    predictions = explode_rows(
        [
            (lit(c.polarity), col(probability_cols[c.polarity]), lit(c.threshold))
            for c in scorer.classifiers
        ],
        "polarity string, probability double, threshold double",
    )
    order_by = [F.abs(col("probability") - col("threshold")), "id"]
    selected = top_n_per_group(
        unlabeled.select(*FETCH_KEY, predictions),
        ["polarity"],
        order_by,
        TEXTS_TO_LABEL,
    )
    with_bodies = comments.join(broadcast(selected), list(FETCH_KEY))
    return with_bodies.select(
        "polarity", "place", "id", "body", "probability"
    ).distinct()


def export_standard_models(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Export the current classifiers as Spark ML pipelines and score all comments with them.

    Comments are not filtered. The pipelines are reloaded and share one tokenization step.
    """
    model_path = model_path or new_scratch_path(spark, "exports")
    require_path_absent(spark, model_path)
    models = read_model_tables(spark, data_dir).current()
    df = with_terms(
        repartition_if_small(
            read_table(spark, data_dir, "comments").select(*FETCH_KEY, "body")
        )
    )
    predictions = []
    for index, classifier in enumerate(models.classifiers):
        pipeline_path = model_folder(model_path, classifier.model_id)
        export_classifier(models, classifier, pipeline_path)
        probability_col = f"chance_{index}"
        flag_col = f"flag_{index}"
        output_cols = vector_to_array("probability")[1].alias(probability_col), col(
            "prediction"
        ).alias(flag_col)
        df = (
            PipelineModel.load(pipeline_path)
            .transform(df)
            .select(*df.columns, *output_cols)
        )
        metadata_cols = lit(classifier.model_id), lit(classifier.polarity)
        predictions.append((*metadata_cols, col(probability_col), col(flag_col)))
    schema = "model_id bigint, polarity string, probability double, flagged int"
    scored = df.select(*FETCH_KEY, explode_rows(predictions, schema))
    return scored.select("model_id", "polarity", *FETCH_KEY, "probability", "flagged")


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five probability quantiles per forum and polarity, to help choose thresholds."""
    fractions = [percentile / 100 for percentile in PERCENT_POINTS]
    scored = _load_current_scorer(spark, data_dir).by_classifier(
        _load_scorable_bodies(spark, data_dir, "forum")
    )
    forum_quantiles = sketches.quantiles(
        scored, ["forum", "polarity"], "probability", fractions
    )
    percentiles = explode(map_from_arrays(lit(list(PERCENT_POINTS)), "quantiles"))
    return forum_quantiles.select(
        "*", percentiles.alias("percent_point", "probability")
    ).select(
        "forum",
        "polarity",
        "percent_point",
        col("total").alias("comments"),
        "probability",
    )


def explain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing terms for each flag on a fetched comment."""
    bodies = _load_scorable_bodies(spark, data_dir, *FETCH_KEY)
    top_terms = _load_current_scorer(spark, data_dir).strongest_terms(
        bodies, TERMS_PER_FLAG
    )
    return top_terms.select(
        *FETCH_KEY, "polarity", "place", "term", "weight"
    ).distinct()


def model_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flag changes and probability shifts between consecutive classifier versions."""
    models = read_model_tables(spark, data_dir)
    version_pairs = models.successions()
    scorer = Scorer(
        models.only(classifier for pair in version_pairs for classifier in pair)
    )
    comparisons = []
    for old, new in version_pairs:
        old_prob, new_prob = (
            scores.probability(scorer.margin_of(version)) for version in (old, new)
        )
        comparisons.append(
            (
                lit(new.model_id),
                lit(old.model_id),
                scores.apply_threshold(old_prob, old.threshold),
                scores.apply_threshold(new_prob, new.threshold),
                F.abs(new_prob - old_prob),
            )
        )
    schema = "new_model_id bigint, old_model_id bigint, old_flag int, new_flag int, shift double"
    return (
        scorer.with_margins(_load_scorable_bodies(spark, data_dir))
        .select(explode_rows(comparisons, schema))
        .groupBy("new_model_id", "old_model_id", "old_flag", "new_flag")
        .agg(
            count("*").alias("comments"),
            avg("shift").alias("mean_shift"),
            F.max("shift").alias("max_shift"),
        )
    )


def _load_current_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return Scorer(read_model_tables(spark, data_dir).current())


def _load_scorable_bodies(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return filter_scorable_comments(read_table(spark, data_dir, "comments")).select(
        *columns, "body"
    )


def _load_and_score_comments(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return _load_current_scorer(spark, data_dir).sentiment(
        _load_scorable_bodies(spark, data_dir, *columns)
    )


def _score_latest_fetches(
    fetches: DataFrame, scorer: Scorer, *columns: Column | str
) -> DataFrame:
    """Return the requested columns and scores for each comment whose latest fetch is scorable.

    Fetches are scored before deduplication to avoid shuffling comment bodies.
    """
    body = col("body")
    scored = scorer.sentiment(fetches.withColumn("body", when(is_scorable(body), body)))
    projected = scored.select(*FETCH_KEY, body.isNotNull().alias("scorable"), *columns)
    return newest(projected).filter("scorable")


def _load_latest_submissions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    fetches = read_table(spark, data_dir, "submissions").select(*FETCH_KEY, *columns)
    return newest(fetches).drop("retrieved_on")
