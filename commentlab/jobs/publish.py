"""Batch job that merges new raw dumps and publishes scores and reports."""

from pyspark.sql import DataFrame, SparkSession

from commentlab.jobs.merge import CommentStore, SubmissionStore
from commentlab.operators.corpus import filter_scorable_comments
from commentlab.operators.scoring import BulkScorer
from commentlab.operators.sentiment import build_standard_reports
from commentlab.sources.copies import load_or_build
from commentlab.sources.dumps import read_ordered_lines
from commentlab.sources.models import ModelSet


def publish_reports(
    spark: SparkSession,
    raw_comments: str,
    raw_submissions: str,
    output_dir: str,
    models: ModelSet,
) -> DataFrame:
    """Merge both dumps into their stores, score all stored comments, and return the reports.

    ``output_dir`` contains the ``comments`` and ``submissions`` stores, each with its rejected
    lines, and plain Parquet in ``scores/current`` and ``reports/current``. Each step is atomic, so
    an interrupted run is safe to retry, and reprocessing a batch is idempotent.
    """
    comment_store = CommentStore(spark, f"{output_dir}/comments")
    submission_store = SubmissionStore(spark, f"{output_dir}/submissions")
    comment_store.merge(read_ordered_lines(spark, raw_comments))
    submission_store.merge(read_ordered_lines(spark, raw_submissions))

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        return load_or_build(
            spark, f"{output_dir}/{name}", lambda: df, refresh=True
        ).rows

    scored_df = BulkScorer(models).sentiment(
        filter_scorable_comments(comment_store.read())
    )
    scores = publish_table("scores", scored_df.drop("body"))
    return publish_table(
        "reports", build_standard_reports(scores, submission_store.read())
    )
