"""Batch scoring job for a table of comments."""

from pyspark.sql import DataFrame

from commentlab.operators.corpus import filter_scorable_comments
from commentlab.operators.examples import FETCH_KEY
from commentlab.operators.scoring import BulkScorer
from commentlab.sources import files
from commentlab.sources.models import ModelSet


def score_and_store(
    comments: DataFrame, models: ModelSet, output_path: str
) -> DataFrame:
    """Score comments that contain no sarcasm or quotes, and write the scores to a new directory."""
    scorable_comments = filter_scorable_comments(comments).select(*FETCH_KEY, "body")
    return files.materialize_parquet(
        BulkScorer(models).sentiment(scorable_comments).drop("body"), output_path
    )
