"""Streaming sentiment jobs. Each job loads its classifiers once, at initialization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from commentlab.functions.filters import is_scorable
from commentlab.functions.times import utc_hour
from commentlab.jobs.merge import LatestRecordStore
from commentlab.operators.corpus import filter_scorable_comments
from commentlab.operators.examples import FETCH_KEY
from commentlab.operators.lookup import filter_by_keys
from commentlab.operators.partitioning import cached
from commentlab.operators.scoring import Scorer
from commentlab.operators.sentiment import (
    COUNT_COLUMNS,
    COUNT_FIELDS,
    roll_up_counts,
    count_flags,
)
from commentlab.sources.keyed import BucketedTable
from commentlab.sources.models import ModelSet
from commentlab.sources.stored import StoredTable
from commentlab.streaming.job import MicroBatchJob
from commentlab.streaming.totals import RunningTotals

_FETCH_KEY_FIELDS = "id string, retrieved_on bigint"
_SCORE_FIELDS = "pos_probability double, neg_probability double, pos int, neg int"


class CommentScores(MicroBatchJob):
    """Appends one row of scores per fetch, even with duplicate or late delivery.

    The output is append-only. Each batch is deduplicated against a separate, compact key table.
    """

    def __init__(self, spark: SparkSession, folder: str, models: ModelSet):
        super().__init__(spark, folder)
        self.scorer = Scorer(models)
        self.scores = StoredTable(
            spark, f"{folder}/scores", f"{_FETCH_KEY_FIELDS}, {_SCORE_FIELDS}"
        )
        self.fetches = BucketedTable(
            spark, f"{folder}/fetches", _FETCH_KEY_FIELDS, key="id"
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return filter_scorable_comments(stream_df).select("id", "retrieved_on", "body")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        candidate_keys = self.fetches.near(batch_df.select("id"), before=batch_id)
        existing_keys = filter_by_keys(candidate_keys, batch_df.select(*FETCH_KEY))
        scores = self.scorer.sentiment(batch_df).drop("body").distinct()
        new_scores = self.scores.append(
            scores.join(existing_keys, [*FETCH_KEY], "left_anti"), batch_id
        )
        self.fetches.accumulate(new_scores.select(*FETCH_KEY), batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()


class HourlySentiment(MicroBatchJob):
    """Counts flagged comments per forum and UTC creation hour, including late-arriving data."""

    def __init__(self, spark: SparkSession, folder: str, models: ModelSet):
        super().__init__(spark, folder)
        self.scorer = Scorer(models)
        schema = f"forum string, hour_utc bigint, {COUNT_FIELDS}"
        self.totals = RunningTotals(
            spark, f"{folder}/increments", schema, ["forum", "hour_utc"]
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        hour = utc_hour(col("created_utc")).alias("hour_utc")
        return filter_scorable_comments(stream_df).select("forum", hour, "body")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(
            count_flags(self.scorer.sentiment(batch_df), "forum", "hour_utc"), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class ThreadSentiment(MicroBatchJob):
    """Counts flagged comments per thread, using only the latest fetch of each comment.

    The state holds each comment's contribution to its thread, but not its text. A newer fetch
    retracts that contribution and adds its own, which is zero if it is now sarcasm or a quote.
    """

    def __init__(self, spark: SparkSession, folder: str, models: ModelSet):
        super().__init__(spark, folder)
        self.scorer = Scorer(models)
        counts_schema = f"thread_id string, {COUNT_FIELDS}"
        self.versions = LatestRecordStore(
            spark, f"{folder}/versions", f"{_FETCH_KEY_FIELDS}, {counts_schema}"
        )
        self.totals = RunningTotals(
            spark, f"{folder}/increments", counts_schema, ["thread_id"]
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        is_counted = is_scorable(col("body")) & col("thread_id").isNotNull()
        body = when(is_counted, col("body")).alias("body")
        return stream_df.select("id", "retrieved_on", "thread_id", body)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self.versions.changes(
            batch_df, batch_id, recall=["thread_id", *COUNT_COLUMNS]
        )
        is_counted = col("body").isNotNull()
        contributions = self.scorer.sentiment(changes).select(
            "id",
            "retrieved_on",
            "thread_id",
            is_counted.cast("bigint").alias("comments"),
            (is_counted & col("pos").eqNullSafe(1))
            .cast("bigint")
            .alias("pos_comments"),
            (is_counted & col("neg").eqNullSafe(1))
            .cast("bigint")
            .alias("neg_comments"),
            "previous",
        )
        with cached(contributions):
            self.versions.commit(contributions, batch_id)
            retractions = contributions.filter(col("previous").isNotNull()).select(
                "previous.thread_id",
                *[-col("previous")[name] for name in COUNT_COLUMNS],
            )
            increments = contributions.select("thread_id", *COUNT_COLUMNS).union(
                retractions
            )
            self.totals.add(roll_up_counts(increments, "thread_id"), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().filter(col("comments") > 0)
