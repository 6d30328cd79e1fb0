"""Test that streaming jobs match batch results across stops, failures and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from commentlab.functions.times import utc_hour
from commentlab.operators.corpus import labeled_corpus, filter_scorable_comments
from commentlab.operators.groups import newest
from commentlab.operators.scoring import Scorer
from commentlab.operators.sentiment import count_flags
from commentlab.plans.sentiment_sql import SCORE_COMMENTS
from commentlab.plans.shared_sql import PARSED_COMMENT_DUMP, TERM_COUNTS
from commentlab.sources.models import read_model_tables
from commentlab.sources.tables import read_labels_and_comments, read_table
from commentlab.streaming.ingest import CommentIngestion
from commentlab.streaming.job import read_file_stream
from commentlab.streaming.labels import (
    LabeledCorpus,
    Retraining,
    TermCounts,
    union_labels_and_comments,
)
from commentlab.streaming.sentiment import (
    CommentScores,
    HourlySentiment,
    ThreadSentiment,
)
from tests import sample_site
from tests.dense_problem import DenseProblem
from tests.sample_site import comment
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    stop_before_finishing,
)


class StreamInputFolder:
    """A streaming source directory for one table, with one file per micro-batch."""

    def __init__(self, spark, parent_dir, table):
        self.table = table
        self.folder = Path(parent_dir, table)
        self.folder.mkdir()
        self.stream = read_file_stream(
            spark, str(self.folder), table, files_per_batch=1
        )

    def deliver(self, rows):
        path = self.folder / f"{len(os.listdir(self.folder))}.parquet"
        pq.write_table(sample_site.make_arrow_table(self.table, rows), path)
        return path

    def deliver_third(self, batch_id):
        rows = sample_site.awkward()[self.table]
        random.Random(1).shuffle(rows)
        self.deliver(rows[batch_id::3])


@pytest.fixture
def models(spark, awkward_tables):
    return read_model_tables(spark, awkward_tables).current()


@pytest.fixture
def comments(spark, awkward_tables):
    return read_table(spark, awkward_tables, "comments")


@pytest.fixture
def run_interrupted(spark, tmp_path, monkeypatch, as_if_large):
    """Run a job on three batches, injecting a failure while the second writes to ``output``."""

    def run(job_class, tables, output, *job_args):
        sources = [StreamInputFolder(spark, tmp_path, table) for table in tables]
        streams = [source.stream for source in sources]

        def write_batch_and_run(batch_id):
            for source in sources:
                source.deliver_third(batch_id)
            job = job_class(spark, f"{tmp_path}/job", *job_args)
            job.catch_up(
                union_labels_and_comments(*streams) if len(streams) > 1 else streams[0]
            )
            return job

        write_batch_and_run(0)
        with stop_before_finishing(monkeypatch, f"/job/{output}/"):
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                write_batch_and_run(1)
        return write_batch_and_run(2)

    return run


def test_ingestion_writes_each_line_exactly_once(spark, awkward_tables, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "comment_lines")
    job = CommentIngestion(spark, f"{tmp_path}/job")
    for batch_id in range(3):
        source.deliver_third(batch_id)
        job.catch_up(source.stream)
        # Delete the commit log entry so Spark treats the batch as incomplete and replays it.
        for commit_file in Path(job.folder, "checkpoint/commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
    valid_sql = (
        f"SELECT * EXCLUDE (bad_line) FROM {PARSED_COMMENT_DUMP} WHERE bad_line IS NULL"
    )
    malformed_sql = f"SELECT line_id, file_name, bad_line FROM {PARSED_COMMENT_DUMP} WHERE bad_line NOTNULL"
    assert_matches_sql(job.result().drop("further_fields"), awkward_tables, valid_sql)
    assert_matches_sql(job.broken_lines(), awkward_tables, malformed_sql)


@pytest.mark.parametrize("output", ["scores", "fetches"])
def test_each_comment_version_is_scored_exactly_once(
    run_interrupted, models, awkward_tables, output
):
    job = run_interrupted(CommentScores, ["comments"], output, models)
    deduplicated_sql = (
        f"SELECT DISTINCT ON (id, retrieved_on) * FROM ({SCORE_COMMENTS})"
    )
    assert_matches_sql(job.result(), awkward_tables, deduplicated_sql)


def test_hourly_counts_include_late_rows(run_interrupted, models, comments):
    job = run_interrupted(HourlySentiment, ["comments"], "increments", models)
    scored = Scorer(models).sentiment(filter_scorable_comments(comments))
    expected = count_flags(scored, "forum", utc_hour(col("created_utc")))
    assert_same_rows(job.result(), collect_sorted_rows(expected))


@pytest.mark.parametrize("output", ["versions", "increments"])
def test_thread_counts_use_only_latest_comment_versions(
    run_interrupted, models, comments, output
):
    job = run_interrupted(ThreadSentiment, ["comments"], output, models)
    latest_comments = filter_scorable_comments(newest(comments)).dropna(
        subset=["thread_id"]
    )
    expected = count_flags(Scorer(models).sentiment(latest_comments), "thread_id")
    assert_same_rows(job.result(), collect_sorted_rows(expected))


def test_comment_edit_retracts_previous_counts(spark, models, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "comments")
    job = ThreadSentiment(spark, f"{tmp_path}/job", models)
    steps = [
        (comment("a", "huge", 2, thread_id="t"), [("t", 1, 1)]),
        (comment("a", "tiny", 1, thread_id="t"), [("t", 1, 1)]),
        (comment("a", "huge /s", 4, thread_id="t"), []),
        (comment("a", "huge", 3, thread_id="t"), []),
        (comment("a", "tiny", 5, thread_id="moved"), [("moved", 1, 0)]),
    ]
    for version, expected in steps:
        source.deliver([version])
        job.catch_up(source.stream)
        assert_same_rows(job.result().drop("neg_comments"), expected)


def test_file_with_old_modification_time_is_not_skipped(spark, models, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "comments")
    job = HourlySentiment(spark, f"{tmp_path}/job", models)
    source.deliver([comment("a", "on time")])
    job.catch_up(source.stream)
    os.utime(source.deliver([comment("b", "restored from an archive")]), (10**9, 10**9))
    source.deliver([])
    job.catch_up(source.stream)
    assert job.result().first().comments == 2


def test_label_join_is_independent_of_arrival_order(
    spark, run_interrupted, awkward_tables
):
    job = run_interrupted(LabeledCorpus, ["comment_labels", "comments"], "pairs")
    expected = labeled_corpus(*read_labels_and_comments(spark, awkward_tables))
    assert_same_rows(job.result().drop("delivery"), collect_sorted_rows(expected))


def test_term_counts_include_occurrences_from_earlier_batches(
    run_interrupted, comments, awkward_tables
):
    job = run_interrupted(TermCounts, ["comment_labels"], "increments", comments)
    counts_sql = f"SELECT * FROM {TERM_COUNTS} WHERE doc_freq >= 10"
    assert_matches_sql(job.result(), awkward_tables, counts_sql)


def test_latest_model_version_is_trained_on_all_labels(
    run_interrupted, comments, awkward_tables
):
    job = run_interrupted(Retraining, ["comment_labels"], "models", comments)
    problem = DenseProblem(awkward_tables)
    rows = job.result().collect()
    problem.assert_nearly_minimal(rows)
    assert {row.examples for row in rows} == {len(problem.features)}


def test_publishing_models_requires_enough_labels_and_a_complete_write(
    spark, tmp_path, monkeypatch
):
    tables = sample_site.make_separable_data(rows_per_class=12)
    labels = tables["comment_labels"]
    source = StreamInputFolder(spark, tmp_path, "comment_labels")
    comments = sample_site.make_dataframe(spark, "comments", tables["comments"])
    job = Retraining(spark, f"{tmp_path}/job", comments)
    undersized_batch = labels[:3]
    positive_only_batch = labels[3:12]
    source.deliver(undersized_batch)
    source.deliver(positive_only_batch)
    job.catch_up(source.stream)
    with pytest.raises(FileNotFoundError):
        job.newest_models()
    source.deliver(labels[12:24])
    job.catch_up(source.stream)
    source.deliver(labels[24:])
    with stop_before_finishing(monkeypatch, "/models/"), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(source.stream)
    assert [classifier.examples for classifier in job.newest_models().classifiers] == [
        24,
        24,
    ]


def test_jobs_return_empty_results_without_input(spark, models, comments, tmp_path):
    jobs = {
        "comment_lines": CommentIngestion(spark, f"{tmp_path}/lines-job"),
        "comments": ThreadSentiment(spark, f"{tmp_path}/threads-job", models),
        "comment_labels": Retraining(spark, f"{tmp_path}/models-job", comments),
    }
    for table, job in jobs.items():
        job.catch_up(StreamInputFolder(spark, tmp_path, table).stream)
        assert job.result().isEmpty()
