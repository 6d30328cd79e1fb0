"""Tests for the physical plan properties that query scalability depends on."""

import random
import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from commentlab.jobs.refresh import IncrementalCorpus
from commentlab.operators import partitioning
from commentlab.operators.corpus import labeled_corpus
from commentlab.operators.scoring import Scorer
from commentlab.operators.term_counts import explode_ngram_lists
from commentlab.operators.vocabulary_sizing import compute_sizes_by_min_rows
from commentlab.plans.catalog import get_named_queries
from commentlab.sources.jvm import estimate_input_bytes
from commentlab.sources.keyed import BucketedTable
from commentlab.sources.models import read_model_tables
from commentlab.sources.tables import read_table
from tests import sample_site
from tests.support import get_executed_plan, settings, stages_run

pytestmark = pytest.mark.usefixtures("as_if_large")

QUERIES = get_named_queries()

# Lower the size thresholds so that a few thousand rows count as a skewed partition.
TINY_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

ONE_PASS_QUERIES = """
    ngram_strings sanitize_comments cleaning_loss_report corpus_ngram_counts top_ngrams_by_forum
    approx_distinct_ngrams approx_frequent_ngrams term_polarity_counts fit_vocabulary
    binary_features vocabulary_coverage roc_auc approx_roc_auc roc_curve best_threshold
    confusion_matrix calibration_table auc_by_forum worst_errors sentiment_by_day
    top_threads_by_sentiment sentiment_by_votes approx_probability_quantiles explain_flags
    model_version_changes sentiment_of_replies comments_to_label
""".split()


@pytest.fixture(scope="module")
def skewed_tables(spark, tmp_path_factory):
    """Write tables where a third of the comment rows share an ID and another third share a body."""
    comments, rng = [], random.Random(5)
    for i in range(10_000):
        # Spark measures skew in compressed bytes, so use random text that compresses poorly.
        text = rng.randbytes(16).hex()
        comments += [
            sample_site.comment("hot", text, retrieved_on=i),
            sample_site.comment(f"copy{i}", "a great day", author=text),
            sample_site.comment(f"own{i}", f"a great {text}"),
        ]
    ids = {row["id"] for row in comments}
    tables = {
        **sample_site.awkward(),
        "comments": comments,
        "comment_labels": [sample_site.label(comment_id, "1") for comment_id in ids],
    }
    return sample_site.write_tables(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.mark.parametrize("name", ONE_PASS_QUERIES)
def test_text_is_processed_in_a_single_jvm_pass(spark, small_tables, name):
    plan = get_executed_plan(QUERIES[name](spark, small_tables))
    assert len(re.findall(r"lower\(collate\([^,]*body", plan)) == 1
    assert not re.search("Python|Pandas|MapInArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["top_ngrams_by_forum", "worst_errors", "top_threads_by_sentiment"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, small_tables, name):
    plan = get_executed_plan(QUERIES[name](spark, small_tables))
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


def test_scoring_and_sanitizing_do_not_shuffle(spark, small_tables):
    scorer = Scorer(read_model_tables(spark, small_tables).current())
    comments = read_table(spark, small_tables, "comments")
    assert "Exchange" not in get_executed_plan(scorer.sentiment(comments))
    assert "Exchange" not in get_executed_plan(
        QUERIES["sanitize_comments"](spark, small_tables)
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    plan = get_executed_plan(QUERIES["sentiment_by_day"](spark, small_tables))
    assert "ReadSchema: struct<body:string,created_utc:bigint>" in plan
    assert "PushedFilters: [IsNotNull(body), Not(StringContains(body,/s))" in plan


def test_history_lookup_pushes_down_key_range_and_bucket_filters(spark, tmp_path):
    history = BucketedTable(spark, str(tmp_path), "id bigint", key="id")
    history.accumulate(spark.range(100), 0)
    plan = get_executed_plan(history.near(spark.range(5, 8)))
    assert "GreaterThanOrEqual(id,5)" in plan and "In(key_bucket" in plan


def test_lookup_skips_bucket_filter_when_keys_span_most_buckets(spark, tmp_path):
    history = BucketedTable(spark, str(tmp_path), "id bigint", key="id")
    history.accumulate(spark.range(100), 0)
    candidates = history.near(spark.range(5, 100_000))
    plan = get_executed_plan(candidates)
    assert "GreaterThanOrEqual(id,5)" in plan and plan.count("In(key_bucket") == 0
    assert sorted(row.id for row in candidates.collect()) == list(range(5, 100))


@pytest.mark.parametrize("name", ["sentiment_of_replies", "comments_to_label"])
def test_selecting_latest_scores_does_not_shuffle_body(spark, small_tables, name):
    plan = get_executed_plan(QUERIES[name](spark, small_tables))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and all(
        "place#" in columns for columns in shuffle_inputs if "body#" in columns
    )


def test_many_to_many_join_on_hot_key_is_spread_across_tasks(spark):
    labels = [sample_site.label("hot", str(i % 2)) for i in range(3_000)]
    comments = [sample_site.comment("hot", "a great day", i) for i in range(2_000)]
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        pairs = labeled_corpus(
            sample_site.make_dataframe(spark, "comment_labels", labels),
            sample_site.make_dataframe(spark, "comments", comments),
        )
        partition_sizes = dict(
            pairs.groupBy(spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == 6_000_000 and max(partition_sizes) < 6_000_000 / 20


@pytest.mark.parametrize(
    "name",
    [
        "polarity_examples",
        "term_polarity_counts",
        "train_test_split",
        "roc_auc",
        "worst_errors",
    ],
)
def test_hot_comment_id_triggers_skew_join(spark, skewed_tables, name):
    with settings(spark, TINY_PARTITIONS):
        assert "skew=true" in get_executed_plan(QUERIES[name](spark, skewed_tables))


def test_duplicate_text_triggers_skew_join_when_models_are_not_broadcast(
    spark, skewed_tables
):
    scorer = Scorer(
        read_model_tables(spark, skewed_tables).current(), max_broadcast_bytes=0
    )
    with settings(spark, TINY_PARTITIONS):
        plan = get_executed_plan(
            scorer.sentiment(read_table(spark, skewed_tables, "comments"))
        )
    assert re.search(r"skew=true.*\n.*_digest", plan)


def test_incremental_load_shuffles_unlabeled_comments_only_on_write(spark, tmp_path):
    rng = random.Random(7)
    comments = [
        sample_site.comment(f"c{n}", rng.randbytes(500).hex()) for n in range(1_000)
    ]
    labels = sample_site.make_dataframe(
        spark, "comment_labels", [sample_site.label("c1", "1")]
    )
    corpus = IncrementalCorpus(spark, str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stages_run(
        spark
    ) as stages:
        corpus.add(1, labels, sample_site.make_dataframe(spark, "comments", comments))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * 1_000 * 1_000
    assert [row.id for row in corpus.read().collect()] == ["c1"]


@pytest.mark.parametrize("portions", [6, 12])
def test_ngram_parallelism_scales_with_input_size(
    spark, skewed_tables, monkeypatch, portions
):
    texts = read_table(spark, skewed_tables, "comments").select("body")
    monkeypatch.setattr(
        partitioning, "PORTION_BYTES", estimate_input_bytes(texts) // portions + 1
    )
    partition_sizes = dict(
        explode_ngram_lists(texts).groupBy(spark_partition_id()).count().collect()
    ).values()
    assert (
        sum(partition_sizes) == 90_000
        and max(partition_sizes) < 1.1 * 90_000 / portions
    )


def test_materialized_term_sets_are_partitioned_by_input_size(
    spark, skewed_tables, monkeypatch
):
    texts = read_table(spark, skewed_tables, "comments").withColumn("copies", lit(1))
    monkeypatch.setattr(
        partitioning, "PORTION_BYTES", estimate_input_bytes(texts) // 24 + 1
    )
    with stages_run(spark) as stages:
        (sizes,) = compute_sizes_by_min_rows(texts, [10]).collect()
    assert tuple(sizes) == (10, 6, 90_000, 10_000)
    assert max(stages, key=lambda stage: stage.inputBytes()).numTasks() == 24
