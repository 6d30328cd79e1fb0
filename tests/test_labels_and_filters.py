"""Tests for polarity labels, the scoring filter, the label join and UTC time buckets."""

import datetime

import pytest
from pyspark.sql.functions import col

from commentlab.functions import times
from commentlab.functions.filters import get_filter_reason, is_scorable
from commentlab.operators import lookup
from commentlab.operators.corpus import (
    attach_labels,
    build_weighted_pairs,
    with_polarity_labels,
)
from commentlab.plans.evaluation import roc_curve
from commentlab.plans.evaluation_sql import ROC_CURVE
from commentlab.plans.labels import label_balance
from commentlab.plans.labels_sql import LABEL_BALANCE
from commentlab.sources.tables import create_small_dataframe
from tests.sample_site import comment, make_dataframe, label
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    settings,
)


def test_polarity_labels(spark):
    expected = [
        *[(raw, 1, 0) for raw in ("1", " 1 ", "+1", "001", "\t1\r\n")],
        *[(raw, 0, 1) for raw in ("-1", "-01")],
        *[(raw, 0, 0) for raw in ("0", "-0", "7", "11", "-10", "9" * 50)],
        *[
            (raw, None, None)
            for raw in (None, "", "x", "1.0", "- 1", "+-1", "−1", "١", "\xa01")
        ],
    ]
    labels = create_small_dataframe(
        spark, [row[:1] for row in expected], "label string"
    )
    assert_same_rows(with_polarity_labels(labels), expected)


def test_scoring_filter_and_filter_reasons(spark):
    bodies_by_reason = {
        "kept": ["ok", "", "sure /S", "> q", " &gt; q", "a\n&gt; q"],
        "null_body": [None],
        "quote": ["&gt; q", "&gt /s"],
        "sarcasm_tag": ["/s", "sure /s", "a\n/s.", "/so /sé"],
        "other_slash_s": ["see /r/science", "sure/s", "a /s2", "a\xa0/s"],
    }
    expected = [
        (b, reason, reason == "kept")
        for reason, bodies in bodies_by_reason.items()
        for b in bodies
    ]
    bodies = create_small_dataframe(spark, [row[:1] for row in expected], "body string")
    body = col("body")
    assert_same_rows(
        bodies.select(body, get_filter_reason(body), is_scorable(body)), expected
    )


def test_label_join_matches_exact_keys_and_fans_out_duplicates(spark):
    keys = ["a", "a", "b", "z", None, "A", "b "]
    labels = make_dataframe(spark, "comment_labels", [label(key, "1") for key in keys])
    comments = make_dataframe(
        spark, "comments", [comment(key, "x") for key in ["a", "a", "b", "c", None]]
    )
    pairs = attach_labels(labels, comments)
    assert pairs.columns == labels.columns + comments.columns
    assert sorted(row.id for row in pairs.collect()) == ["a"] * 4 + ["b"]


@pytest.mark.parametrize("words, most_others", [(2**21, 0), (200, 600), (1, 19_000)])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(lookup, "BLOOM_KEY_BYTES", range(10**9))
    monkeypatch.setattr(lookup, "BLOOM_WORDS", words)
    comments = spark.range(20_000).select(col("id").cast("string"))
    labels = spark.range(0, 20_000, 20).select(
        col("id").cast("string").alias("input_id")
    )
    assert (
        lookup.prefilter_by_keys(comments, "id", labels).count() <= 1_000 + most_others
    )
    assert attach_labels(labels, comments).count() == 1_000


@pytest.mark.parametrize("distinct, filtered", [(100, True), (10_000, False)])
def test_large_label_table_uses_bloom_filter_if_distinct_keys_fit(
    spark, monkeypatch, distinct, filtered
):
    monkeypatch.setattr(lookup, "BLOOM_KEY_BYTES", range(1))
    monkeypatch.setattr(lookup, "BLOOM_WORDS", 200)
    comments = spark.range(200_000).select(col("id").cast("string"))
    labels = spark.range(10_000).select(
        (col("id") % distinct).cast("string").alias("input_id")
    )
    assert (
        lookup.prefilter_by_keys(comments, "id", labels).count() < 1_000
    ) == filtered
    assert attach_labels(labels, comments).count() == 10_000


@pytest.mark.parametrize(
    "query, sql",
    [(roc_curve, ROC_CURVE), (label_balance, LABEL_BALANCE)],
    ids=["curve", "balance"],
)
def test_bloom_filter_preserves_query_results(
    spark, medium_tables, monkeypatch, query, sql
):
    monkeypatch.setattr(lookup, "BLOOM_KEY_BYTES", range(10**9))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = query(spark, medium_tables)
        assert "bit_or" in get_executed_plan(result)
        assert_matches_sql(result, medium_tables, sql)


def test_preaggregating_labels_prevents_join_fan_out(spark):
    label_rows = [label("a", raw) for raw in ("1", "+1", "0", "x")] * 500
    labels = make_dataframe(spark, "comment_labels", label_rows)
    pairs = build_weighted_pairs(
        labels, make_dataframe(spark, "comments", [comment("a", "x")])
    )
    assert_same_rows(
        pairs.select("label_class", "copies"),
        [("positive", 1000), ("neutral", 500), ("invalid", 500)],
    )


def test_time_buckets_use_utc_and_support_pre_epoch_timestamps(spark):
    seconds = col("seconds")
    time_buckets = create_small_dataframe(
        spark, [(-1,), (1_709_251_199,)], "seconds bigint"
    ).select(times.utc_hour(seconds), times.utc_day(seconds), times.utc_month(seconds))
    assert_same_rows(
        time_buckets,
        [
            (-3_600, datetime.date(1969, 12, 31), "1969-12"),
            (1_709_247_600, datetime.date(2024, 2, 29), "2024-02"),
        ],
    )
