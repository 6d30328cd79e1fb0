"""Check that sketch-based estimates stay within their stated error bounds."""

import bisect

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit, rand, when

from commentlab.operators import sketches
from commentlab.plans import evaluation, ngrams, sentiment
from commentlab.plans.evaluation_sql import ROC_AUC
from commentlab.plans.ngrams_sql import EXACT_DISTINCT_NGRAMS, EXACT_NGRAM_USES
from commentlab.plans.sentiment_sql import SORTED_PROBABILITIES
from tests.support import duckdb_rows


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def long_tail(spark, monkeypatch):
    """Build a skewed DataFrame whose cardinality far exceeds sketch capacity.

    A third of the rows have the value 0. The merge fan-in is lowered so that sketches are
    merged in several groups.
    """
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 3)
    value = when(col("id") % 3 == 0, 0).otherwise(floor(F.pow(10, rand(1) * 9)))
    return spark.range(1_500_000, numPartitions=8).select(
        lit("all").alias("group"), (col("id") % 2).alias("part"), value.alias("value")
    )


def test_distinct_count_sketch_on_long_tail_data(long_tail):
    exact = dict(long_tail.rollup("part").agg(count_distinct("value")).collect())
    estimated_df = sketches.approx_distinct_counts(
        long_tail, ["group"], "part", "value"
    )
    assert dict(estimated_df.select("part", "distinct").collect()) == pytest.approx(
        exact, rel=0.03
    )


def test_frequent_items_sketch_on_long_tail_data(long_tail):
    exact = dict(long_tail.groupBy("value").count().filter("count >= 450").collect())
    frequent_df = sketches.approx_frequent_values(
        long_tail, ["group"], "value", 1 / 2_000, 1 / 10_000
    )
    estimated = dict(frequent_df.select("value", "estimate").collect())
    assert {value for value, count in exact.items() if count >= 750} <= estimated.keys()
    assert all(abs(count - exact[value]) <= 150 for value, count in estimated.items())


def test_quantile_sketch_on_long_tail_data(long_tail):
    values_df = long_tail.withColumn("value", col("value").cast("double"))
    result = sketches.quantiles(values_df, ["group"], "value", [0.3, 0.7, 0.95]).first()
    assert (result.total, result.quantiles[0]) == (1_500_000, 0)
    ranks = [
        values_df.filter(col("value") <= quantile).count()
        for quantile in result.quantiles[1:]
    ]
    assert [rank / result.total for rank in ranks] == pytest.approx(
        [0.7, 0.95], abs=0.002
    )


def test_distinct_ngrams(spark, data_dir):
    exact = sorted(duckdb_rows(data_dir, EXACT_DISTINCT_NGRAMS))
    estimated = sorted(ngrams.approx_distinct_ngrams(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for row, (*_, distinct_count) in zip(estimated, exact):
        assert row.distinct_ngrams == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_frequent_ngrams(spark, data_dir):
    exact = {row[:2]: row[2:] for row in duckdb_rows(data_dir, EXACT_NGRAM_USES)}
    estimated = ngrams.approx_frequent_ngrams(spark, data_dir).collect()
    frequent_keys = {
        key for key, (count, total) in exact.items() if count >= total / 2_000
    }
    assert frequent_keys <= {row[:2] for row in estimated}
    for row in estimated:
        count, total = exact.pop(row[:2])
        assert row.total == total
        assert count >= total / 4_000
        assert abs(row.occurrences - count) <= total / 10_000


def test_probability_quantiles(spark, data_dir):
    exact = {row[:2]: row[2] for row in duckdb_rows(data_dir, SORTED_PROBABILITIES)}
    estimated = sentiment.approx_probability_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in estimated}) == len(estimated) == 5 * len(exact)
    for row in estimated:
        sorted_probs = exact[row[:2]]
        min_rank = bisect.bisect_left(sorted_probs, row.probability - 1e-12) + 1
        max_rank = bisect.bisect_right(sorted_probs, row.probability + 1e-12)
        target_rank = len(sorted_probs) * row.percent_point / 100
        tolerance = len(sorted_probs) / 100 + 1
        assert row.comments == len(sorted_probs)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_binned_auc(spark, data_dir):
    exact = sorted(duckdb_rows(data_dir, ROC_AUC))
    estimated = sorted(evaluation.approx_roc_auc(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row.auc for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.0025
    )
