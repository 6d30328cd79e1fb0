"""Check that batch scoring exactly matches row-by-row scoring. All texts are synthetic."""

import itertools
import random

import pytest
from pyspark.sql.functions import struct, to_json

from commentlab.jobs.publish import publish_reports
from commentlab.jobs.score import score_and_store
from commentlab.operators.scoring import MAX_BROADCAST_BYTES, BulkScorer, Scorer
from commentlab.operators.vocabulary import Vocabulary
from commentlab.sources.models import Classifier, ModelSet
from commentlab.sources.tables import SCHEMAS, create_small_dataframe
from tests import brute_force, sample_site
from tests.support import collect_sorted_rows, settings

WORDS = ("a", "b", "a_b", "é", "!")
PHRASES = [
    words for length in range(5) for words in itertools.product(WORDS, repeat=length)
]


@pytest.fixture(scope="module")
def models(spark):
    """Build models that also contain n-grams spanning punctuation, which must never match."""
    terms = {"_".join(words) for words in PHRASES}
    terms.update(
        *(brute_force.terms(body) or () for body in sample_site.EDGE_CASE_BODIES)
    )
    rng = random.Random(11)
    rows = [(1, term, rng.uniform(-1, 1)) for term in sorted(terms)]
    rows += [(2, term, rng.uniform(-1, 1)) for term in sorted(terms)[::2]]
    classifiers = [Classifier(1, "positive", 0.25), Classifier(2, "negative", -0.5)]
    return ModelSet.of(
        classifiers, create_small_dataframe(spark, rows, SCHEMAS["model_terms"])
    )


@pytest.mark.parametrize(
    "limit, batch", [(MAX_BROADCAST_BYTES, 1), (MAX_BROADCAST_BYTES, 50), (0, 50)]
)
def test_scores_are_independent_of_batch_size_and_broadcast_limit(
    spark, models, limit, batch
):
    bodies = [None, *map(" ".join, PHRASES), *sample_site.EDGE_CASE_BODIES]
    texts_df = create_small_dataframe(
        spark, [(body,) for body in bodies], "body string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch}):
        actual = collect_sorted_rows(BulkScorer(models, limit).sentiment(texts_df))
    assert actual == collect_sorted_rows(Scorer(models).sentiment(texts_df))


def test_scoring_jobs_do_not_build_per_row_feature_vectors(
    spark, models, tmp_path, monkeypatch
):
    comments_df = sample_site.make_dataframe(
        spark, "comments", [sample_site.comment("c1", "a b é!")]
    )
    expected = collect_sorted_rows(
        Scorer(models).sentiment(comments_df).select("id", "pos_probability")
    )
    dump_dir = f"{tmp_path}/dump"
    comments_df.select(to_json(struct("*"))).write.text(dump_dir)
    monkeypatch.delattr(Vocabulary, "vectorize")
    publish_reports(spark, dump_dir, dump_dir, f"{tmp_path}/site", models)
    published_df = spark.read.parquet(f"{tmp_path}/site/scores/current")
    for scores_df in (
        published_df,
        score_and_store(comments_df, models, f"{tmp_path}/scores"),
    ):
        assert (
            collect_sorted_rows(scores_df.select("id", "pos_probability")) == expected
        )
