"""Test positive-unlabelled (PU) toxicity training and held-out accuracy on synthetic insults."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from commentlab.llm.pu_learning import SparseExamples, fit_non_negative_pu, sigmoid
from commentlab.llm.queries import fit_on_training_split, toxicity_scores
from commentlab.llm.tables import read_table
from commentlab.llm.toxicity import ToxicityTrainingConfig, drop_toxic, train_toxicity
from commentlab.sources.tables import create_small_dataframe
from tests import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

INSULTS = ["blorghead", "Snarfwit", "глуптыш"]
TEXTS = [
    (
        f"{generate_text(number, 40, 200)} {INSULTS[number % 3]}{'sye'[number % 7 % 3]}"
        if number % 5 == 0
        else generate_text(number, 40, 200)
    )
    for number in range(1_000)
]


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


def test_pu_learning_recovers_unlabelled_positives():
    is_positive = np.arange(1_100) < 100
    rows_with_feature = np.flatnonzero(np.arange(1_100) < 400)
    examples = SparseExamples(
        rows_with_feature, np.zeros(400, int), np.ones(400), 1, is_positive
    )
    (weight,), intercept = fit_non_negative_pu(examples, prior=0.3, penalty=1e-4)
    assert sigmoid(weight + intercept) > 0.9 and sigmoid(intercept) < 0.1


def test_risk_stays_non_negative_when_overfitting_positives():
    is_positive = np.arange(220) < 20
    indices = np.arange(20)
    weights, intercept = fit_non_negative_pu(
        SparseExamples(indices, indices, np.ones(20), 20, is_positive),
        prior=0.3,
        penalty=0.0,
    )
    negative_risk = (
        np.logaddexp(0, intercept) - 0.3 * np.logaddexp(0, weights + intercept).mean()
    )
    assert negative_risk > -0.05


def test_model_trained_on_capped_sample_detects_unlabelled_toxic_documents(spark):
    rows = [
        *enumerate(TEXTS + EDGE_CASE_TEXTS),
        (0, TEXTS[0]),
        (None, TEXTS[5]),
        (None, TEXTS[1]),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    label_rows = [(doc_id, 1) for doc_id in range(0, 500, 5)]
    label_rows += [(0, 0), (None, 1), (1, None), (-9, 1)]
    config = ToxicityTrainingConfig(max_toxic=60, max_unlabelled=500, prior=0.2)
    model = train_toxicity(docs_df, make_labels_df(spark, label_rows), config)
    filtered_df = drop_toxic(docs_df, model, 0.7)
    non_toxic_ids = [
        i for i in range(1_000 + len(EDGE_CASE_TEXTS)) if i % 5 or i >= 1_000
    ]
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {*non_toxic_ids, None}
    assert "Exchange" not in get_executed_plan(filtered_df)

    long_text = generate_text("book", 20_000, 200)
    scores_df = documents(spark, [long_text, long_text + " blorghead" * 400]).select(
        model.score()
    )
    assert [score > 0.7 for (score,) in scores_df.collect()] == [False, True]


@pytest.mark.parametrize(
    "texts, labels",
    [
        ([], []),
        (EDGE_CASE_TEXTS, []),
        (EDGE_CASE_TEXTS, [(0, 1), (1, 1), (2, 1)]),
        (["a b"] * 9, [(0, 0)]),
    ],
    ids=["no documents", "no labels", "only wordless toxic texts", "nothing toxic"],
)
def test_drops_no_documents_without_usable_training_data(spark, texts, labels):
    docs_df = documents(spark, texts)
    model = train_toxicity(docs_df, make_labels_df(spark, labels))
    assert drop_toxic(docs_df, model, 0.7).count() == len(texts)


@pytest.mark.parametrize("prior", [0.0, 1.0])
def test_rejects_class_prior_of_zero_or_one(spark, prior):
    with pytest.raises(ValueError, match="prior"):
        train_toxicity(
            documents(spark, ["a"]),
            make_labels_df(spark, []),
            ToxicityTrainingConfig(prior=prior),
        )


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(
    spark, medium_tables
):
    labels_df = read_table(spark, medium_tables, "labels")
    held_out = (
        toxicity_scores(spark, medium_tables)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert brute_force.auc(held_out.score.to_numpy(), held_out.toxic.to_numpy()) > 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.7
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_training_is_independent_of_held_out_labels_and_row_order(spark, odd_corpus):
    docs_df, labels_df = (
        read_table(spark, odd_corpus, name) for name in ("documents", "labels")
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    baseline = fit_on_training_split(docs_df, labels_df)
    retrained = fit_on_training_split(
        docs_df.repartition(4), labels_df.withColumn("toxic", flipped_label)
    )
    assert len(baseline.weights) and baseline.intercept == retrained.intercept
    np.testing.assert_array_equal(baseline.weights, retrained.weights)
