"""Evaluate the saved classifiers on the labeled comments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, dense_rank, desc, when

from commentlab.functions.labels import INVALID, label_class, truth
from commentlab.operators import metrics
from commentlab.operators.corpus import (
    COPIES_COLUMN,
    attach_labels,
    build_pair_blocks,
    aggregate_labels,
    explode_pair_blocks,
)
from commentlab.operators.examples import FETCH_KEY
from commentlab.operators.partitioning import rebalance
from commentlab.operators.scoring import Scorer
from commentlab.sources.files import new_scratch_path
from commentlab.sources.models import (
    ModelSet,
    load_models,
    read_model_tables,
    save_models,
)
from commentlab.sources.tables import read_labels_and_comments

WORST_ERRORS = 100

_MODEL = ["model_id"]


def reload_and_score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each classifier to a model directory, reload it and score every example with it."""
    model_path = new_scratch_path(spark, "models")
    save_models(_load_sentiment_models(spark, data_dir), model_path)
    labels, comments = read_labels_and_comments(spark, data_dir)
    label_classes = labels.select(
        "input_id", label_class(col("label")).alias("label_class")
    )
    valid_labels = label_classes.filter(col("label_class") != INVALID)
    blocks = build_pair_blocks(valid_labels, comments.select(*FETCH_KEY, "body"))
    scored = explode_pair_blocks(
        _score_examples(blocks, load_models(spark, model_path))
    )
    return scored.select(
        "model_id", *FETCH_KEY, "truth", "margin", "probability", "flagged"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact area under the ROC curve."""
    return metrics.area_under_roc(_load_and_score_examples(spark, data_dir), _MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each classifier's ROC AUC, using about 1,000 bins to avoid a sort."""
    return metrics.binned_area_under_roc(
        _load_and_score_examples(spark, data_dir), _MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC and precision-recall curves, one point per distinct margin."""
    return metrics.compute_roc_points(
        _load_and_score_examples(spark, data_dir), _MODEL
    ).select(
        "model_id",
        "point_no",
        "margin",
        "true_hits",
        "false_hits",
        "recall",
        "false_rate",
        "precision",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix and evaluation metrics at its own threshold."""
    return metrics.compute_confusion_metrics(
        _load_and_score_examples(spark, data_dir), _MODEL
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes each classifier's F1 score."""
    return metrics.find_best_threshold(
        _load_and_score_examples(spark, data_dir), _MODEL
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's predicted probabilities with observed label rates in ten bins."""
    return metrics.compute_calibration(
        _load_and_score_examples(spark, data_dir), _MODEL
    )


def auc_by_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's AUC per forum and overall, to show where it underperforms."""
    forum_auc = metrics.area_under_roc_by_part(
        _load_and_score_examples(spark, data_dir), _MODEL, "forum"
    )
    example_count = (col("true_rows") + col("false_rows")).alias("examples")
    return forum_auc.select(
        "model_id", "forum", example_count, "true_rows", "auc", "overall_auc"
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most confident false positives and false negatives for each classifier.

    These are often mislabeled examples.
    """
    examples = (
        _load_weighted_examples(spark, data_dir)
        .select(*FETCH_KEY, "body", "label_class")
        .distinct()
    )
    scored = _score_examples(examples, _load_sentiment_models(spark, data_dir))
    is_flagged = col("flagged") == 1
    errors = scored.filter(col("flagged") != col("truth")).withColumns(
        {
            "kind": when(is_flagged, "false_alarm").otherwise("miss"),
            "confidence": when(is_flagged, col("margin")).otherwise(-col("margin")),
        }
    )
    # Two label classes can give a fetch the same ground truth. Those rows tie and are deduplicated.
    rank_window = Window.partitionBy("model_id", "kind").orderBy(
        desc("confidence"), *FETCH_KEY
    )
    return (
        errors.withColumn("place", dense_rank().over(rank_window))
        .filter(col("place") <= WORST_ERRORS)
        .select("model_id", "kind", "place", *FETCH_KEY, "body", "probability")
        .distinct()
    )


def _load_sentiment_models(spark: SparkSession, data_dir: str) -> ModelSet:
    return read_model_tables(spark, data_dir).sentiment()


def _load_weighted_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid label-comment pairs, merging a comment's same-class labels into a weighted row."""
    labels, comments = read_labels_and_comments(spark, data_dir)
    pairs = attach_labels(
        aggregate_labels(labels).filter(col("label_class") != INVALID), comments
    )
    return rebalance(
        pairs.select(*FETCH_KEY, "forum", "body", "label_class", COPIES_COLUMN)
    )


def _score_examples(examples: DataFrame, models: ModelSet) -> DataFrame:
    scored = Scorer(models).by_classifier(examples)
    return scored.withColumn("truth", truth(col("label_class"), col("polarity")))


def _load_and_score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_examples(
        _load_weighted_examples(spark, data_dir),
        _load_sentiment_models(spark, data_dir),
    )
