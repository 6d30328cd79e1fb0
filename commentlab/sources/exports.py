"""Export classifiers as Spark ML pipelines that any Spark session can load and apply."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer

from commentlab.operators.corpus import TERMS_COLUMN
from commentlab.operators.vocabulary import Vocabulary
from commentlab.sources import files, jvm
from commentlab.sources.models import Classifier, ModelSet

# Feature vectors need at least one dimension, so empty models use a term that never occurs.
_PLACEHOLDER = {"term": [" "], "weight": [0.0]}


def export_classifier(models: ModelSet, classifier: Classifier, path: str) -> None:
    """Save a classifier and its vocabulary to a new path, loadable with ``PipelineModel.load``.

    The pipeline reads nullable term lists from ``sanitized_text``. It adds a ``probability``
    vector and a ``prediction`` that is 1 when the probability strictly exceeds the classifier's
    threshold. As with any Spark ML model, the terms and weights must fit in one machine's memory.
    """
    spark = models.weights.sparkSession
    files.require_path_absent(spark, path)
    weights_table = models.only([classifier]).weights.toArrow().sort_by("term")
    coefficients = weights_table.to_pydict() if len(weights_table) else _PLACEHOLDER
    fill_nulls_sql = (
        f"SELECT *, coalesce({TERMS_COLUMN}, array()) AS listed_terms FROM __THIS__"
    )
    vectorizer = Vocabulary(tuple(coefficients["term"])).vectorizer
    lr_model = LogisticRegressionModel(
        jvm.create_logistic_regression_model(
            spark, coefficients["weight"], classifier.intercept
        )
    )
    # With rawPredictionCol disabled, Spark applies the threshold directly to the probability.
    lr_model.setRawPredictionCol("").setThreshold(
        min(max(classifier.threshold, 0.0), 1.0)
    )
    stages = [
        SQLTransformer(statement=fill_nulls_sql),
        vectorizer.setInputCol("listed_terms").setOutputCol("features"),
        lr_model,
    ]
    PipelineModel(stages).save(path)
