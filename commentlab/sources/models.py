"""Persistence for linear classifiers, as a pair of tables or self-contained model directories."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import astuple, dataclass, fields
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from commentlab.functions.labels import MAIN_TARGET, POLARITIES
from commentlab.sources import files
from commentlab.sources.tables import read_table, create_small_dataframe

INTERCEPT = "(intercept)"

_CLASSIFIER_SCHEMA = (
    "model_id bigint, polarity string, intercept double, threshold double, target string,"
    " examples bigint, invalid_rows bigint, regularization double, cv_auc double"
)
_FOLDER_SCHEMA = f"{_CLASSIFIER_SCHEMA}, term string, weight double"
_FOLDER_COLUMN = "model"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Classifier:
    """Classifier metadata, excluding weights. The last four fields describe the training run."""

    model_id: int
    polarity: str
    intercept: float
    threshold: float = 0.5
    target: str = MAIN_TARGET
    examples: int | None = None
    invalid_rows: int | None = None
    regularization: float | None = None
    cv_auc: float | None = None


@dataclass(frozen=True)
class ModelSet:
    """A set of classifiers, represented by metadata and weight DataFrames.

    ``descriptions`` has one row per classifier and ``weights`` has ``model_id, term, weight`` rows.
    Weights are keyed by term, so scoring needs no separate vocabulary. Filtering runs in Spark,
    and metadata is collected to the driver only for the classifiers actually used.
    """

    descriptions: DataFrame
    weights: DataFrame

    @classmethod
    def of(cls, classifiers: Iterable[Classifier], weights: DataFrame) -> ModelSet:
        """Create a model set from the given classifiers and weights."""
        rows = [astuple(classifier) for classifier in classifiers]
        return cls(
            create_small_dataframe(weights.sparkSession, rows, _CLASSIFIER_SCHEMA),
            weights,
        )

    @cached_property
    def classifiers(self) -> tuple[Classifier, ...]:
        """All classifiers in the set, ordered by ``model_id`` (oldest first)."""
        rows = sorted(self.descriptions.collect(), key=lambda row: row.model_id)
        return tuple(Classifier(**row.asDict()) for row in rows)

    def only(self, classifiers: Iterable[Classifier]) -> ModelSet:
        """Return the subset containing only the given classifiers."""
        by_id = {classifier.model_id: classifier for classifier in classifiers}
        return ModelSet.of(
            by_id.values(), self.weights.filter(col("model_id").isin(list(by_id)))
        )

    def sentiment(self, target: str = MAIN_TARGET) -> ModelSet:
        """Return all versions of a target's positive and negative classifiers."""
        return self._described_by(self._versions(target))

    def current(self, target: str = MAIN_TARGET) -> ModelSet:
        """Return a target's latest positive and latest negative classifier, where available."""
        latest = max_by(struct("*"), "model_id").alias("newest")
        latest_by_polarity = self._versions(target).groupBy("polarity").agg(latest)
        return self._described_by(latest_by_polarity.select("newest.*"))

    def successions(self) -> list[tuple[Classifier, Classifier]]:
        """Return (old, new) pairs of consecutive versions for each target and polarity."""
        histories: dict[tuple[str, str], list[Classifier]] = {}
        for classifier in self.classifiers:
            histories.setdefault((classifier.target, classifier.polarity), []).append(
                classifier
            )
        return [pair for versions in histories.values() for pair in pairwise(versions)]

    def describe(self) -> DataFrame:
        """Return one metadata row per classifier."""
        return ModelSet.of(self.classifiers, self.weights).descriptions

    def coefficients(self) -> DataFrame:
        """Return each ``term`` and ``weight``, including ``(intercept)``, with model metadata."""
        metadata = self.describe()
        intercepts = metadata.select(
            "model_id", lit(INTERCEPT).alias("term"), col("intercept").alias("weight")
        )
        return self.weights.unionByName(intercepts).join(metadata, "model_id")

    def _versions(self, target: str) -> DataFrame:
        return self.descriptions.filter(
            col("polarity").isin(*POLARITIES) & (col("target") == target)
        )

    def _described_by(self, descriptions: DataFrame) -> ModelSet:
        return self.only(ModelSet(descriptions, self.weights).classifiers)


def read_model_tables(spark: SparkSession, data_dir: str) -> ModelSet:
    """Read classifiers from the ``saved_models`` and ``model_terms`` tables."""
    metadata = read_table(spark, data_dir, "saved_models").withColumn(
        "target", lit(MAIN_TARGET)
    )
    return ModelSet(metadata, read_table(spark, data_dir, "model_terms"))


def save_models(models: ModelSet, path: str) -> None:
    """Write one self-contained directory per classifier under ``path``, which must not exist.

    Each directory is plain Parquet, with one metadata row (null ``term``) and one row per term
    weight.
    """
    spark = models.weights.sparkSession
    files.require_path_absent(spark, path)
    weights = models.only(models.classifiers).weights
    df = models.describe().unionByName(weights, allowMissingColumns=True)
    partitioned = df.withColumn(_FOLDER_COLUMN, col("model_id")).hint(
        "rebalance", _FOLDER_COLUMN
    )
    partitioned.write.mode("errorifexists").partitionBy(_FOLDER_COLUMN).parquet(path)
    for classifier in models.classifiers:
        files.mark_finished(spark, model_folder(path, classifier.model_id))
    files.mark_finished(spark, path)
    log.info("saved %d classifiers in %s", len(models.classifiers), path)


def model_folder(path: str, model_id: int) -> str:
    """Return a classifier's ``save_models`` directory, which can be moved and loaded on its own."""
    return f"{path}/{_FOLDER_COLUMN}={model_id}"


def load_models(spark: SparkSession, path: str) -> ModelSet:
    """Load classifiers from a ``save_models`` output path or a single model directory."""
    if not files.is_finished(spark, path):
        raise FileNotFoundError(f"{path} holds no completely saved models")
    df = spark.read.schema(_FOLDER_SCHEMA).parquet(path)
    is_weight = col("term").isNotNull()
    return ModelSet(
        df.filter(~is_weight).select([field.name for field in fields(Classifier)]),
        df.filter(is_weight).select("model_id", "term", "weight"),
    )
