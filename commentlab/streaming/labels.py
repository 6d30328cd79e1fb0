"""Streaming jobs that update the corpus, term counts and classifiers as labels arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from commentlab.functions.labels import MAIN_TARGET, POLARITIES
from commentlab.jobs.refresh import IncrementalCorpus
from commentlab.jobs.train import fit_on_all_examples
from commentlab.operators.corpus import (
    COPIES_COLUMN,
    class_column,
    build_weighted_pairs,
    with_terms,
)
from commentlab.operators.examples import FETCH_KEY
from commentlab.operators.fitting import FitSettings, MissingClassError
from commentlab.operators.partitioning import cached
from commentlab.operators.vocabulary import (
    MIN_ROWS,
    EmptyVocabularyError,
    VocabularyConfig,
    corpus_term_counts,
)
from commentlab.sources.keyed import BucketedTable
from commentlab.sources.models import ModelSet, load_models, save_models
from commentlab.sources.stored import StoredTable, VersionedFolder
from commentlab.sources.tables import create_small_dataframe
from commentlab.streaming.job import MicroBatchJob
from commentlab.streaming.totals import RunningTotals

log = logging.getLogger(__name__)


def union_labels_and_comments(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Union both streams for ``LabeledCorpus``. Each row holds a ``label`` or a ``comment``."""
    return labels.select(struct("*").alias("label")).unionByName(
        comments.select(struct("*").alias("comment")), allowMissingColumns=True
    )


class LabeledCorpus(MicroBatchJob):
    """Incrementally joins labels to comments, appending each pair once both sides have arrived."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.corpus = IncrementalCorpus(spark, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        labels = batch_df.filter(col("label").isNotNull()).select("label.*")
        comments = batch_df.filter(col("comment").isNotNull()).select("comment.*")
        self.corpus.add(batch_id + 1, labels, comments)

    def result(self) -> DataFrame:
        return self.corpus.read()


class _LabelJob(MicroBatchJob):
    """Base class for jobs that join each batch of labels to static comments and count terms.

    The first batch buckets the comment bodies by ID, so each batch reads only the row groups that
    may match its labels.
    """

    def __init__(self, spark: SparkSession, folder: str, comments: DataFrame):
        super().__init__(spark, folder)
        self.comments = comments.select(*FETCH_KEY, "body")
        self.bodies = BucketedTable(
            spark, f"{folder}/bodies", self.comments.schema.toDDL(), key="id"
        )
        schema = "term string, doc_freq bigint, term_freq bigint"
        self.totals = RunningTotals(spark, f"{folder}/increments", schema, ["term"])

    def _pairs(self, labels: DataFrame) -> DataFrame:
        self.bodies.accumulate(self.comments, 0)
        return build_weighted_pairs(
            labels, self.bodies.near(labels.select("input_id"), before=1)
        )


class TermCounts(_LabelJob):
    """Maintains running term counts for the comments referenced by a stream of labels.

    Rare terms are tracked too, so their counts are complete if they later reach ``min_rows``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        comments: DataFrame,
        min_rows: int = MIN_ROWS,
    ):
        super().__init__(spark, folder, comments)
        self.min_rows = min_rows

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(corpus_term_counts(with_terms(self._pairs(batch_df))), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().filter(col("doc_freq") >= self.min_rows)


class Retraining(_LabelJob):
    """Retrains and publishes a new version of both classifiers after every batch of labels.

    The vocabulary is built from running term counts, and training uses all labels received so far.
    Nothing is published while the vocabulary is empty or a class is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        comments: DataFrame,
        vocabulary_config: VocabularyConfig = VocabularyConfig(),
        settings: FitSettings = FitSettings(),
    ):
        super().__init__(spark, folder, comments)
        self.rule = vocabulary_config
        self.settings = settings
        self.corpus = StoredTable(spark, f"{folder}/corpus")
        self.versions = VersionedFolder(spark, f"{folder}/models")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = [*FETCH_KEY, class_column(MAIN_TARGET), COPIES_COLUMN, "body"]
        with cached(self._pairs(batch_df).select(columns)) as pairs:
            self.corpus.accumulate(pairs, batch_id)
            self.totals.add(corpus_term_counts(with_terms(pairs)), batch_id)
        first_model_id = batch_id * len(POLARITIES) + 1
        try:
            vocabulary = self.rule.require(self.totals.read(before=batch_id + 1))
            corpus = self.corpus.read(before=batch_id + 1)
            models = fit_on_all_examples(
                corpus, vocabulary, self.settings, first_model_id
            )
        except (EmptyVocabularyError, MissingClassError) as error:
            log.warning("no classifiers published for batch %d: %s", batch_id, error)
        else:
            self.versions.write(
                batch_id, lambda path: save_models(models, path), since=0
            )

    def newest_models(self) -> ModelSet:
        """Load the latest fully published model version."""
        published = self.versions.parts()
        if not published:
            raise FileNotFoundError(
                f"no classifiers have been published in {self.folder} yet"
            )
        return load_models(self.spark, published[-1].path)

    def result(self) -> DataFrame:
        if not self.versions.parts():
            return create_small_dataframe(
                self.spark,
                [],
                "polarity string, term string, examples bigint, weight double",
            )
        return (
            self.newest_models()
            .coefficients()
            .select("polarity", "term", "examples", "weight")
        )
