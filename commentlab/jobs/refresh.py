"""Incrementally update a stored labeled corpus with new batches of comments and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from commentlab.operators.corpus import TERMS_COLUMN, labeled_corpus
from commentlab.operators.lookup import apply_bloom_filter
from commentlab.operators.partitioning import cached
from commentlab.sources.keyed import BucketedTable
from commentlab.sources.stored import StoredTable
from commentlab.sources.tables import SCHEMAS, column_names

_PAIR_SCHEMA = f"{SCHEMAS['comment_labels']}, {SCHEMAS['comments']}, {TERMS_COLUMN} array<string>, delivery bigint"


class IncrementalCorpus:
    """A labeled corpus that appends only new label-comment pairs but always matches a full rebuild.

    Batches are numbered from 1 and bucketed by key, since a comment and its label may arrive
    arbitrarily far apart; each batch uses its own keys to prune reads. ``base`` is an optional pair
    of label and comment tables loaded as batch 0. The ``delivery`` column records the batch that
    completed each pair.

    Immutable base tables do not need to be copied. With ``copy_base=False``, each batch scans them
    in place, so they must be provided whenever a batch is added.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: tuple[DataFrame, DataFrame] | None = None,
        copy_base: bool = True,
    ):
        self.labels = BucketedTable(
            spark, f"{path}/labels", SCHEMAS["comment_labels"], "input_id"
        )
        self.comments = BucketedTable(
            spark, f"{path}/comments", SCHEMAS["comments"], "id"
        )
        self.pairs = StoredTable(spark, f"{path}/pairs", _PAIR_SCHEMA)
        self.base = base
        self.copy_base = copy_base

    def read(self) -> DataFrame:
        """Return all stored label-comment pairs."""
        return self.pairs.read()

    def create(self) -> None:
        """Ingest the base tables if they have not been ingested yet."""
        if self.base and not self.pairs.part(0):
            self._take_in(0, *self.base)

    def add(self, batch_id: int, labels: DataFrame, comments: DataFrame) -> None:
        """Append the pairs that a batch completes. Replaying an ingested batch is a no-op."""
        self.create()
        if batch_id < 1 or batch_id > 1 and not self.pairs.part(batch_id - 1):
            expected_id = max(1, self.pairs.next_number())
            raise ValueError(
                f"delivery {batch_id} is out of turn; the next one is {expected_id}"
            )
        if not self.pairs.part(batch_id):
            with cached(labels), cached(comments):
                self._take_in(batch_id, labels, comments)

    def _take_in(self, batch_id: int, labels: DataFrame, comments: DataFrame) -> None:
        labels, comments = _drop_null_keys(labels, comments)
        prior_comments = self.comments.near(labels.select("input_id"), before=batch_id)
        prior_labels = self.labels.near(comments.select("id"), before=batch_id)
        if self.pairs.part(0) and not self.labels.part(0):
            if not self.base:
                raise ValueError(
                    "this corpus holds no copy of its base tables; pass them again"
                )
            base_labels, base_comments = _drop_null_keys(*self.base)
            prior_labels = prior_labels.union(base_labels)
            prior_comments = prior_comments.union(base_comments)
        pairs = _pairs(labels, prior_comments.union(comments)).union(
            _pairs(prior_labels, comments)
        )
        # Always finish a base table copy that an interrupted run started.
        if batch_id or self.copy_base or self.labels.part(0):
            self.labels.accumulate(labels, batch_id)
            self.comments.accumulate(comments, batch_id)
        self.pairs.append(
            pairs.withColumn("delivery", lit(batch_id).cast("bigint")), batch_id
        )


def _drop_null_keys(
    labels: DataFrame, comments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        labels.select(column_names("comment_labels")).filter(
            col("input_id").isNotNull()
        ),
        comments.select(column_names("comments")).filter(col("id").isNotNull()),
    )


def _pairs(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Prefilter unlabeled comments and join, even when both sides are sized from the same batch."""
    return labeled_corpus(
        labels, apply_bloom_filter(comments, "id", labels.select("input_id"))
    )
