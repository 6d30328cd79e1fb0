"""Upserts that maintain the latest version of each comment and submission."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from commentlab.operators.groups import newest
from commentlab.operators.lookup import filter_by_keys
from commentlab.operators.partitioning import cached, repartition_if_small
from commentlab.sources.dumps import parse_comments, parse_submissions
from commentlab.sources.keyed import BucketedTable
from commentlab.sources.stored import StoredTable
from commentlab.sources.tables import SCHEMAS, column_names


class LatestRecordStore:
    """A merge-on-read table that keeps the row with the highest ``retrieved_on`` per ``id``.

    An update looks up only the incoming ids and writes only changed rows. Reads merge the later
    parts into the base part, which is never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.table = BucketedTable(spark, path, schema, key="id")

    def read(self) -> DataFrame:
        """Return the latest record for each id."""
        parts = self.table.parts()
        if len(parts) <= 1:
            return self.table.read_parts(parts)
        return upsert_rows(
            self.table.read_parts(parts[:1]), newest(self.table.read_parts(parts[1:]))
        )

    def changes(
        self,
        records: DataFrame,
        batch_id: int,
        tie_break: Sequence[str] = (),
        recall: Sequence[str] = (),
    ) -> DataFrame:
        """Return the rows to upsert for ``batch_id``: each id's latest record, if new or newer.

        The ``tie_break`` columns order records with the same ``retrieved_on`` and are then dropped.
        ``previous`` is null for a new id and otherwise holds the ``recall`` columns of the row
        being replaced. No other stored column is read.
        """
        ids = records.select("id")
        incoming_df = newest(records, by=("retrieved_on", *tie_break)).drop(*tie_break)
        candidates_df = self.table.near(ids, before=batch_id).select(
            "id", "retrieved_on", *recall
        )
        previous_df = newest(filter_by_keys(candidates_df, ids)).select(
            "id", struct("*").alias("previous")
        )
        is_newer = col("retrieved_on") > col("previous.retrieved_on")
        return incoming_df.join(previous_df, "id", "left").filter(
            coalesce(is_newer, lit(True))
        )

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Write ``changes`` atomically."""
        self.table.accumulate(changes.drop("previous"), batch_id, combine=newest)


def upsert_rows(target_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``target_df`` by ``id``."""
    return target_df.join(changes.select("id"), "id", "left_anti").unionByName(changes)


@dataclass(frozen=True)
class MergeResult:
    """The store's rows after a merge, each with its ``action``, and the rejected lines."""

    rows: DataFrame
    rejected: DataFrame


class PostStore:
    """Stores the latest version of each post in a table, updated from dumps.

    Each row records the id of the last ``merge`` that wrote it, and that merge's ``action``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        parse: Callable[[DataFrame], DataFrame],
    ):
        schema = f"{SCHEMAS[table]}, action string, merge bigint"
        self.versions = LatestRecordStore(spark, f"{path}/versions", schema)
        self._rejected = StoredTable(spark, f"{path}/rejected")
        self._fields = column_names(table)
        self._parse = parse

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self.versions.table.last_part() is not None

    def create(self, posts: DataFrame) -> None:
        """Initialize the store with the latest version of each post. No-op if it already exists."""
        if not self.exists():
            latest_df = newest(posts.select(self._fields))
            self.versions.commit(_add_merge_metadata(latest_df, lit("inserted"), 0), 0)

    def read(self) -> DataFrame:
        """Return the latest record for each post."""
        return self.versions.read().select(self._fields)

    def rejected_lines(self) -> DataFrame:
        """Return all rejected lines, deduplicated across repeated merges of the same dump."""
        return self._rejected.read().distinct()

    def merge(self, lines: DataFrame) -> MergeResult:
        """Upsert a dump, given as rows of ``line_id`` and ``line``.

        A record replaces the whole stored row only if its ``retrieved_on`` is strictly later; ties
        within the dump go to the last line. The upsert is atomic and idempotent, so interrupted or
        repeated merges leave the store unchanged. Malformed lines and records missing ``id`` or
        ``retrieved_on`` are then written to the rejected table under the same merge id.
        """
        merge_id = self.versions.table.next_number()
        fields = self._fields
        is_valid = col("id").isNotNull() & col("retrieved_on").isNotNull()
        parsed_df = self._parse(
            repartition_if_small(lines).withColumn("text", col("line"))
        )
        parsed_df = parsed_df.withColumn("line", when(~is_valid, col("text")))
        with cached(parsed_df.select(*lines.columns, *fields)) as records:
            valid_df = records.filter(is_valid).select("line_id", *fields)
            changes = self.versions.changes(valid_df, merge_id, tie_break=["line_id"])
            action = when(col("previous").isNull(), "inserted").otherwise("updated")
            self.versions.commit(
                _add_merge_metadata(changes, action, merge_id), merge_id
            )
            rejected_df = self._rejected.append(
                records.filter(~is_valid).select(lines.columns), merge_id
            )
        action = when(col("merge") == merge_id, col("action")).otherwise("unchanged")
        return MergeResult(
            self.versions.read().select(*fields, action.alias("action")), rejected_df
        )


class CommentStore(PostStore):
    """Stores the latest version of each comment."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "comments", parse_comments)


class SubmissionStore(PostStore):
    """Stores the latest version of each submission."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "submissions", parse_submissions)


def _add_merge_metadata(df: DataFrame, action: Column, merge_id: int) -> DataFrame:
    return df.withColumns({"action": action, "merge": lit(merge_id).cast("bigint")})
