"""Ingestion of raw files into the Parquet datasets read by downstream jobs.

Each stage reuses its completed output, so a restart reruns only the incomplete stages.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_distinct, lit
from pyspark.sql.types import StructType

from commentlab.functions.ngrams import term_list
from commentlab.operators.corpus import COPIES_COLUMN, TERMS_COLUMN, labeled_corpus
from commentlab.operators.field_profile import infer_further_fields
from commentlab.operators.partitioning import repartition_if_small
from commentlab.sources import dumps, files
from commentlab.sources.copies import Copy, load_or_build
from commentlab.sources.label_files import read_label_files
from commentlab.sources.tables import SCHEMAS, column_names, read_table

log = logging.getLogger(__name__)


def ingest_comments(
    spark: SparkSession, raw: str, copy: str, refresh: bool = False
) -> Copy:
    """Load JSON Lines comment dumps. Malformed lines are kept as rows with only ``bad_line`` set."""
    return load_or_build(
        spark, copy, lambda: dumps.parse_comments(dumps.read_lines(spark, raw)), refresh
    )


def ingest_typed_comments(
    spark: SparkSession, raw: str, copy: str, refresh: bool = False
) -> Copy:
    """Like ``ingest_comments``, with an additional pass to infer typed columns for extra fields."""

    def build() -> DataFrame:
        lines = dumps.read_lines(spark, raw)
        base_schema = StructType.fromDDL(SCHEMAS["comments"])
        reserved_names = [
            *base_schema.names,
            *column_names("comment_labels"),
            "bad_line",
            TERMS_COLUMN,
            COPIES_COLUMN,
        ]
        extra_fields = infer_further_fields(
            lines, base_schema.names, taken=reserved_names
        )
        return dumps.parse_dump(lines, StructType([*base_schema, *extra_fields]))

    return load_or_build(spark, copy, build, refresh)


def ingest_submissions(
    spark: SparkSession, raw: str, copy: str, refresh: bool = False
) -> Copy:
    """Load JSON Lines submission dumps, with the nested ``media`` object as a struct."""
    return load_or_build(
        spark,
        copy,
        lambda: dumps.parse_submissions(dumps.read_lines(spark, raw)),
        refresh,
    )


def ingest_json(
    spark: SparkSession, raw: str, copy: str, refresh: bool = False
) -> Copy:
    """Load arbitrary JSON Lines files. Schema inference requires an extra pass."""
    return load_or_build(spark, copy, lambda: dumps.read_json(spark, raw), refresh)


def ingest_labels(
    spark: SparkSession,
    raw: str,
    copy: str,
    refresh: bool = False,
    names: Sequence[str] | None = None,
) -> Copy:
    """Load crowdsourced CSV labels as strings. ``names`` lists the key and target headers."""
    return load_or_build(
        spark, copy, lambda: read_label_files(spark, raw, names), refresh
    )


def store_corpus(
    spark: SparkSession, data_dir: str, copy: str, refresh: bool = False
) -> Copy:
    """Materialize the labeled training corpus from ``comment_labels`` and ``comments``."""

    def build() -> DataFrame:
        labels = read_table(spark, data_dir, "comment_labels")
        return labeled_corpus(labels, read_table(spark, data_dir, "comments"))

    return load_or_build(spark, copy, build, refresh)


@dataclass(frozen=True)
class PreparedDatasets:
    """The three materialized datasets needed to train from raw files."""

    comments: Copy
    labels: Copy
    corpus: Copy

    def report(self) -> DataFrame:
        """Return each stage's action (built or reused) and the control totals of its output."""
        null_term_count = lit(None).cast("bigint")
        total_term_count = coalesce(F.sum(array_size(TERMS_COLUMN)), lit(0))
        summaries = [
            dataset.rows.select(
                lit(stage).alias("stage"),
                lit(dataset.action).alias("action"),
                count("*").alias("row_count"),
                count_distinct(key).alias("distinct_ids"),
                term_count.alias("term_count"),
            )
            for stage, dataset, key, term_count in (
                ("comments", self.comments, "id", null_term_count),
                ("labels", self.labels, "input_id", null_term_count),
                ("corpus", self.corpus, "id", total_term_count),
            )
        ]
        return summaries[0].union(summaries[1]).union(summaries[2])


@dataclass(frozen=True)
class RawFormat:
    """Raw input options: label key and target headers, and whether to infer extra field types."""

    label_names: Sequence[str] | None = None
    typed_fields: bool = False


def prepare(
    spark: SparkSession,
    raw_comments: str,
    raw_labels: str,
    work_dir: str,
    refresh: bool = False,
    raw_format: RawFormat = RawFormat(),
) -> PreparedDatasets:
    """Build or reuse the ``comments``, ``labels`` and ``corpus`` datasets under ``work_dir``.

    Each is stored as plain Parquet at ``work_dir/NAME/current``.
    """
    load_comments = (
        ingest_typed_comments if raw_format.typed_fields else ingest_comments
    )
    comments = load_comments(spark, raw_comments, f"{work_dir}/comments", refresh)
    labels = ingest_labels(
        spark, raw_labels, f"{work_dir}/labels", refresh, raw_format.label_names
    )
    corpus = load_or_build(
        spark,
        f"{work_dir}/corpus",
        lambda: labeled_corpus(labels.rows, comments.rows),
        min_version=comments.version + labels.version,
    )
    log.info(
        "comments %s, labels %s, corpus %s",
        comments.action,
        labels.action,
        corpus.action,
    )
    return PreparedDatasets(comments, labels, corpus)


@dataclass(frozen=True)
class SanitizeResult:
    """The rows written by ``sanitize_dump`` and the number of malformed lines skipped."""

    rows: DataFrame
    broken_lines: int


def sanitize_dump(spark: SparkSession, raw: str, output_path: str) -> SanitizeResult:
    """Write each comment's ``id``, ``body`` and ``terms`` to a new directory in a single pass."""
    observation = Observation()
    records = dumps.parse_comments(repartition_if_small(dumps.read_lines(spark, raw)))
    observed_df = records.observe(observation, count("bad_line").alias("lines"))
    sanitized_df = observed_df.filter(col("bad_line").isNull()).select(
        "id", "body", term_list(col("body")).alias("terms")
    )
    result = SanitizeResult(
        files.materialize_parquet(sanitized_df, output_path), observation.get["lines"]
    )
    log.info("skipped %d broken lines of %s", result.broken_lines, raw)
    return result
