"""Corpus-wide reports with one row per document. Each takes ``(spark, data_dir)``.

Each report runs an operator with its production settings and reduces the output texts and spans to
counts and digests, which are cheap to store and to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from commentlab.llm.columns import text_or_empty
from commentlab.llm.decontamination import find_leaks
from commentlab.llm.licenses import scan_licenses
from commentlab.llm.mixing import assign_cyclic_weights, plan_mix
from commentlab.llm.near_duplicates import cluster_near_duplicates
from commentlab.llm.pii import find_personal_data
from commentlab.llm.pii_rules import KINDS
from commentlab.llm.substrings import remove_repeated_passages
from commentlab.llm.tables import read_table
from commentlab.llm.toxicity import ToxicityModel, train_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_SCORE = 0.7


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words per document are covered by benchmark 10-grams, and which items match."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and whether to keep it."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized data mix."""
    docs = _read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the documents are ``held_out`` for evaluation."""
    docs = _read_documents(spark, data_dir)
    model = fit_on_training_split(docs, read_table(spark, data_dir, "labels"))
    scores = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= TOXIC_SCORE).cast("int"))


def fit_on_training_split(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding both the labels and the texts of held-out documents."""
    return train_toxicity(docs.filter(~_is_held_out()), labels.filter(~_is_held_out()))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document by fixed phrases (the baseline) and templates.

    ``score`` is 1 for a phrase match, else the highest containment of a matching template, else 0.
    """
    scan = scan_licenses(_read_documents(spark, data_dir))
    max_containment = coalesce(array_max("matches.containment"), lit(0.0))
    return scan.select(
        "doc_id",
        "n_words",
        _array_size("places").alias("n_base"),
        array_min("places.first_word").alias("first_word"),
        array_max("places.first_word").alias("last_word"),
        _format_labels(col("places.label")).alias("base_labels"),
        _format_labels(concat("places.label", "matches.label")).alias("labels"),
        when(size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the rule matches, plus all spans."""
    findings = find_personal_data(_read_documents(spark, data_dir))
    rule_spans = col("rule_spans")
    return findings.select(
        "doc_id",
        *(
            _array_size(_filter_spans_by_kind(rule_spans, kind)).alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(concat(rule_spans, "learned_spans")).alias("spans"),
        _array_size("learned_spans").alias("n_learned"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words removed per document by 13-gram deduplication, and the remaining text's digest."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    normalised_text = regexp_replace(
        text_or_empty("kept_text"), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span.kind == kind)


def _format_spans(spans: Column) -> Column:
    sorted_spans = concat(
        *(sort_array(_filter_spans_by_kind(spans, kind)) for kind in KINDS)
    )
    formatted = transform(
        sorted_spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
