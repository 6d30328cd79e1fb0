"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` holds the auxiliary tables ``labels`` and ``benchmark``. Every stage preserves all columns
and updates ``n_chars`` when the text changes. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from commentlab.llm.decontamination import remove_leaks
from commentlab.llm.mixing import assign_cyclic_weights, mix
from commentlab.llm.near_duplicates import drop_near_duplicates
from commentlab.llm.pii import redact_personal_data
from commentlab.llm.queries import SOURCE_WEIGHTS, TOXIC_SCORE, fit_on_training_split
from commentlab.llm.tables import read_table
from commentlab.llm.toxicity import drop_toxic
from commentlab.sources.files import require_path_absent, materialize_scratch_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and drop the toxic ones. Null and empty texts are kept."""
    model = fit_on_training_split(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, TOXIC_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Others are unchanged."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. All rows are kept and null texts stay null."""
    return redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row up to three times, numbered by ``copy``."""
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each output in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_scratch_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Build a training mix from the documents in a directory of tables."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    spark = SparkSession.builder.getOrCreate()
    require_path_absent(spark, args.output)
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
