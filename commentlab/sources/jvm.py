"""Wrappers for functionality that PySpark exposes only through its Py4J gateway to the JVM."""

import itertools
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a plan's total input size in bytes. Spark reports a huge value if it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def create_count_vectorizer_model(spark: SparkSession, terms: Sequence[str]):
    """Create a JVM ``CountVectorizerModel`` with the given vocabulary.

    ``from_vocabulary`` makes one Py4J call per term, about 30 seconds for a full vocabulary.
    Passing the terms as a delimited string transfers them in a single call.
    """
    used_chars = set("".join(terms))
    delimiter_code = next(
        code for code in itertools.count(ord(" ")) if chr(code) not in used_chars
    )
    pattern = spark._jvm.java.util.regex.Pattern.compile(rf"\x{{{delimiter_code:x}}}")
    java_terms = pattern.split(chr(delimiter_code).join(terms), -1)
    return spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)


def create_logistic_regression_model(
    spark: SparkSession, weights: Sequence[float], intercept: float
):
    """Create a JVM ``LogisticRegressionModel`` with the given weights and intercept."""
    java = spark._jvm.java
    ml = spark._jvm.org.apache.spark.ml
    values = spark.sparkContext._gateway.new_array(spark._jvm.double, len(weights))
    java.nio.ByteBuffer.wrap(np.array(weights, ">f8").tobytes()).asDoubleBuffer().get(
        values
    )
    uid = f"logreg_{uuid.uuid4().hex[:12]}"
    return ml.classification.LogisticRegressionModel(
        uid, ml.linalg.DenseVector(values), intercept
    )
