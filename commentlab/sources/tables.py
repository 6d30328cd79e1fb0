"""Schemas and readers for the site's Parquet tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RAW_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "comments": (
        "id string, body string, author string, author_flair string, forum string,"
        " thread_id string, parent_id string, created_utc bigint, retrieved_on bigint, score bigint"
    ),
    "submissions": (
        "id string, title string, selftext string, author string, forum string, url string,"
        " created_utc bigint, retrieved_on bigint, score bigint"
    ),
    "comment_labels": "input_id string, label string, label_b string, label_c string",
    "judgements": (
        "judgement_id bigint, judge_id bigint, judged_utc bigint, input_id string, label string,"
        " label_b string, label_c string"
    ),
    "comment_lines": _RAW_LINES_SCHEMA,
    "submission_lines": _RAW_LINES_SCHEMA,
    "label_lines": _RAW_LINES_SCHEMA,
    "saved_models": "model_id bigint, polarity string, intercept double, threshold double",
    "model_terms": "model_id bigint, term string, weight double",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``. The explicit schema avoids an inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_labels_and_comments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the label and comment tables used to build the labeled corpus."""
    return read_table(spark, data_dir, "comment_labels"), read_table(
        spark, data_dir, "comments"
    )


def column_names(table_name: str) -> list[str]:
    """Return a table's column names in schema order."""
    return StructType.fromDDL(SCHEMAS[table_name]).names


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted weights or metrics.

    Converting through Arrow lets Spark read the data without starting Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    table = pa.table(
        [list(column) for column in columns], schema=to_arrow_schema(struct_type)
    )
    return spark.createDataFrame(table, struct_type)
