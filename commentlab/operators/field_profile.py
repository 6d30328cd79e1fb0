"""Field profiling and schema inference for JSON Lines dumps.

The dump is parsed once, and its scalar values are counted in that pass. Only objects and arrays
keep their contents in the shared scratch directory, for processing at the next nesting level. At
every depth, a duplicate key resolves to its last value.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from commentlab.functions import json_values
from commentlab.functions.counting import sum_if
from commentlab.operators.partitioning import repartition_if_small
from commentlab.sources import files
from commentlab.sources.dumps import JSON_NAME

_STRING_TAG = "s"
_KIND_BY_FIRST_CHARACTER = {
    _STRING_TAG: "string",
    "{": "struct",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return one row per field path at any depth, using the lines that contain one JSON object.

    Paths join field names with ``.`` and use ``[]`` for array elements. ``present`` counts all
    occurrences and ``filled`` counts the non-null ones. A path with incompatible types gets the
    ``data_type`` ``string``, and its descendants are excluded.
    """
    type_counts = _count_value_types(lines).withColumn(
        "field_path", _format_field_path(col("steps"))
    )
    field_stats = type_counts.groupBy("field_path").agg(
        _common_type().alias("data_type"),
        F.sum("count").alias("present"),
        sum_if(col("kind").isNotNull(), "count").alias("filled"),
    )
    path_segments = type_counts.select(
        "*", posexplode("steps").alias("depth", "step")
    ).filter("depth > 0")
    ancestors = path_segments.select(
        "field_path", _format_field_path(F.slice("steps", 1, "depth")).alias("parent")
    )
    string_paths = field_stats.filter(col("data_type") == "string").select(
        col("field_path").alias("parent")
    )
    return field_stats.join(
        ancestors.join(string_paths, "parent"), "field_path", "left_anti"
    )


def infer_further_fields(
    lines: DataFrame, known_fields: Iterable[str], taken: Iterable[str]
) -> StructType:
    """Infer the schema of the fields not in ``known_fields``, for use with ``parse_dump``.

    Types follow ``profile_fields``, and objects that are always empty are typed as strings. Column
    names are field names with non-word characters replaced by underscores. Underscores are appended
    until the name is not in ``taken`` and is case-insensitively unique.
    """
    child_types = defaultdict(dict)
    for path, data_type in (
        _count_value_types(lines).groupBy("steps").agg(_common_type()).collect()
    ):
        child_types[tuple(path[:-1])][path[-1]] = data_type
    for name in known_fields:
        child_types[()].pop(name, None)

    def resolve_type(path: tuple) -> DataType:
        type_name = child_types[path[:-1]].get(path[-1], "string")
        if type_name == "array":
            return ArrayType(resolve_type((*path, None)))
        if type_name == "struct":
            return build_struct_type(path, ()) if child_types[path] else StringType()
        return DataType.fromDDL(type_name)

    def build_struct_type(path: tuple, reserved_names: Iterable[str]) -> StructType:
        used_names = {"further_fields", *reserved_names}
        fields = []
        for name in sorted(child_types[path]):
            column_name = re.sub(r"\W", "_", name) or "_"
            while column_name.lower() in used_names:
                column_name += "_"
            used_names.add(column_name.lower())
            fields.append(
                StructField(
                    column_name, resolve_type((*path, name)), metadata={JSON_NAME: name}
                )
            )
        return StructType(fields)

    return build_struct_type((), taken)


def _count_value_types(lines: DataFrame) -> DataFrame:
    """Count values by path (``steps``) and type (``kind``).

    Each path segment is a field name, or null for array elements.
    """
    scratch_path = files.new_scratch_path(lines.sparkSession, "fields")
    tagged_json = json_values.tag_json_strings(col("line"), _STRING_TAG)
    root_columns = {
        "steps": array().cast("array<string>"),
        "nested": tagged_json,
        "count": lit(1),
    }
    values = _explode_object_fields(
        repartition_if_small(lines.select("line")).withColumns(root_columns)
    )
    for depth in itertools.count():
        level_counts = files.materialize_parquet(
            _aggregate_value_counts(values), f"{scratch_path}/depth={depth}"
        )
        if level_counts.filter(col("nested").isNotNull()).isEmpty():
            break
        object_values = _explode_object_fields(
            level_counts.filter(col("kind") == "struct")
        )
        values = object_values.union(
            _explode_array_items(level_counts.filter(col("kind") == "array"))
        )
    all_counts = lines.sparkSession.read.schema(level_counts.schema).parquet(
        scratch_path
    )
    return files.materialize_scratch_table(
        all_counts.groupBy("steps", "kind").agg(F.sum("count").alias("count"))
    )


def _explode_object_fields(objects: DataFrame) -> DataFrame:
    fields = explode(json_values.parse_json_object(col("nested"))).alias(
        "name", "value"
    )
    child_path = array_append("steps", substr("name", lit(len(_STRING_TAG) + 1)))
    return objects.select("steps", "count", fields).select(
        child_path.alias("steps"), "count", "value"
    )


def _explode_array_items(arrays: DataFrame) -> DataFrame:
    element_path = array_append("steps", lit(None).cast("string")).alias("steps")
    return arrays.select(
        element_path, "count", explode(json_values.parse_json_array(col("nested")))
    )


def _aggregate_value_counts(values: DataFrame) -> DataFrame:
    value = col("value")
    value_type = when(value.isNull(), None)
    for first_char, type_name in _KIND_BY_FIRST_CHARACTER.items():
        value_type = value_type.when(value.startswith(first_char), type_name)
    value_type = value_type.when(
        json_values.parse_integer(value).isNotNull(), "bigint"
    ).otherwise("double")
    nested_json = when(col("kind").isin("struct", "array"), value).alias("nested")
    grouped = values.withColumn("kind", value_type).groupBy(
        "steps", "kind", nested_json
    )
    return grouped.agg(F.sum("count").alias("count"))


def _format_field_path(segments: Column) -> Column:
    parts = transform(
        segments, lambda name: coalesce(concat(lit("."), name), lit("[]"))
    )
    return substr(array_join(parts, ""), lit(2))


def _common_type() -> Column:
    min_type, max_type = F.min("kind"), F.max("kind")
    all_numeric = bool_and(col("kind").isin("bigint", "double"))
    return (
        when(min_type == max_type, min_type)
        .when(all_numeric, "double")
        .otherwise("string")
    )
