"""Strict JSON parsing, one nesting level at a time.

Values are returned as text: strings are decoded, nulls stay null, and anything else remains JSON.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from commentlab.functions.binding import bind

MAX_DEPTH = 1_000

# The parser's default length and depth limits would reject valid records as malformed.
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}
_END_SENTINEL = "commentlab:end-of-line"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"?'
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    rf'\G((?:"{_STRING_TAIL_PATTERN}|[^"0-9-]++)*+)([-+.0-9eE]++)'
)
# Matches the parser's output for -0, decimals, and numbers that overflow a double.
_REFORMATTED_NUMBER_PATTERN = r'\A(?:0|-?[0-9]+\.[-0-9E]+|"-?Infinity")\z'


def parse_json_object(text: Column) -> Column:
    """Parse text into a map of fields, or return null unless it is exactly one JSON object.

    Spark cannot serialize a value nested more than ``MAX_DEPTH`` levels deep, so that also returns
    null. ``parse_json_fields`` can still read the object's other fields.
    """
    return _parse_single_value(text, "map<string, string>", _deduplicate_keys)


def parse_json_fields(text: Column, names: Sequence[str]) -> Column:
    """Like ``parse_json_object``, but only for ``names``. Other fields are validated and skipped."""

    def to_map(record: Column) -> Column:
        field_map = map_from_arrays(
            lit(list(names)), array(*[record[name] for name in names])
        )
        return when(record.isNotNull(), field_map)

    schema = StructType(
        [StructField(name, StringType()) for name in (*names, _END_SENTINEL)]
    )
    return _parse_single_value(text, f"struct<{schema.toDDL()}>", to_map)


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into its elements, or return null if the text is not an array."""
    return from_json(text, "array<string>", _JSON_PARSER_OPTIONS)


def get_field_text(raw_json: Column, fields: Column, name: str) -> Column:
    """Return a field's text, preserving the original formatting of numbers.

    ``fields`` is the result of ``parse_json_object(raw_json)``. The parser normalizes ``1.50`` to
    ``1.5``, so the rare value that may be affected is reparsed from a copy of the object with all
    numbers quoted.
    """
    text = fields[name]
    may_be_reformatted = (octet_length(text) < 25) & text.rlike(
        _REFORMATTED_NUMBER_PATTERN
    )
    quoted_json = regexp_replace(raw_json, _NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    return when(may_be_reformatted, parse_json_object(quoted_json)[name]).otherwise(
        text
    )


def parse_integer(text: Column) -> Column:
    """Parse a quoted or unquoted JSON value as a 64-bit integer, or return null if invalid."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def number(text: Column) -> Column:
    """Parse a quoted or unquoted JSON value as a double, or return null if invalid."""
    is_number = text.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z")
    return when(is_number, text.try_cast("double"))


def tag_json_strings(text: Column, tag: str) -> Column:
    """Prefix every JSON key and string with ``tag`` to distinguish strings from other types."""
    return regexp_replace(text, f'"({_STRING_TAIL_PATTERN})', f'"{tag}$1')


def _parse_single_value(
    text: Column, data_type: str, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse exactly one JSON value and apply ``postprocess`` to it.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose second element must be the end sentinel.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":1}}]'))

    def unwrap_value(items: Column) -> Column:
        is_single_value = (size(items) == 2) & get(items, 1)[_END_SENTINEL].isNotNull()
        return when(is_single_value, postprocess(get(items, 0)))

    return bind(
        from_json(wrapped, f"array<{data_type}>", _JSON_PARSER_OPTIONS), unwrap_value
    )


def _deduplicate_keys(fields: Column) -> Column:
    """Keep the last value per key, as other JSON readers do. Spark's parser keeps duplicates."""
    keys = map_keys(fields)

    def get_last_value(name: Column) -> Column:
        return element_at(
            map_values(map_filter(fields, lambda key, _: key == name)), -1
        )

    distinct_keys = array_distinct(keys)
    deduplicated = map_from_arrays(
        distinct_keys, transform(distinct_keys, get_last_value)
    )
    return when(size(distinct_keys) < size(keys), deduplicated).otherwise(fields)
