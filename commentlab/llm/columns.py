"""Column helpers shared by the operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type

from commentlab.llm.arrays import slice_by_bytes

SLICE_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 512


def text_or_empty(text: Column | str = "text") -> Column:
    """The text, with null read as empty."""
    return coalesce(text, lit(""))


def text_digest() -> Column:
    """Sixteen bytes that stand for the text in joins and groupings."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def make_text_udf(
    function: Callable[..., pa.Array],
    returns: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Turn a function on Arrow columns, the first of them texts, into one on Spark columns.

    It sees no null text and about ``slice_bytes`` of whole texts at a time, so its working memory
    depends neither on the size of a partition nor on the session's batch size.
    """

    def in_slices(texts: pa.Array, *others: pa.Array) -> pa.Array:
        results = [
            function(texts[rows], *(other[rows] for other in others)).cast(returns)
            for rows in slice_by_bytes(texts, slice_bytes, _ROW_OVERHEAD_BYTES)
        ]
        return pa.concat_arrays(results or [pa.array([], returns)])

    in_slices.__name__ = getattr(function, "func", function).__name__
    udf = arrow_udf(in_slices, from_arrow_type(returns))
    return lambda text, *others: udf(text_or_empty(text), *others)


def get_unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column is called so."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def prevent_recomputation(value: Column) -> Column:
    """A costly value that later filters read as a column, where Spark would compute it again."""
    return explode_outer(array(value))


def prepare_for_skew_join(per_key: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join back to its rows, in which Spark can split the hot keys.

    Spark does so only if both sides are freshly shuffled.
    """
    return per_key.hint("rebalance")


def attach(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Add, as column ``name``, the ``finding`` made for a ``doc_id`` and ``digest``, or null.

    Matching on both keeps rows with a null or repeated id apart, and spreads copies of one text.
    """
    packed = findings.select(struct("doc_id", "digest", "finding").alias(name))
    found = col(name)
    same = col("doc_id").eqNullSafe(found["doc_id"]) & (
        text_digest() == found["digest"]
    )
    return docs.join(packed, same, "left").withColumn(name, found["finding"])


def with_rewritten_text(docs: DataFrame, rewritten: Column) -> DataFrame:
    """Replace the text, and ``n_chars`` if there is one, where ``rewritten`` is not null."""
    changes = {"text": coalesce(rewritten, "text")}
    if "n_chars" in docs.columns:
        length = F.length(rewritten).cast(docs.schema["n_chars"].dataType)
        changes["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(changes)
