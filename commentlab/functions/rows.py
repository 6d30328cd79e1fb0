"""Helpers for exploding one row into multiple rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def explode_rows(rows: Sequence[Sequence[Column]], schema: str) -> Column:
    """Generate one row per list of values. The output has ``schema`` even if ``rows`` is empty."""
    row_type = f"struct<{schema}>"
    structs = array(*[struct(*values).cast(row_type) for values in rows])
    return inline(structs.cast(f"array<{row_type}>"))
