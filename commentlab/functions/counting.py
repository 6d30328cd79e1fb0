"""Aggregate functions for weighted rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, or return 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))
