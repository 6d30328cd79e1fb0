"""Let bindings (local variables) for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark inlines an expression at every reference and does not eliminate common subexpressions
    across ``when`` branches or inside array lambdas. Chained text transformations that each read
    their input a few times would otherwise evaluate the first step hundreds of times. Aggregating
    an empty array passes the initial value directly to the finish function without inlining it.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: func(bound))
