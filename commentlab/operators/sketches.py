"""Approximate aggregations that shuffle fixed-size sketches instead of raw values.

Each task builds one sketch per group. With a million tasks, even those would overload the group's
final reducer, so they are merged in two stages. Results include the exact row count in ``total``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

SKETCHES_PER_MERGE = 1_000

# 2**14 registers give a standard error below 1%.
_HLL_BITS = 14
# Keeps the quantile rank error within about 0.1%.
_KLL_SIZE = 4_000
# The maximum count error is this factor times (rows / counters).
_ERROR_PER_COUNTER = 2.7


def approx_distinct_counts(
    df: DataFrame, group_cols: Sequence[str], subgroup_col: str, value: str
) -> DataFrame:
    """Estimate the number of ``distinct`` values per subgroup and per group.

    Group-level rows have ``is_whole`` set and are computed by merging the subgroup sketches.
    """
    merge = hll_union_agg("sketch")
    sketches = _build_sketches(
        df, [*group_cols, subgroup_col], hll_sketch_agg(value, _HLL_BITS), merge
    )
    return sketches.groupingSets(
        [[*group_cols, subgroup_col], group_cols], *group_cols, subgroup_col
    ).agg(
        (grouping(subgroup_col) == 1).alias("is_whole"),
        F.sum("total").alias("total"),
        hll_sketch_estimate(merge).alias("distinct"),
    )


def approx_frequent_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    min_share: float,
    max_error: float,
) -> DataFrame:
    """Find all values that make up at least ``min_share`` of a group, with a count ``estimate``.

    Estimates are accurate to within ``max_error`` times the total, so values with a share as low
    as ``min_share - 2 * max_error`` may also be returned.
    """
    num_counters = math.ceil(_ERROR_PER_COUNTER / max_error)
    threshold = min_share - max_error
    build = call_function("approx_top_k_accumulate", col(value), lit(num_counters))
    merge = call_function("approx_top_k_combine", col("sketch"), lit(num_counters))
    max_items = min(num_counters, math.ceil(1 / (threshold - max_error)))
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(max_items))
    return (
        _build_sketches(df, group_cols, build, merge)
        .select(*group_cols, inline(top_items).alias(value, "estimate"), "total")
        .filter(col("estimate") >= threshold * col("total"))
    )


def quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, fractions: Sequence[float]
) -> DataFrame:
    """Estimate each group's ``quantiles`` at the given fractions, using only observed values."""
    build = kll_sketch_agg_double(value, _KLL_SIZE)
    merge = kll_merge_agg_double("sketch")
    ranks = expr(f"array({', '.join(f'{fraction}d' for fraction in fractions)})")
    estimates = kll_sketch_get_quantile_double("sketch", ranks)
    return _build_sketches(df, group_cols, build, merge).select(
        *group_cols, "total", estimates.alias("quantiles")
    )


def _build_sketches(
    df: DataFrame, group_cols: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    salted = df.withColumn("bundle", floor(spark_partition_id() / SKETCHES_PER_MERGE))
    partials = salted.groupBy(*group_cols, "bundle").agg(
        count("*").alias("total"), build.alias("sketch")
    )
    return partials.groupBy(*group_cols).agg(
        F.sum("total").alias("total"), merge.alias("sketch")
    )
