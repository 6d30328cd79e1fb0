"""Evaluation metrics for binary classifiers.

All metrics take scored rows with a ``margin``, a 0/1 label in ``truth`` and a row weight in
``copies``, and are grouped by the ``groups`` columns.

Ranking metrics need cumulative sums in margin order, but a window over an entire group would sort
it in a single task. Instead, rows are aggregated by margin and split into narrow buckets
(``band``). Cumulative sums run within each bucket in parallel, and separately over bucket totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log1p,
    max_by,
    posexplode,
    reverse,
    split,
    struct,
    try_divide,
    when,
)

from commentlab.functions import scores
from commentlab.functions.counting import sum_if
from commentlab.operators import sketches
from commentlab.operators.corpus import COPIES_COLUMN
from commentlab.operators.groups import null_safe_join

# Margins have nine decimal places, so a bucket near zero holds at most about a million distinct
# values. Buckets widen geometrically, so 1.5 million of them cover every finite number.
_BUCKETS_PER_UNIT = 1024


def margin_counts(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count positive and negative examples per group and distinct margin."""
    return scored.groupBy(*groups, "margin").agg(
        sum_if(F.col("truth") == 1, COPIES_COLUMN).alias("true_rows"),
        sum_if(F.col("truth") == 0, COPIES_COLUMN).alias("false_rows"),
    )


def area_under_roc(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the exact ``auc`` (null if a class is missing), ``true_rows`` and ``false_rows``.

    AUC is the fraction of (positive, negative) pairs in which the positive has the higher margin,
    with ties counting as one half. Pairs are counted without being materialized.
    """
    return _compute_auc(margin_counts(scored, groups), groups)


def area_under_roc_by_part(
    scored: DataFrame, groups: Sequence[str], subgroup_col: str
) -> DataFrame:
    """Compute ``area_under_roc`` per subgroup, along with the parent group's ``overall_auc``."""
    counts = margin_counts(scored, [*groups, subgroup_col])
    group_auc = _compute_auc(
        counts.groupBy(*groups, "margin").agg(*_class_totals()), groups
    )
    overall = group_auc.select(*groups, F.col("auc").alias("overall_auc"))
    return null_safe_join(
        _compute_auc(counts, [*groups, subgroup_col]), overall, groups
    )


def binned_area_under_roc(
    scored: DataFrame, groups: Sequence[str], bins: int = 1000
) -> DataFrame:
    """Approximate ``area_under_roc`` to within about ``3 / bins``. Equal margins share a bin.

    Mergeable sketches reduce each class to ``bins / 2`` evenly spaced quantiles, so very little
    data is shuffled. Sketches do not support weights, so ``copies`` is decomposed into powers of
    two, with one sketch per power, and the resulting quantiles are weighted accordingly.
    """
    num_quantiles = bins // 2
    midpoints = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    bits = posexplode(reverse(split(F.bin(COPIES_COLUMN), ""))).alias("power", "digit")
    entries = scored.select(*groups, "truth", "margin", bits).filter(
        F.col("digit") == "1"
    )
    sketched = sketches.quantiles(
        entries, [*groups, "truth", "power"], "margin", midpoints
    )
    weight = expr("shiftleft(total, power)").alias("weight")
    points = sketched.select(
        *groups, "truth", weight, explode("quantiles").alias("margin")
    )

    class_window = Window.partitionBy(*groups, "truth")
    cum_window = class_window.orderBy("margin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        "reach": F.sum("weight").over(cum_window),
        "whole": F.sum("weight").over(class_window),
    }
    class_size = expr(f"whole div {num_quantiles}")
    cum_weight = F.col("reach")
    midpoint_count = (
        F.round(cum_weight / class_size)
        - F.round((cum_weight - F.col("weight")) / class_size)
    ).cast("long")
    # Each midpoint is weighted by the full class size, which scales totals by ``num_quantiles``.
    quantiles = points.withColumns(sums).withColumn(
        COPIES_COLUMN, midpoint_count * class_size
    )
    totals = {
        name: expr(f"{name} div {num_quantiles}")
        for name in ("true_rows", "false_rows")
    }
    return area_under_roc(
        quantiles.filter(F.col(COPIES_COLUMN) > 0), groups
    ).withColumns(totals)


def compute_roc_points(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute one ROC and precision-recall point per distinct margin, numbered highest first.

    ``true_hits`` and ``false_hits`` count the positive and negative examples at or above that
    margin, out of ``true_total`` and ``false_total``.
    """
    counts = _with_margin_bucket(margin_counts(scored, groups))
    increments = {
        "point_no": lit(1),
        "true_hits": "true_rows",
        "false_hits": "false_rows",
    }

    group_window = Window.partitionBy(*groups)
    higher_buckets = group_window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = counts.groupBy(*groups, "band").agg(
        *[F.sum(col).alias(name) for name, col in increments.items()]
    )
    # A single (group, bucket) struct key lets the window and the join below share a shuffle.
    join_key = struct(*groups, "band").alias("key")
    offsets = buckets.select(
        join_key,
        *[
            coalesce(F.sum(name).over(higher_buckets), lit(0)).alias(f"{name}_above")
            for name in increments
        ],
        F.sum("true_hits").over(group_window).alias("true_total"),
        F.sum("false_hits").over(group_window).alias("false_total"),
    )

    bucket_window = Window.partitionBy("key").orderBy(desc("margin"))
    cum_window = bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        name: F.sum(col).over(cum_window) for name, col in increments.items()
    }
    within_buckets = counts.select("*", join_key).withColumns(running_totals)
    points = within_buckets.join(offsets, "key").select(
        *groups,
        "margin",
        *[(F.col(name) + F.col(f"{name}_above")).alias(name) for name in increments],
        "true_total",
        "false_total",
    )
    return points.withColumns(
        {
            "recall": try_divide("true_hits", "true_total"),
            "false_rate": try_divide("false_hits", "false_total"),
            "precision": F.col("true_hits")
            / (F.col("true_hits") + F.col("false_hits")),
        }
    )


def find_best_threshold(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Find the inclusive margin threshold that maximizes F1. Ties go to the higher margin."""
    thresholds = compute_roc_points(scored, groups).select(
        *groups,
        F.col("margin").alias("cut_margin"),
        scores.probability(F.col("margin")).alias("cut_probability"),
        F.col("true_hits").alias("tp"),
        F.col("false_hits").alias("fp"),
        (F.col("true_total") - F.col("true_hits")).alias("fn"),
    )
    candidate = struct(
        "cut_margin", "cut_probability", "tp", "fp", "fn", _f1().alias("f1")
    )
    best = thresholds.groupBy(*groups).agg(
        max_by(candidate, struct(_f1(), "cut_margin")).alias("best")
    )
    return best.select(*groups, "best.*")


def compute_confusion_metrics(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the ``flagged`` confusion matrix, accuracy, precision, recall, F1 and log loss."""
    is_flagged = F.col("flagged") == 1
    is_positive = F.col("truth") == 1
    counts = scored.groupBy(*groups).agg(
        sum_if(is_flagged & is_positive, COPIES_COLUMN).alias("tp"),
        sum_if(is_flagged & ~is_positive, COPIES_COLUMN).alias("fp"),
        sum_if(~is_flagged & is_positive, COPIES_COLUMN).alias("fn"),
        sum_if(~is_flagged & ~is_positive, COPIES_COLUMN).alias("tn"),
        _weighted_mean(scores.log_loss(F.col("margin"), F.col("truth"))).alias(
            "log_loss"
        ),
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return counts.select(
        *groups,
        tp,
        fp,
        fn,
        tn,
        try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        try_divide(tp, tp + fp).alias("precision"),
        try_divide(tp, tp + fn).alias("recall"),
        _f1().alias("f1"),
        "log_loss",
    )


def compute_calibration(
    scored: DataFrame, groups: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the observed positive rate and Brier score per equal-width ``probability`` bin."""
    bin_no = least(floor(F.col("probability") * bins), lit(bins - 1)).cast("int")
    return scored.groupBy(*groups, bin_no.alias("bin_no")).agg(
        F.sum(COPIES_COLUMN).alias("examples"),
        sum_if(F.col("truth") == 1, COPIES_COLUMN).alias("true_rows"),
        _weighted_mean(F.col("truth")).alias("true_share"),
        _weighted_mean(F.col("probability")).alias("mean_probability"),
        _weighted_mean((F.col("probability") - F.col("truth")) ** 2).alias("brier"),
    )


def _compute_auc(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    pair_count = F.col("true_rows").cast("double") * F.col("false_rows")
    per_margin = _with_margin_bucket(counts).withColumn("wins", pair_count / 2)
    per_bucket = _merge_runs(per_margin, [*groups, "band"], order="margin")
    per_group = _merge_runs(per_bucket, groups, order="band")
    auc = try_divide(F.col("wins"), pair_count).alias("auc")
    return per_group.select(*groups, "true_rows", "false_rows", auc)


def _merge_runs(runs: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Merge adjacent margin ranges, adding the concordant pairs between them to ``wins``.

    Each positive in a range outranks every negative in all lower ranges.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("false_rows").over(preceding), lit(0)).cast(
        "double"
    )
    updated = runs.withColumn(
        "wins", F.col("wins") + F.col("true_rows") * negatives_below
    )
    return updated.groupBy(*keys).agg(*_class_totals(), F.sum("wins").alias("wins"))


def _with_margin_bucket(counts: DataFrame) -> DataFrame:
    abs_bucket = floor(log1p(F.abs("margin")) * _BUCKETS_PER_UNIT)
    return counts.withColumn(
        "band", when(F.col("margin") < 0, -1 - abs_bucket).otherwise(abs_bucket)
    )


def _class_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("true_rows", "false_rows")]


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col(COPIES_COLUMN)) / F.sum(COPIES_COLUMN)


def _f1() -> Column:
    return try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
