"""Sentiment aggregations over scored comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, trim

from commentlab.functions.rows import explode_rows
from commentlab.functions.text import lowercase
from commentlab.functions.times import format_utc_day

COUNT_COLUMNS = ("comments", "pos_comments", "neg_comments")
COUNT_FIELDS = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)


def count_flags(scored: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count total, positive and negative comments per group."""
    return scored.groupBy(*group_cols).agg(
        count("*").alias("comments"),
        count_if(col("pos") == 1).alias("pos_comments"),
        count_if(col("neg") == 1).alias("neg_comments"),
    )


def roll_up_counts(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Roll up ``count_flags`` output into coarser groups."""
    return counts.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``pos_share`` and ``neg_share``, which do not necessarily sum to 1."""
    return counts.withColumns(
        {
            "pos_share": col("pos_comments") / col("comments"),
            "neg_share": col("neg_comments") / col("comments"),
        }
    )


def normalize_flair(author_flair: Column | str) -> Column:
    """Trim and lowercase an author's flair (their district), returning null if it is blank."""
    return nullif(lowercase(trim(author_flair)), lit(""))


def build_standard_reports(scored: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute flag counts and shares for ``all`` comments and by ``day``, ``flair`` and ``thread``.

    Expects deduplicated comments and submissions. Each ``report`` covers every comment, with null
    as its own ``group_key``. All four share one scan; thread titles are joined after aggregation.
    """
    group_keys = {
        "all": lit(None),
        "day": format_utc_day(col("created_utc")),
        "flair": normalize_flair("author_flair"),
        "thread": col("thread_id"),
    }
    report_keys = [(lit(report), key) for report, key in group_keys.items()]
    exploded = scored.select(
        "pos", "neg", explode_rows(report_keys, "report string, group_key string")
    )
    join_condition = (col("report") == "thread") & (col("group_key") == col("id"))
    titles = submissions.select("id", "title")
    with_titles = count_flags(exploded, "report", "group_key").join(
        titles, join_condition, "left"
    )
    return with_shares(
        with_titles.select("report", "group_key", "title", *COUNT_COLUMNS)
    )
