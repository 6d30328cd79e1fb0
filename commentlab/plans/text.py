"""Query plans for cleaning, tokenizing and filtering comments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, length

from commentlab.functions import text
from commentlab.functions.filters import get_filter_reason
from commentlab.functions.ngrams import ngrams_by_order, term_list
from commentlab.operators.corpus import filter_scorable_comments
from commentlab.operators.examples import FETCH_KEY
from commentlab.operators.partitioning import repartition_if_small
from commentlab.sources.tables import read_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each comment body, normalize whitespace, and strip link targets and URLs."""
    return _load_comment_bodies(spark, data_dir).select(
        *FETCH_KEY, text.clean(col("body")).alias("cleaned")
    )


def cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaning step's output and the final words, to trace where text is removed."""
    steps = _with_cleaning_steps(_load_comment_bodies(spark, data_dir))
    return steps.withColumn("words", text.split_words(col("cleaned"))).drop("body")


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each comment body into words and punctuation marks."""
    tokens = text.tokens_of(col("body")).alias("tokens")
    return _load_comment_bodies(spark, data_dir).select(*FETCH_KEY, tokens)


def ngram_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's tokens, unigrams, bigrams and trigrams as space-separated strings."""
    tokenized = tokenize_comments(spark, data_dir)
    return tokenized.withColumn("ngrams", ngrams_by_order(col("tokens"))).select(
        *FETCH_KEY,
        array_join("tokens", " ").alias("parsed_text"),
        *[
            array_join(col("ngrams")[index], " ").alias(name)
            for index, name in enumerate(("unigrams", "bigrams", "trigrams"))
        ],
    )


def sanitize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each comment body to the flat term list used as classifier input."""
    return _load_comment_bodies(spark, data_dir).select(
        *FETCH_KEY, term_list(col("body")).alias("terms")
    )


def drop_sarcasm_and_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only scorable comments. Sarcasm and quotes do not reflect the author's sentiment."""
    return filter_scorable_comments(read_table(spark, data_dir, "comments"))


def filter_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments kept and dropped by the scoring filter, by forum and drop reason."""
    outcome = get_filter_reason(col("body")).alias("outcome")
    comments = read_table(spark, data_dir, "comments")
    counts = comments.groupBy("forum", outcome).agg(count("*").alias("comments"))
    forum_total = F.sum("comments").over(Window.partitionBy("forum"))
    return counts.withColumn("forum_share", col("comments") / forum_total)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many code points the greedy link and URL patterns remove per forum."""
    comments = read_table(spark, data_dir, "comments").filter(col("body").isNotNull())
    losses = _with_cleaning_steps(
        repartition_if_small(comments.select("forum", "body"))
    ).select(
        "forum",
        length("evened").alias("chars"),
        (length("evened") - length("unlinked")).alias("link_chars"),
        (length("unlinked") - length("cleaned")).alias("url_chars"),
        text.has_tokens(col("cleaned")).alias("has_tokens"),
    )
    return losses.groupBy("forum").agg(
        count("*").alias("comments"),
        F.sum("chars").alias("chars"),
        count_if(col("link_chars") > 0).alias("link_comments"),
        F.sum("link_chars").alias("link_chars"),
        count_if(col("url_chars") > 0).alias("url_comments"),
        F.sum("url_chars").alias("url_chars"),
        count_if(~col("has_tokens")).alias("tokenless_comments"),
    )


def _load_comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "comments").select(*FETCH_KEY, "body")
    )


def _with_cleaning_steps(comments: DataFrame) -> DataFrame:
    return (
        comments.withColumn("lowered", text.lowercase(col("body")))
        .withColumn("evened", text.collapse_whitespace(col("lowered")))
        .withColumn("unlinked", text.strip_link_targets(col("evened")))
        .withColumn("cleaned", text.strip_urls(col("unlinked")))
    )
