"""Licence detection with an exact set-similarity join, using only built-in Spark functions.

Tokens are word bigrams. Texts are split into blocks that overlap by half and are at least twice as
long as the template being matched, so any template-length passage fits in one block regardless of
line wrapping. A block matches if it contains enough of a template's tokens. The join orders tokens
by ascending corpus frequency and prunes candidates with prefix, length and positional filters, none
of which introduce false negatives.

Texts are read once. Only tokens that occur in a template are materialised and shuffled.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    struct,
    transform,
    translate,
    when,
)

from commentlab.functions.binding import bind
from commentlab.llm.columns import text_or_empty
from commentlab.llm.license_templates import PHRASES, TEMPLATES
from commentlab.sources.files import materialize_scratch_table
from commentlab.sources.tables import create_small_dataframe

LabeledTexts = Sequence[tuple[str, str]]

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_STRIDE = 16

_LOWER_CASE = string.ascii_uppercase, string.ascii_lowercase


def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = PHRASES,
    containment: float = 0.85,
) -> DataFrame:
    """Scan each row for licences, returning ``doc_id``, ``n_words``, ``places`` and ``matches``.

    ``places`` lists the ``first_word`` and ``label`` of each phrase occurrence. ``matches`` lists
    the ``first_word``, ``end_word``, template ``label`` and ``containment`` score of each block that
    meets the ``containment`` threshold. Both are sorted by zero-based word position. Words are runs
    of digits, letters and non-ASCII characters, with A to Z lowercased.

    Null or empty texts yield zero words and empty arrays. Rows are scanned independently, even if
    their ids are null or duplicated. Templates require at least two words and phrases at least one.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    template_tokens = _build_template_tokens(docs.sparkSession, templates, containment)
    words = regexp_extract_all(
        translate(text_or_empty(), *_LOWER_CASE), lit(WORD_PATTERN), 0
    )
    scan = bind(words, lambda bound_words: _scan_words(bound_words, templates, phrases))
    indexed_docs = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", "text"
    )
    scanned = materialize_scratch_table(
        indexed_docs.select("row", "doc_id", inline(array(scan)))
    )

    tokens = scanned.select("row", "n_words", inline("tokens"))
    ranks = _rank_tokens_by_frequency(tokens, template_tokens)
    strides = sorted(
        {_compute_stride(_split_words(text)) for _, text in templates} or {MIN_STRIDE}
    )
    block_matches = containment_join(
        _build_block_sets(tokens, ranks, strides),
        _collect_template_ranks(template_tokens, ranks),
    )
    match = struct("first_word", "end_word", "label", "containment")
    matches = block_matches.groupBy("row").agg(
        array_sort(collect_set(match)).alias("matches")
    )
    return scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", "places", coalesce("matches", array()).alias("matches")
    )


def containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Join on ``stride`` where sorted ``block`` and ``pattern`` share at least ``needed`` ranks.

    Templates come from an in-memory list, so they are safe to broadcast regardless of corpus size.
    """
    min_overlap = col("needed")
    prefix = F.slice("pattern", 1, size("pattern") - min_overlap + 1)
    prefix_index = templates.select("*", posexplode(prefix).alias("in_pattern", "rank"))
    probes = blocks.select("*", posexplode("block").alias("in_block", "rank"))

    length_filter = size("block") >= min_overlap
    max_overlap = least(
        *(size(side) - col(f"in_{side}") for side in ("block", "pattern"))
    )
    candidates = probes.join(broadcast(prefix_index), ["stride", "rank"])
    candidates = candidates.filter(length_filter & (max_overlap >= min_overlap))

    # A pair joins once per shared prefix token. Deduplicate by keeping only the lowest rank.
    overlap = array_intersect("block", "pattern")
    verified = candidates.filter(
        (array_min(overlap) == col("rank")) & (size(overlap) >= min_overlap)
    )
    return verified.withColumn("containment", size(overlap) / size("pattern"))


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(str.maketrans(*_LOWER_CASE)))


def _extract_bigrams(words: list[str]) -> set[str]:
    return {f"{first} {second}" for first, second in zip(words, words[1:])}


def _compute_stride(words: list[str]) -> int:
    return max(MIN_STRIDE, 1 << (len(words) - 1).bit_length())


def _build_template_tokens(
    spark: SparkSession, templates: LabeledTexts, containment: float
) -> DataFrame:
    """Return one row per distinct token in each template."""
    rows = []
    for template_id, (label, text) in enumerate(templates):
        words = _split_words(text)
        if not (tokens := _extract_bigrams(words)):
            raise ValueError(f"the template {text!r} has fewer than two words")
        min_overlap = math.ceil(round(containment * len(tokens), 9))
        rows += [
            (template_id, label, _compute_stride(words), min_overlap, token)
            for token in tokens
        ]
    schema = "template int, label string, stride int, needed int, token string"
    return create_small_dataframe(spark, rows, schema)


def _scan_words(
    words: Column, templates: LabeledTexts, phrases: LabeledTexts
) -> Column:
    """Return a struct of the word count, phrase matches and tokens that occur in any template."""
    vocabulary = {
        token for _, text in templates for token in _extract_bigrams(_split_words(text))
    }
    tokenized_phrases = [(label, _split_words(text)) for label, text in phrases]
    if not all(phrase for _, phrase in tokenized_phrases):
        raise ValueError("a phrase has no words")
    start_words = {token.split(" ")[0] for token in vocabulary} | {
        phrase[0] for _, phrase in tokenized_phrases
    }

    def get_token_at(position: Column) -> Column:
        token = concat(get(words, position), lit(" "), get(words, position + 1))
        return struct(position.alias("position"), token.alias("token"))

    def match_phrases_at(position: Column) -> Column:
        labels = [
            when(F.slice(words, position + 1, len(phrase)) == lit(phrase), label)
            for label, phrase in sorted(tokenized_phrases)
        ]
        first_word = position.cast("bigint").alias("first_word")
        matched_labels = array_compact(array(*labels).cast("array<string>"))
        return transform(
            matched_labels, lambda label: struct(first_word, label.alias("label"))
        )

    def build_scan_result(positions: Column) -> Column:
        tokens = F.filter(
            transform(positions, get_token_at),
            lambda entry: entry.token.isin(sorted(vocabulary)),
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            flatten(transform(positions, match_phrases_at)).alias("places"),
            tokens.alias("tokens"),
        )

    start_positions = transform(
        words, lambda word, position: when(word.isin(sorted(start_words)), position)
    )
    return bind(array_compact(start_positions), build_scan_result)


def _rank_tokens_by_frequency(
    tokens: DataFrame, template_tokens: DataFrame
) -> DataFrame:
    """Rank template tokens by ascending corpus frequency."""
    counts = (
        tokens.select("token")
        .union(template_tokens.select("token"))
        .groupBy("token")
        .count()
    )
    rank = row_number().over(Window.orderBy("count", "token"))
    return broadcast(counts.select("token", rank.alias("rank")))


def _collect_template_ranks(template_tokens: DataFrame, ranks: DataFrame) -> DataFrame:
    grouped = template_tokens.join(ranks, "token").groupBy(
        "template", "label", "stride", "needed"
    )
    return grouped.agg(array_sort(collect_set("rank")).alias("pattern"))


def _build_block_sets(
    tokens: DataFrame, ranks: DataFrame, strides: list[int]
) -> DataFrame:
    """Group token ranks by start position into two-stride blocks, up to two blocks per token."""
    stride = col("stride")
    first_word = col("first_word")
    stride_start = (col("position") - col("position") % stride).cast("bigint")
    end_word = least(first_word + 2 * stride + 1, col("n_words"))
    return (
        tokens.join(ranks, "token")
        .withColumn("stride", explode(lit(strides)))
        .withColumn("first_word", explode(array(stride_start - stride, stride_start)))
        .filter(first_word >= 0)
        .groupBy("row", "stride", "first_word", end_word.alias("end_word"))
        .agg(array_sort(collect_set("rank")).alias("block"))
    )
