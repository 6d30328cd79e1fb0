"""Detect and remove benchmark contamination in training documents.

A generalised suffix automaton is built from the normalised words of the benchmark items and
broadcast, so each document is scanned once without a shuffle. A benchmark too large for one
automaton is split into size-bounded shards; each additional shard costs one more document scan.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from commentlab.llm import columns
from commentlab.llm.arrays import merge_intervals
from commentlab.llm.suffix_automaton import SuffixAutomaton, build_automaton
from commentlab.llm.words import (
    NORMALISED_TRANSLATION,
    TokenizedBatch,
    split_words,
    remove_byte_ranges,
)
from commentlab.sources.files import materialize_scratch_table

SHARD_BYTES = 4 * 2**20

_SPAN_TYPE = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])
_LEAK_TYPE = pa.struct(
    [
        ("spans", pa.list_(_SPAN_TYPE)),
        ("longest_match", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("leak", _LEAK_TYPE), ("remainder", pa.string())]
)


@dataclass(frozen=True)
class LeakThresholds:
    """A match is a leak if it reaches ``span_words`` words or covers ``item_share`` of its item."""

    span_words: int = 10
    item_share: float = 1.0

    def __post_init__(self):
        if self.span_words < 1 or not 0 < self.item_share <= 1:
            raise ValueError(
                "span_words must be positive, and item_share above 0 and at most 1"
            )

    def window_lengths(self, item_word_counts: np.ndarray) -> np.ndarray:
        """Return the minimum match length, in words, that counts as a leak for each item."""
        required_words = np.ceil(
            np.round(self.item_share * item_word_counts, 9)
        ).astype(np.int64)
        return np.clip(required_words, 1, self.span_words)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report the overlap of each row of ``docs`` with ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of leaked words), ``spans`` (maximal runs of
    leaked words, zero-based and end-exclusive), ``longest_match`` (in words; 0 if there is no leak),
    ``item_ids`` (distinct, sorted as strings) and ``clean_text`` (the text with the spans removed).

    Null or empty documents and items have no words. Rows are processed independently, even if their
    ids are null or duplicated. Items with a null id are matched but omitted from ``item_ids``. If
    ``items`` is empty, no leaks are reported.
    """
    scanned, scan_col_name = _scan_documents(
        docs.select("doc_id", "text"), items, thresholds, shard_bytes
    )
    scan = col(scan_col_name)
    spans = coalesce(scan["leak"]["spans"], array())
    return scanned.select(
        "doc_id",
        scan["n_words"].alias("n_words"),
        _count_span_words(spans).alias("n_hit"),
        spans.alias("spans"),
        coalesce(scan["leak"]["longest_match"], lit(0)).alias("longest_match"),
        coalesce(scan["leak"]["item_ids"], array()).alias("item_ids"),
        coalesce(scan["remainder"], "text").alias("clean_text"),
    )


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_hit_share: float = 0.5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_leaks`` from each text, preserving all columns.

    A document is dropped if its fraction of leaked words exceeds ``max_hit_share``. Rows without
    leaks, including those with null or empty text, are returned unchanged.
    """
    scanned, scan_col_name = _scan_documents(docs, items, thresholds, shard_bytes)
    scan = col(scan_col_name)
    n_hit = _count_span_words(scan["leak"]["spans"])
    filtered = scanned.where(
        scan["leak"].isNull() | (n_hit <= max_hit_share * scan["n_words"])
    )
    return columns.with_rewritten_text(filtered, scan["remainder"]).drop(scan_col_name)


def _count_span_words(spans: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans, zero, lambda acc, span: acc + span.end_word - span.first_word
    )


def _scan_documents(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Add a ``_SCAN_RESULT_TYPE`` column to ``docs`` and return the result and the column name."""
    scan_col_name = columns.get_unique_column_name(docs, "scan")
    prior_leaks = lit(None).cast(from_arrow_type(pa.list_(_LEAK_TYPE)))
    *first_shards, last_shard = _shard_items(items, shard_bytes)
    all_leaks = None
    for shard in first_shards:
        leak = columns.prevent_recomputation(
            _match(shard, thresholds, prior_leaks)["leak"]
        )
        shard_leaks = docs.select(
            "doc_id", columns.text_digest().alias("digest"), leak.alias("leak")
        )
        shard_leaks = materialize_scratch_table(
            shard_leaks.where(col("leak").isNotNull())
        )
        all_leaks = shard_leaks if all_leaks is None else all_leaks.union(shard_leaks)
    if all_leaks is not None:
        doc_leaks = all_leaks.groupBy("doc_id", "digest").agg(
            collect_set("leak").alias("finding")
        )
        docs = columns.attach(docs, materialize_scratch_table(doc_leaks), scan_col_name)
        prior_leaks = col(scan_col_name)
    return (
        docs.withColumn(
            scan_col_name,
            columns.prevent_recomputation(_match(last_shard, thresholds, prior_leaks)),
        ),
        scan_col_name,
    )


def _shard_items(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into shards of at most ``shard_bytes`` plus one item."""
    item_id = col("item_id").cast("string")
    items = items.select(item_id, columns.text_or_empty().alias("text")).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_shards = 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
        shard_loads = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        max_load = shard_loads.agg(F.max("load")).first()[0] or 0
        if max_load <= shard_bytes:
            return [items.where(shard_id == i) for i in range(num_shards)]
        num_shards = math.ceil(num_shards * max_load / shard_bytes)


def _match(shard: DataFrame, thresholds: LeakThresholds, prior_leaks: Column) -> Column:
    """Match ``text`` against one shard's automaton and merge in the leaks from previous shards."""
    table = shard.toArrow()
    item_words = split_words(table["text"].combine_chunks(), NORMALISED_TRANSLATION)
    automaton = build_automaton(
        item_words, thresholds.window_lengths(item_words.counts)
    )
    sc = shard.sparkSession.sparkContext
    automaton_broadcast = sc.broadcast((vars(automaton), table["item_id"].to_pylist()))

    def stream_through_automaton(
        texts: pa.Array, prior_leaks_batch: pa.Array
    ) -> pa.Array:
        automaton_fields, item_ids = automaton_broadcast.value
        words = split_words(texts, NORMALISED_TRANSLATION)
        leaks_by_text = _find_batch_leaks(
            SuffixAutomaton(**automaton_fields), item_ids, words
        )
        results = [{"n_words": count} for count in words.counts.tolist()]
        for text_idx, prior_text_leaks in enumerate(prior_leaks_batch.to_pylist()):
            if leaks := (prior_text_leaks or []) + leaks_by_text.get(text_idx, []):
                results[text_idx] |= _merge_and_remove_leaks(
                    leaks, words, text_idx, texts[text_idx].as_buffer().to_pybytes()
                )
        return pa.array(results, _SCAN_RESULT_TYPE)

    return columns.make_text_udf(stream_through_automaton, _SCAN_RESULT_TYPE)(
        "text", prior_leaks
    )


def _find_batch_leaks(
    automaton: SuffixAutomaton, item_ids: list, words: TokenizedBatch
) -> dict[int, list[dict]]:
    """Combine each text's matching windows into one leak, keyed by index. Omit unmatched texts."""
    matches = list(automaton.matches(words))
    text_indices = (
        np.searchsorted(words.first, [match[0] for match in matches], side="right") - 1
    )
    matches_by_text = defaultdict(list)
    for text_idx, match in zip(text_indices.tolist(), matches):
        matches_by_text[text_idx].append(match)
    leaks = {}
    for text_idx, text_matches in matches_by_text.items():
        positions, lengths, windows = np.array(text_matches).T
        ends = positions - words.first[text_idx] + 1
        item_indices = {
            item_idx
            for window in set(windows.tolist())
            for item_idx in automaton.items_of(window)
        }
        leak = {
            "spans": _build_spans(
                *_merge_spans(ends - automaton.window_lengths[windows], ends)
            ),
            "longest_match": int(lengths.max()),
            "item_ids": {item_ids[item_idx] for item_idx in item_indices} - {None},
        }
        leaks[text_idx] = [leak]
    return leaks


def _merge_and_remove_leaks(
    leaks: list[dict], words: TokenizedBatch, text_idx: int, content: bytes
) -> dict:
    """Merge one text's leaks across shards and remove the leaked spans from its content."""
    bounds = [
        (span["first_word"], span["end_word"])
        for leak in leaks
        for span in leak["spans"]
    ]
    starts, ends = _merge_spans(*np.array(bounds).T)
    merged_leak = {
        "spans": _build_spans(starts, ends),
        "longest_match": max(leak["longest_match"] for leak in leaks),
        "item_ids": sorted({item_id for leak in leaks for item_id in leak["item_ids"]}),
    }
    clean_text = remove_byte_ranges(content, words.byte_ranges(text_idx, starts, ends))
    return {"leak": merged_leak, "remainder": clean_text}


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(starts, kind="stable")
    return merge_intervals(starts[order], ends[order])


def _build_spans(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    pairs = zip(starts.tolist(), ends.tolist())
    return [{"first_word": start, "end_word": end} for start, end in pairs]
