"""Substring deduplication: remove passages that already occur in an earlier document.

Every fixed-size window of words gets a Rabin-Karp hash, and windows are shuffled by hash. An
occurrence is a repeat if its hash also occurs under a smaller ``doc_id``. Repeats are shuffled back
by document, merged into maximal intervals and removed.

With one window per word, a row per window is too expensive, so windows are packed into binary
packets at about ten bytes each. Each task first resolves repeats locally and forwards only the
earliest document's occurrences, so even a passage in a third of all documents creates no hot key.
A task writes to at most ``fan_out`` shards, which keeps packets large; higher shard counts use a
multi-stage shuffle.

Windows are compared only by their 64-bit hashes. Among n windows, a fraction of about n / 2**65 is
wrongly removed due to collisions: one in two million at 100 TB.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dense_rank,
    flatten,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_schema

from commentlab.llm import columns
from commentlab.llm.arrays import (
    build_list_array,
    merge_intervals,
    find_run_boundaries,
    hash_integers,
    slice_by_bytes,
    expand_group_indices,
)
from commentlab.llm.words import (
    VERBATIM_TRANSLATION,
    split_words,
    window_hashes,
    remove_byte_ranges,
)
from commentlab.operators.partitioning import get_parallelism

_EMPTY_POSITIONS = np.empty((3, 0), np.int64)
_PACKET_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("hashes", pa.binary()), ("places", pa.binary())]
)
_INTERVAL_TYPE = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])
_VARIANT_TYPE = pa.struct(
    [("variant", pa.int64()), ("removed", pa.list_(_INTERVAL_TYPE))]
)
_REMOVALS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("variants", pa.list_(_VARIANT_TYPE))]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_removed", pa.int64()), ("remainder", pa.string())]
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    shard_bytes: int = 6 * 2**20,
    fan_out: int = 8192,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. Repeats are detected on the original
    input, and the earliest document keeps all its occurrences of a passage. Each row yields
    ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal word intervals, 0-based, end
    exclusive) and ``kept_text``. A task holds the windows of about ``shard_bytes`` of text.

    A null text has no words and stays null; a text shorter than a window is unchanged. Rows with
    the same id are not deduplicated against each other. A row with a null id is left unchanged and
    causes no removals from other rows.
    """
    if window_words < 1 or fan_out < 2:
        raise ValueError("window_words must be at least 1, and fan_out at least 2")
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    route = _Route.to(
        max(get_parallelism(docs), math.ceil(total_bytes / shard_bytes)), fan_out
    )

    # Distinguish texts sharing an id. This also sorts each task's rows, making retries deterministic.
    variant = dense_rank().over(Window.partitionBy("doc_id").orderBy("text"))
    texts = texts.withColumn("variant", variant)
    emit_packets = partial(_emit_window_packets, window_words, shard_bytes, route)
    packets = texts.mapInArrow(emit_packets, from_arrow_schema(_PACKET_SCHEMA))
    for step in range(1, 2 * route.steps):
        packets = packets.groupBy("shard").applyInArrow(
            _make_shuffle_stage(route, step), packets.schema
        )
    merge_repeats = _make_repeat_merger(window_words)
    removals = packets.groupBy("shard").applyInArrow(
        merge_repeats, from_arrow_schema(_REMOVALS_SCHEMA)
    )

    matching_variants = F.filter(
        "variants", lambda entry: entry.variant == col("variant")
    )
    return (
        texts.join(removals, "doc_id", "left")
        .withColumn("removed", coalesce(flatten(matching_variants["removed"]), array()))
        .withColumn(
            "cut",
            columns.make_text_udf(_remove_intervals, _REMOVAL_RESULT_TYPE)(
                "text", "removed"
            ),
        )
        .withColumn("kept_text", coalesce("cut.remainder", "text"))
        .select("doc_id", "cut.n_words", "cut.n_removed", "removed", "kept_text")
    )


@dataclass(frozen=True)
class _Route:
    """Routing plan for a multi-stage shuffle.

    A shard id has ``steps`` digits in radix ``base``. Each step sets one digit from the key.
    """

    base: int
    steps: int

    @classmethod
    def to(cls, num_shards: int, fan_out: int) -> "_Route":
        steps = max(1, math.ceil(math.log(num_shards, fan_out)))
        return cls(math.ceil(num_shards ** (1 / steps)), steps)

    def deal(
        self, keys: np.ndarray, shard: int, step: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Partition the keys in ``shard``, yielding each target shard and the indices of its keys."""
        stride = self.base**step
        digits = (keys // stride % self.base).astype(np.min_scalar_type(self.base))
        order = np.argsort(digits, kind="stable")
        bounds = find_run_boundaries(digits[order])
        shard_offset = (
            shard % self.base**self.steps - shard // stride % self.base * stride
        )
        for start, end in zip(bounds, bounds[1:]):
            yield shard_offset + int(digits[order[start]]) * stride, order[start:end]


def _emit_window_packets(
    window_words: int,
    shard_bytes: int,
    route: _Route,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() * route.base
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], shard_bytes):
            chunk = batch[row_slice]
            parts = slice_by_bytes(chunk["text"], columns.SLICE_BYTES)
            hashes, positions = _concat_windows(
                [_hash_windows(chunk[part], window_words) for part in parts]
            )
            yield _resolve_and_route_windows(
                hashes, positions, _EMPTY_POSITIONS, route, shard, 0
            )
            shard += route.base


def _hash_windows(
    batch: pa.RecordBatch, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window hashes and a 3-row position array: doc id, variant and first word index."""
    words = split_words(batch["text"], VERBATIM_TRANSLATION)
    has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    row_indices, starts = expand_group_indices(
        np.maximum(words.counts - window_words + 1, 0) * has_id
    )
    hashes = window_hashes(
        words.hashes(), words.first[row_indices] + starts, window_words
    )
    doc_ids = batch["doc_id"].fill_null(0).to_numpy()
    variants = batch["variant"].to_numpy()
    return hashes, np.stack([doc_ids[row_indices], variants[row_indices], starts])


def _make_shuffle_stage(route: _Route, step: int) -> Callable[[pa.Table], pa.Table]:
    def process_shard(packets: pa.Table) -> pa.Table:
        shard = packets["shard"][0].as_py()
        return pa.table(
            _resolve_and_route_windows(
                *_unpack_unresolved_windows(packets),
                _unpack_repeats(packets),
                route,
                shard,
                step
            )
        )

    return process_shard


def _make_repeat_merger(window_words: int) -> Callable[[pa.Table], pa.Table]:
    def merge_repeats(packets: pa.Table) -> pa.Table:
        repeats = _unpack_repeats(packets)
        doc_ids, variants, starts = repeats[:, np.lexsort(repeats[::-1])]
        text_bounds = find_run_boundaries(doc_ids, variants)
        # Offset each text into its own range, with gaps, so one merge call handles all texts.
        stride = starts.max() + window_words + 1
        starts = starts + stride * expand_group_indices(np.diff(text_bounds))[0]
        merged_starts, merged_ends = merge_intervals(starts, starts + window_words)
        intervals = pa.StructArray.from_arrays(
            [merged_starts % stride, merged_ends % stride], _INTERVAL_TYPE.names
        )
        removed = build_list_array(
            find_run_boundaries(merged_starts // stride), intervals
        )
        entries = pa.StructArray.from_arrays(
            [variants[text_bounds[:-1]], removed], _VARIANT_TYPE.names
        )
        doc_ids = doc_ids[text_bounds[:-1]]
        doc_bounds = find_run_boundaries(doc_ids)
        return pa.table(
            [doc_ids[doc_bounds[:-1]], build_list_array(doc_bounds, entries)],
            schema=_REMOVALS_SCHEMA,
        )

    return merge_repeats


def _is_repeat(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs in a document with a smaller id."""
    order = np.argsort(hashes)
    bounds = find_run_boundaries(hashes[order])
    doc_ids = doc_ids[order]
    repeat_mask = np.empty(len(order), bool)
    repeat_mask[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
    )
    return repeat_mask


def _resolve_and_route_windows(
    hashes: np.ndarray,
    positions: np.ndarray,
    known_repeats: np.ndarray,
    route: _Route,
    shard: int,
    step: int,
) -> pa.RecordBatch:
    """Combine locally detected repeats with ``known_repeats`` and build the next stage's packets.

    Unresolved windows are partitioned by hash until equal hashes are co-located. Repeats drop their
    hash and are partitioned by doc id, so a second pass through the route groups them by document.
    """
    repeat_mask = _is_repeat(hashes, positions[0])
    repeats = np.hstack([known_repeats, positions[:, repeat_mask]])
    packets = [
        (target, None, _encode_positions(repeats[:, indices]))
        for target, indices in route.deal(
            hash_integers(repeats[0]), shard, step % route.steps
        )
    ]
    if step < route.steps:
        unresolved = np.flatnonzero(~repeat_mask)
        packets += [
            (
                target,
                hashes[unresolved[indices]].tobytes(),
                _encode_positions(positions[:, unresolved[indices]]),
            )
            for target, indices in route.deal(hashes[unresolved], shard, step)
        ]
    return pa.RecordBatch.from_struct_array(
        pa.array(packets, pa.struct(_PACKET_SCHEMA))
    )


def _unpack_repeats(packets: pa.Table) -> np.ndarray:
    encoded_repeats = packets["places"].filter(packets["hashes"].is_null()).to_pylist()
    return np.hstack([_EMPTY_POSITIONS, *map(_decode_positions, encoded_repeats)])


def _unpack_unresolved_windows(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _concat_windows(
        [
            (
                np.frombuffer(hashes.as_buffer(), np.uint64),
                _decode_positions(positions.as_py()),
            )
            for hashes, positions in zip(packets["hashes"], packets["places"])
            if hashes.is_valid
        ]
    )


def _concat_windows(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    hashes, positions = zip((np.empty(0, np.uint64), _EMPTY_POSITIONS), *parts)
    return np.hstack(hashes), np.hstack(positions)


def _encode_positions(positions: np.ndarray) -> bytes:
    """Delta- and zigzag-encode positions, then split into byte planes and compress with zstd.

    Positions mostly increase in small steps, so their deltas compress well.
    """
    deltas = np.ascontiguousarray(np.diff(positions, prepend=0))
    zigzag = (deltas << 1) ^ (deltas >> 63)
    byte_planes = zigzag.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def _decode_positions(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        3, 8, -1
    )
    zigzag = (
        np.ascontiguousarray(byte_planes.transpose(0, 2, 1))
        .view(np.uint64)
        .reshape(3, -1)
    )
    deltas = (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)
    return np.cumsum(deltas, axis=1)


def _remove_intervals(texts: pa.Array, removed: pa.Array) -> pa.Array:
    words = split_words(texts, VERBATIM_TRANSLATION)
    results = [(count, 0, None) for count in words.counts.tolist()]
    for row_index in np.flatnonzero(removed.value_lengths().to_numpy()).tolist():
        starts, ends = (
            field.to_numpy() for field in removed[row_index].values.flatten()
        )
        content = texts[row_index].as_buffer().to_pybytes()
        remainder = remove_byte_ranges(
            content, words.byte_ranges(row_index, starts, ends)
        )
        results[row_index] = (
            results[row_index][0],
            int((ends - starts).sum()),
            remainder,
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)
