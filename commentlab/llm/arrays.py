"""Small NumPy and Arrow building blocks for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit hash of each integer. Different salts give independent hashes."""
    steps = np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)
    mixed = values.astype(np.uint64, copy=False) + steps * GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Hashes as numbers strictly between 0 and 1."""
    return ((hashes >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, every member's group and its place in that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def lookup_sorted(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in a sorted array, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[places] == values, places, -1)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join half-open intervals, sorted by start, that overlap or touch."""
    reach = np.maximum.accumulate(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > reach[:-1]
    return starts[apart[:-1]], reach[apart[1:]]


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """An Arrow column whose rows are the stretches of ``values`` between the offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, memoryview]:
    """The offsets and the bytes of a string or binary column, without a copy of the bytes."""
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data = texts.buffers()
    end = texts.offset + len(texts) + 1
    offsets = np.frombuffer(offset_buffer, np.int64 if large else np.int32, end)[
        texts.offset :
    ]
    data = memoryview(data or b"").cast("B")[offsets[0] : offsets[-1]]
    return offsets.astype(np.int64) - offsets[0], data


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """The texts one by one. Null is empty, and broken UTF-8 becomes the replacement character."""
    offsets, data = get_text_buffers(texts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        yield str(data[start:end], "utf-8", "replace")


def slice_by_bytes(
    texts: pa.Array, max_bytes: int, row_bytes: int = 0
) -> Iterator[slice]:
    """Cut a column into runs of whole rows, each of at most ``max_bytes`` plus one row.

    Every row counts for ``row_bytes`` more than it holds.
    """
    starts = get_text_buffers(texts)[0][:-1] + row_bytes * np.arange(len(texts))
    bounds = find_run_boundaries(starts // max_bytes).tolist()
    return map(slice, bounds, bounds[1:])
