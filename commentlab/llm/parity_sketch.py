"""Parity sketches for pruning dissimilar set pairs without false negatives.

Each element flips one bit of its set's sketch. Shared elements cancel out, so the Hamming distance
between two sketches is a lower bound on the size of the sets' symmetric difference. With at least
four bits per element, the bound is nearly tight for similar sets. Widths are powers of two, so a
wider sketch can be XOR-folded for comparison with a narrower one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from commentlab.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    find_run_boundaries,
    hash_integers,
)

SKETCH_TYPE = pa.struct(
    [("size", pa.int64()), ("slack", pa.float64()), ("bits", pa.list_(pa.int64()))]
)

_BITS_PER_ELEMENT = 4


@dataclass(frozen=True)
class Multisets:
    """Distinct hashed elements and their occurrence counts for each text in a batch."""

    offsets: np.ndarray
    elements: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, elements: np.ndarray) -> "Multisets":
        """Build multisets from flat ``elements``, where consecutive ``offsets`` delimit each text."""
        elements = elements.copy()
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            elements[start:end].sort()
        run_bounds = find_run_boundaries(elements, _offsets_to_group_ids(offsets))
        return cls(
            np.searchsorted(run_bounds, offsets),
            elements[run_bounds[:-1]],
            np.diff(run_bounds),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct elements in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each element belongs to."""
        return _offsets_to_group_ids(self.offsets)


def sketch_sets(sets: Multisets, slack: np.ndarray) -> pa.Array:
    """Build one ``SKETCH_TYPE`` value per set.

    Two sets are considered similar if their symmetric difference is at most their combined slack.
    """
    min_widths = np.maximum(sets.sizes * _BITS_PER_ELEMENT / 64, 1)
    widths = 2 ** np.ceil(np.log2(min_widths)).astype(np.int64)
    offsets = counts_to_offsets(widths)
    set_ids = sets.owners()
    bit_indices = (hash_integers(sets.elements) >> np.uint64(1)).view(np.int64) & (
        64 * widths - 1
    )[set_ids]
    parity = (
        np.bincount(64 * offsets[set_ids] + bit_indices, minlength=64 * offsets[-1]) & 1
    )
    bits = np.packbits(parity.astype(bool)).view(np.int64)
    return pa.StructArray.from_arrays(
        [sets.sizes, slack, build_list_array(offsets, bits)], SKETCH_TYPE.names
    )


def compute_pairwise_margins(sketches: pa.StructArray) -> np.ndarray:
    """Return each pair's combined slack minus the lower bound on its symmetric difference.

    A negative margin means the pair cannot be similar.
    """
    sizes, slack, bits = sketches.flatten()
    sizes = sizes.to_numpy()
    slack = slack.to_numpy()
    widths = bits.value_lengths().to_numpy()
    packed_bits = bits.flatten().to_numpy().view(np.uint64)
    offsets = counts_to_offsets(widths)
    distances = np.abs(sizes[:, None] - sizes)
    seen_ids = np.empty(0, np.int64)
    matrix = np.empty((0, widths.max()), np.uint64)
    for width in np.unique(widths)[::-1]:
        new_ids = np.flatnonzero(widths == width)
        folded = np.bitwise_xor.reduce(
            matrix.reshape(-1, matrix.shape[1] // width, width), axis=1
        )
        matrix = np.vstack(
            [folded, packed_bits[offsets[new_ids, None] + np.arange(width)]]
        )
        seen_ids = np.concatenate([seen_ids, new_ids])
        for row in range(len(folded), len(seen_ids)):
            hamming = np.bitwise_count(matrix[:row] ^ matrix[row]).sum(axis=1)
            distances[seen_ids[row], seen_ids[:row]] = hamming
    return slack[:, None] + slack - np.maximum(distances, distances.T)


def _offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
