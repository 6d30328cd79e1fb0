"""DartMinHash signatures of weighted sets (Christiani, 2020).

For each element, a Poisson process seeded only by the element's hash generates points ("darts") in
the weight-rank quadrant. A dart hits a set if it falls below that element's weight. Each dart is
hashed to one signature coordinate, which keeps its lowest-ranked hit. The probability that two
sets collide on a coordinate then equals their weighted Jaccard similarity.

Only about the first k log k hits affect a signature of length k, so a set of n elements needs about
n + k log k hashes, compared with n * k for classical MinHash.
"""

import math
from collections.abc import Iterator

import numpy as np

from commentlab.llm.arrays import hash_integers, expand_group_indices, uniform

# Salts for deriving independent random values from a single dart.
_HEIGHT, _COORDINATE = 1, 2


def compute_dart_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Return a signature of ``num_hashes`` dart hashes per set, or all zeros for an empty set.

    ``set_ids`` maps each element to its set. Regions are unit squares, which works well for weights
    from 1 to 100.
    """
    total_weights = np.bincount(set_ids, weights, minlength=num_sets)
    element_indices, weight_offsets = expand_group_indices(
        np.ceil(weights).astype(np.int64)
    )
    strip_hashes = hash_integers(elements[element_indices], weight_offsets)
    set_ids = set_ids[element_indices]
    heights = weights[element_indices] - weight_offsets

    min_ranks = np.full(num_sets * num_hashes, np.inf)
    signatures = np.zeros(num_sets * num_hashes, np.uint64)
    expected_hits = num_hashes * (math.log(num_hashes) + 2)
    while len(strip_hashes):
        for strip_indices, darts, ranks in _generate_dart_hits(
            strip_hashes, heights, (expected_hits / total_weights[set_ids])
        ):
            coordinates = (
                uniform(hash_integers(darts, _COORDINATE)) * num_hashes
            ).astype(np.int64)
            slots = set_ids[strip_indices] * num_hashes + coordinates
            np.minimum.at(min_ranks, slots, ranks)
            min_indices = np.flatnonzero(min_ranks[slots] == ranks)
            signatures[slots[min_indices]] = darts[min_indices]
        needs_retry = (
            np.isinf(min_ranks).reshape(num_sets, num_hashes).any(axis=1)[set_ids]
        )
        strip_hashes = strip_hashes[needs_retry]
        set_ids = set_ids[needs_retry]
        heights = heights[needs_retry]
        expected_hits *= 1.5
    return signatures.reshape(num_sets, num_hashes)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split signatures into equal LSH bands and hash each, salted by position, to a signed key."""
    salted_hashes = hash_integers(signatures, np.arange(signatures.shape[1]))
    return (
        salted_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )


def _generate_dart_hits(
    strip_hashes: np.ndarray, heights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the strip index, hash and rank of every dart below its strip's height and rank limit.

    Within each unit square, darts are generated in rank order with exponentially distributed gaps.
    """
    strip_indices, rank_offsets = expand_group_indices(
        np.ceil(rank_limits).astype(np.int64)
    )
    darts, ranks = hash_integers(
        strip_hashes[strip_indices], rank_offsets
    ), rank_offsets.astype(np.float64)
    upper_bounds = np.minimum(ranks + 1, rank_limits[strip_indices])
    while len(darts):
        ranks = ranks - np.log(uniform(darts))
        active_indices = np.flatnonzero(ranks < upper_bounds)
        strip_indices, darts, ranks, upper_bounds = (
            a[active_indices] for a in (strip_indices, darts, ranks, upper_bounds)
        )
        hit_indices = np.flatnonzero(
            uniform(hash_integers(darts, _HEIGHT)) < heights[strip_indices]
        )
        yield strip_indices[hit_indices], darts[hit_indices], ranks[hit_indices]
        darts = hash_integers(darts)
