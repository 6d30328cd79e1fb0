"""Exact bounded edit distance, with a cost that scales with the distance rather than the limit.

Banded dynamic programming takes O(length * limit), which is quadratic if the limit is proportional
to the length. Tracking only the furthest-reaching point on each diagonal (Ukkonen, 1985) takes
roughly O(length + distance**2). A cheap lower-bound check rejects very different texts first.
"""

import numpy as np

from commentlab.llm.arrays import lookup_sorted, hash_integers
from commentlab.llm.words import window_hashes

_CHUNK_CHARS = 16
_MAX_COMPARISON_BATCH_SIZE = 2**20
_UNREACHED = np.full(2, -(2**62))


def bounded_edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds ``limit``."""
    if left == right:
        return 0
    target_diagonal = len(right) - len(left)
    # Terminate each text with a distinct sentinel that never matches.
    left_codes = _to_code_points(left, end=-1)
    right_codes = _to_code_points(right, end=-2)
    if (
        abs(target_diagonal) > limit
        or _count_missing_chunks(left_codes[:-1], right_codes[:-1]) > limit
    ):
        return None

    diagonals, frontier = np.zeros((2, 1), np.int64)
    for edits in range(limit + 1):
        _extend_diagonals(left_codes, right_codes, diagonals, frontier)
        if (frontier[diagonals == target_diagonal] == len(left)).any():
            return edits
        prev_frontier = np.concatenate([_UNREACHED, frontier, _UNREACHED])
        diagonals = np.arange(diagonals[0] - 1, diagonals[-1] + 2)
        frontier = np.maximum(
            prev_frontier[:-2], np.maximum(prev_frontier[1:-1], prev_frontier[2:]) + 1
        )
        frontier = np.minimum(frontier, np.minimum(len(left), len(right) - diagonals))
        in_bounds = (-len(left) <= diagonals) & (diagonals <= len(right))
        feasible = in_bounds & (np.abs(diagonals - target_diagonal) < limit - edits)
        diagonals = diagonals[feasible]
        frontier = frontier[feasible]
    return None


def _to_code_points(text: str, end: int) -> np.ndarray:
    return np.append(np.frombuffer(text.encode("utf-32-le"), "<i4"), np.int32(end))


def _count_missing_chunks(left: np.ndarray, right: np.ndarray) -> int:
    """Count disjoint chunks of ``left`` absent from ``right``, a lower bound on edit distance."""

    def hash_chunks(code_points: np.ndarray, stride: int) -> np.ndarray:
        starts = np.arange(0, len(code_points) - _CHUNK_CHARS + 1, stride)
        return window_hashes(hash_integers(code_points), starts, _CHUNK_CHARS)

    return np.count_nonzero(
        lookup_sorted(np.sort(hash_chunks(right, 1)), hash_chunks(left, _CHUNK_CHARS))
        < 0
    )


def _extend_diagonals(
    left_codes: np.ndarray,
    right_codes: np.ndarray,
    diagonals: np.ndarray,
    frontier: np.ndarray,
) -> None:
    """Advance ``frontier`` in place past matches on each diagonal, using a growing lookahead."""
    active = np.flatnonzero(left_codes[frontier] == right_codes[frontier + diagonals])
    lookahead = 1
    while len(active):
        lookahead = min(16 * lookahead, _MAX_COMPARISON_BATCH_SIZE // len(active) + 1)
        indices = frontier[active, None] + np.arange(lookahead)
        matches = left_codes.take(indices, mode="clip") == right_codes.take(
            indices + diagonals[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        frontier[active] += np.where(all_match, lookahead, matches.argmin(axis=1))
        active = active[all_match]
