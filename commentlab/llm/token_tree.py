"""A segment tree of token counts that supports edits without re-encoding the whole text.

Each leaf covers a run of whole pre-tokens. Leaves are split only where whitespace follows a
non-whitespace character. The pre-tokenizer always splits there and never looks back across that
boundary, so the leaf counts sum to the token count of the text. Each node stores the character and
token counts of its subtree.
"""

import re
from collections.abc import Callable

import numpy as np

TokenCountFn = Callable[[str], int]

_BOUNDARY_PATTERN = re.compile(r"\S(?=[ \t\r\n])")


class TokenTree:
    """An array-backed segment tree of character and token counts.

    Node 1 is the root, node i has children 2i and 2i + 1, and leaves fill the array's second half.
    """

    def __init__(self, sums: np.ndarray):
        self._sums = sums

    @classmethod
    def of_text(
        cls, text: str, count_tokens: TokenCountFn, leaf_chars: int
    ) -> "TokenTree":
        return cls(
            _build_segment_tree(_split_into_leaves(text, count_tokens, leaf_chars))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    @property
    def n_chars(self) -> int:
        return int(self._sums[1, 0])

    @property
    def n_tokens(self) -> int:
        return int(self._sums[1, 1])

    def region(self, start: int, end: int) -> tuple[int, int]:
        """Return the character range of the leaves affected by an edit from ``start`` to ``end``.

        The edit is widened by one character on each side, since it may remove a leaf boundary.
        """
        if not self.n_chars:
            return 0, 0
        _, first_leaf_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_leaf_start = self._leaf_at(min(end, self.n_chars - 1))
        return first_leaf_start, last_leaf_start + int(self._sums[last_leaf, 0])

    def replace(
        self,
        start: int,
        end: int,
        text: str,
        count_tokens: TokenCountFn,
        leaf_chars: int,
    ) -> None:
        """Replace a range returned by ``region`` with ``text`` and update the ancestor sums."""
        leaf_offset = len(self._sums) // 2
        first_leaf, last_leaf = (
            self._leaf_at(position)[0] if end else leaf_offset
            for position in (start, end - 1)
        )
        leaves = _split_into_leaves(text, count_tokens, leaf_chars)
        if len(leaves) > last_leaf + 1 - first_leaf:
            self._sums = _build_segment_tree(
                [
                    *self._sums[leaf_offset:first_leaf],
                    *leaves,
                    *self._sums[last_leaf + 1 :],
                ]
            )
            return
        self._sums[first_leaf : last_leaf + 1] = leaves + [(0, 0)] * (
            last_leaf + 1 - first_leaf - len(leaves)
        )
        _update_ancestor_sums(self._sums, first_leaf, last_leaf)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing character ``position``."""
        node, start = 1, 0
        while 2 * node < len(self._sums):
            node *= 2
            if position >= start + (left_chars := int(self._sums[node, 0])):
                node, start = node + 1, start + left_chars
        return node, start


def _split_into_leaves(
    text: str, count_tokens: TokenCountFn, leaf_chars: int
) -> list[tuple[int, int]]:
    """Split the text into leaves and return their character and token counts.

    A short remainder is merged into the previous leaf, so a leaf has room to grow before it splits.
    """
    leaves, start = [], 0
    while start < len(text):
        boundary = _BOUNDARY_PATTERN.search(
            text, start + leaf_chars - 1, max(len(text) - leaf_chars, 0)
        )
        end = boundary.end() if boundary else len(text)
        leaves.append((end - start, count_tokens(text[start:end])))
        start = end
    return leaves


def _build_segment_tree(leaves: list) -> np.ndarray:
    leaves = [leaf for leaf in leaves if leaf[0]] or [(0, 0)]
    leaf_offset = 1 << (len(leaves) - 1).bit_length()
    sums = np.zeros((2 * leaf_offset, 2), "<i4")
    sums[leaf_offset : leaf_offset + len(leaves)] = leaves
    _update_ancestor_sums(sums, leaf_offset, leaf_offset + len(leaves) - 1)
    return sums


def _update_ancestor_sums(sums: np.ndarray, first_node: int, last_node: int) -> None:
    while first_node > 1:
        first_node = first_node // 2
        last_node = last_node // 2
        children = sums[2 * first_node : 2 * last_node + 2]
        sums[first_node : last_node + 1] = children[::2] + children[1::2]
