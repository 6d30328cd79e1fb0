"""Vectorized word tokenization and hashing for text batches, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from commentlab.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    get_text_buffers,
    hash_integers,
    expand_group_indices,
)

_SPACE = ord(" ")
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Each translation table maps every separator byte to a space.
# Verbatim words are delimited by ASCII whitespace and left unchanged.
VERBATIM_TRANSLATION = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
# Normalised words are runs of digits, lowercased ASCII letters and non-ASCII characters.
NORMALISED_TRANSLATION = bytes.maketrans(
    string.ascii_uppercase.encode() + _NOT_ALPHANUMERIC,
    string.ascii_lowercase.encode() + b" " * len(_NOT_ALPHANUMERIC),
)

LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_INVERSE_BASE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch, indexed across all texts and stored as byte ranges of ``data``.

    Text ``i`` spans bytes ``text_starts[i]:text_starts[i + 1]`` and words
    ``first[i]:first[i + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Read a little-endian uint64 at each byte position."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[positions]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = hash_integers(self._block(self.starts, lengths), lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_indices] - 1) // 8
        group_indices, block_indices = expand_group_indices(extra_block_counts)
        block_starts = self.starts[long_word_indices][group_indices] + 8 * (
            block_indices + 1
        )
        block_hashes = hash_integers(
            self._block(
                block_starts, self.ends[long_word_indices][group_indices] - block_starts
            ),
            ~block_indices,
        )
        hashes[long_word_indices] = hash_integers(
            hashes[long_word_indices]
            + np.add.reduceat(block_hashes, counts_to_offsets(extra_block_counts)[:-1])
        )
        return hashes

    def byte_ranges(
        self, text_index: int, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> list[tuple[int, int]]:
        """Convert word ranges in one text to byte ranges. Both are relative to that text's start."""
        word_offset = self.first[text_index]
        byte_offset = self.text_starts[text_index]
        bounds = (
            self.starts[word_offset + word_starts] - byte_offset,
            self.ends[word_offset + word_ends - 1] - byte_offset,
        )
        return list(zip(bounds[0].tolist(), bounds[1].tolist()))

    def _block(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.eight_bytes(starts) & LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedBatch:
    """Split texts into words using ``VERBATIM_TRANSLATION`` or ``NORMALISED_TRANSLATION``."""
    offsets, raw_bytes = get_text_buffers(texts)
    data = bytes(raw_bytes).translate(translation_table) + bytes(8)
    is_word_byte = np.frombuffer(data, np.uint8, len(raw_bytes)) != _SPACE
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return TokenizedBatch(data, offsets, np.searchsorted(starts, offsets), starts, ends)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute Rabin-Karp hashes of word windows, as polynomials of the word hashes modulo 2**64.

    Each hash is derived from two prefix sums, so its cost is independent of the window length.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(prefix_sums), _INVERSE_BASE))
    return hash_integers(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def remove_byte_ranges(text: bytes, ranges: list[tuple[int, int]]) -> str:
    """Remove sorted, non-overlapping byte ranges from UTF-8 text and decode the result."""
    bounds = [0, *(bound for byte_range in ranges for bound in byte_range), len(text)]
    remaining_bytes = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining_bytes.decode(errors="replace")
