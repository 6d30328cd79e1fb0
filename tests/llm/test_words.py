"""Check word tokenization and hashing against regex-based reference tokenizers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commentlab.llm.arrays import decode_texts, slice_by_bytes
from commentlab.llm.words import (
    NORMALISED_TRANSLATION,
    VERBATIM_TRANSLATION,
    split_words,
    window_hashes,
)
from tests.llm.support import normalised_words, verbatim_words, sliding_windows

TEXTS = st.lists(st.none() | st.text("aA1 \n\x00\x1f_é😂", max_size=40), max_size=6)


@pytest.mark.parametrize(
    "rule, plain",
    [
        (NORMALISED_TRANSLATION, normalised_words),
        (VERBATIM_TRANSLATION, verbatim_words),
    ],
    ids=["normalised", "verbatim"],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_tokenization_matches_regex_without_hash_collisions(rule, plain, texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], rule)
    expected = [word for text in texts for word in plain(text)]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(plain(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_word_hash_depends_on_every_byte_and_length():
    variants = [f"{'a' * position}b{'a' * (40 - position)}" for position in range(41)]
    variants += ["a" + "\x00" * count for count in range(30)]
    assert len(
        set(split_words(pa.array(variants), VERBATIM_TRANSLATION).hashes())
    ) == len(variants)


def test_window_hashes_match_only_for_equal_windows():
    tokens = np.random.default_rng(1).choice(["a", "b"], 50_000).tolist()
    words = split_words(pa.array([" ".join(tokens)]), VERBATIM_TRANSLATION)
    hashes = window_hashes(words.hashes(), np.arange(len(tokens) - 12), 13).tolist()
    expected = sliding_windows(tokens, 13)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_slices_cover_all_rows_and_exceed_byte_limit_by_at_most_one_row():
    texts = pa.array(["ab", "", "c" * 50, "d", "ef", "gh", ""], pa.large_string())
    batches = [
        list(decode_texts(texts[row_slice])) for row_slice in slice_by_bytes(texts, 4)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(batch[:-1])) <= 4 for batch in batches)
