"""Exact token counts, updated incrementally as a pipeline edits its documents.

``count_tokens`` encodes each text once and stores a small segment tree with it. ``apply_edits``
then re-encodes only the leaves affected by edits. Both work row by row, without a shuffle.
"""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from commentlab.llm import columns
from commentlab.llm.arrays import decode_texts, slice_by_bytes
from commentlab.llm.token_tree import TokenCountFn, TokenTree

Edit = tuple[int, int, str]

EDITS_SCHEMA = "array<struct<start: bigint, end: bigint, replacement: string>>"
# Pre-tokenization pattern used by byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long whitespace runs overflow the pre-tokenizer's stack, so they are encoded separately.
_LONG_RUN_CHARS = 10_000
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{_LONG_RUN_CHARS},}})(?={_WHITESPACE_PATTERN}|\Z)"
)
_TOKEN_COUNTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("tree", pa.binary()),
        ("n_tokens", pa.int64()),
        ("n_tokens_before", pa.int64()),
        ("reencoded_chars", pa.int64()),
    ]
)


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a ``.tiktoken`` rank file.

    The file defaults to ``byte_bpe_50k`` in ``$TOKENIZER_DIR`` and is read on the driver.
    Special tokens are encoded as ordinary text.
    """

    rank_file: str | None = None
    leaf_chars: int = 256

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text``, the serialized ``tree`` and ``n_tokens`` for each row.

        A null text becomes an empty string with 0 tokens. IDs may be null or duplicated.
        """
        unedited_docs = docs.select("doc_id", "text", lit(None).alias("edits"))
        return self.apply_edits(unedited_docs).select(
            "doc_id", "text", "tree", "n_tokens"
        )

    def apply_edits(self, docs: DataFrame, tree_col: str | None = None) -> DataFrame:
        """Apply each row's ``edits`` (see ``EDITS_SCHEMA``) to its text and its tree in ``tree_col``.

        Returns the ``count_tokens`` columns for the edited text, plus ``n_tokens_before`` and
        ``reencoded_chars``. The tree is rebuilt first if it is missing or does not match the text
        length.

        Positions are code point offsets into the original text, with exclusive ends. Edits apply
        in position order, with ties in list order. Positions outside the text are clamped to its
        bounds, and positions inside an earlier edit to that edit's end. A null replacement deletes
        the range. A null list, a null edit and an edit with a null position are no-ops.
        """
        input_df = docs.select(
            col("doc_id").cast("bigint"),
            "text",
            (col(tree_col) if tree_col else lit(None)).cast("binary").alias("tree"),
            col("edits").cast(EDITS_SCHEMA),
        )
        ranks = docs.sparkSession.sparkContext.broadcast(self._read_ranks())
        edit_batches = partial(_edit_batches, ranks, self.leaf_chars)
        return input_df.mapInArrow(
            edit_batches, from_arrow_schema(_TOKEN_COUNTS_SCHEMA)
        )

    def _read_ranks(self) -> dict[bytes, int]:
        path = self.rank_file or os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
        with open(path, "rb") as lines:
            return {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }


def _make_token_counter(ranks: dict[bytes, int]) -> TokenCountFn:
    def build_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    encode = build_encoding(PRE_TOKEN_PATTERN).encode_ordinary

    def count_tokens(text: str) -> int:
        if (
            len(text) < _LONG_RUN_CHARS
            or len(parts := _LONG_WHITESPACE_PATTERN.split(text)) == 1
        ):
            return len(encode(text))
        encoders = encode, build_encoding(r"\s+").encode_ordinary
        return sum(len(encoders[i % 2](part)) for i, part in enumerate(parts))

    return count_tokens


def _edit_batches(
    ranks: Broadcast, leaf_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edit_document = partial(
        _edit_document, _make_token_counter(ranks.value), leaf_chars
    )
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], columns.SLICE_BYTES):
            doc_ids, texts, trees, edits = batch[row_slice].columns
            results = map(
                edit_document, decode_texts(texts), trees.to_pylist(), edits.to_pylist()
            )
            output_rows = [
                (doc_id, *result)
                for doc_id, result in zip(doc_ids.to_pylist(), results)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(output_rows, pa.struct(_TOKEN_COUNTS_SCHEMA))
            )


def _edit_document(
    count: TokenCountFn,
    leaf_chars: int,
    text: str,
    stored: bytes | None,
    edits: list[dict] | None,
) -> tuple[str, bytes, int, int, int]:
    tree = TokenTree.from_bytes(stored) if stored else None
    if tree is None or tree.n_chars != len(text):
        tree = TokenTree.of_text(text, count, leaf_chars)
    n_tokens_before = tree.n_tokens
    reencoded_chars = 0
    sorted_edits = _sort_edits(edits or [], len(text))
    # Process regions in reverse so the offsets of the remaining regions stay valid.
    for start, end, region_edits in reversed(
        _group_edits_by_region(tree, sorted_edits)
    ):
        region_text = _apply_text_edits(text, start, end, region_edits)
        tree.replace(start, end, region_text, count, leaf_chars)
        reencoded_chars += len(region_text)
    return (
        _apply_text_edits(text, 0, len(text), sorted_edits),
        tree.to_bytes(),
        tree.n_tokens,
        n_tokens_before,
        reencoded_chars,
    )


def _sort_edits(edits: list[dict | None], text_length: int) -> list[Edit]:
    valid_edits = [
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    ]
    sorted_edits, last_end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], last_end), text_length)
        last_end = min(max(edit["end"], start), text_length)
        sorted_edits.append((start, last_end, edit["replacement"] or ""))
    return sorted_edits


def _group_edits_by_region(
    tree: TokenTree, edits: list[Edit]
) -> list[tuple[int, int, list[Edit]]]:
    """Return each region to re-encode with its edits, merging regions that share a leaf."""
    regions = []
    for edit in edits:
        (start, end), region_edits = tree.region(*edit[:2]), []
        if regions and (start < regions[-1][1] or start == regions[-1][0]):
            start, _, region_edits = regions.pop()
        region_edits.append(edit)
        regions.append((start, end, region_edits))
    return regions


def _apply_text_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])
