"""Writing canonical turns as training text with a loss mask, and reading both back.

No role or text can pose as a marker: a backslash goes after the first character of every control
string in it, and its own backslashes are doubled. Everything is a built-in function.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from commentlab.functions.binding import bind
from commentlab.llm.columns import prevent_recomputation


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``separator``, text, ``closing``.

    ``reserved`` are further special tokens of the tokenizer, which must not occur in texts either.
    """

    opening: str = "<|start|>"
    separator: str = "<|message|>"
    closing: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        for control in self._controls:
            tails = [control[start:] for start in range(1, len(control))]
            if not tails or "\\" in control:
                raise ValueError(f"{control!r} needs two characters and no backslash")
            for other in self._controls:
                nested = other != control and other in control
                if (
                    nested
                    or any(map(other.startswith, tails))
                    or self._controls.count(other) > 1
                ):
                    raise ValueError(f"{control!r} and {other!r} can overlap")

    def format(self, conversations: DataFrame) -> DataFrame:
        """For every ``conv_id`` and its ``turns``: the ``formatted`` text and its ``loss_spans``.

        A span is the ``start`` and exclusive ``end``, in code points, of one escaped text of the
        trained role. No turns give an empty text, and null turns give null.
        """
        escaped = transform(
            "turns", lambda turn: _transform_turn(turn.role, turn.text, self.escape)
        )
        turns = conversations.select(
            "conv_id", prevent_recomputation(escaped).alias("turns")
        )
        return turns.select(
            "conv_id",
            array_join(transform("turns", self._written), "").alias("formatted"),
            self._loss_spans(col("turns")).alias("loss_spans"),
        )

    def escape(self, text: Column) -> Column:
        """The text without any control string. ``unescape`` undoes it."""
        controls = "|".join(map(re.escape, self._controls))
        return regexp_replace(text, rf"(?s)(?=\\|{controls}).", r"$0\\")

    def read_turns(self, formatted: Column) -> Column:
        """The turns that a formatted text was made from."""

        def read(written: Column) -> Column:
            parts = split(
                written, f"{re.escape(self.opening)}|{re.escape(self.separator)}"
            )
            return bind(parts, lambda part: _transform_turn(part[1], part[2], unescape))

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), read
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def _written(self, turn: Column) -> Column:
        opening, separator, closing = map(lit, self._controls[:3])
        return concat(opening, turn.role, separator, turn.text, closing)

    def _loss_spans(self, turns: Column) -> Column:
        def span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.closing)
            bounds = struct(
                (end - F.length(turn.text)).alias("start"), end.alias("end")
            )
            return when(turn.role == self.trained_role, bounds)

        lengths = transform(
            turns, lambda turn: F.length(self._written(turn)).cast("bigint")
        )
        return array_compact(zip_with(turns, _prefix_sums(lengths), span))


def unescape(text: Column) -> Column:
    """The text as it was before ``ChatTemplate.escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under each span."""

    # Fixed-width code points are found without a scan. Reading from one earlier keeps the decoder
    # from taking a text's first character for a byte order mark.
    def under(points: Column, span: Column) -> Column:
        length = (span.end - span.start).cast("int")
        piece = substring(points, (4 * span.start - 3).cast("int"), 4 * length + 4)
        return unescape(substring(decode(piece, "UTF-32"), 2, length))

    points = encode(formatted, "UTF-32")
    return bind(
        points, lambda bound: transform(loss_spans, lambda span: under(bound, span))
    )


def _transform_turn(role: Column, text: Column, change) -> Column:
    return struct(change(role).alias("role"), change(text).alias("text"))


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums by doubling. Appending to an array one by one would take quadratic time."""

    def doubled(sums: Column, level: Column) -> Column:
        reach = F.pow(lit(2), level).cast("int")
        return transform(
            sums, lambda own, at: coalesce(own + get(sums, at - reach), own)
        )

    def all_levels(start: Column) -> Column:
        levels = sequence(lit(0), floor(log2(greatest(size(start), lit(1)))))
        return aggregate(levels, start, doubled)

    return bind(numbers.cast("array<bigint>"), all_levels)
