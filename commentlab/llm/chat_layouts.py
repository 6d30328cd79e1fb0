"""Turning chat records of many JSON layouts into canonical turns, in built-in functions only.

A record's *fingerprint* is a hash of its nested field paths. Each layout declares the paths it
reads, so its fingerprints are known beforehand, and a lookup in a small map selects the layout.
Paths that no layout reads, such as metadata, do not affect the choice.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    from_json,
    lit,
    map_entries,
    nullif,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

from commentlab.functions.binding import bind
from commentlab.llm.columns import prevent_recomputation, text_or_empty

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TurnMapping:
    """One turn from the text at a path, followed by the text at ``plus`` if there is any."""

    role: str
    path: str
    plus: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """The paths that are read, and whether each is required."""
        return {self.path: not self.optional} | (
            {self.plus: False} if self.plus else {}
        )

    def read(self, record: Column) -> Column:
        text = _get_text_at_path(record, self.path)
        if self.plus:
            text = concat_ws(
                "\n\n", text, nullif(_get_text_at_path(record, self.plus), lit(""))
            )
        turns = array(_build_turn(lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class MessageListMapping:
    """A turn for each object of the list at a path. ``aliases`` rename roles; others are kept."""

    path: str
    role: str
    text: str
    aliases: tuple[tuple[str, str], ...] = ()

    def paths(self) -> dict[str, bool]:
        """The paths that are read, and whether each is required."""
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{self.text}": True}

    def read(self, record: Column) -> Column:
        def turn(message: Column) -> Column:
            return _build_turn(
                bind(_get_text_at_path(message, self.role), renamed),
                _get_text_at_path(message, self.text),
            )

        def renamed(role: Column) -> Column:
            return coalesce(
                *(when(role == old, new) for old, new in self.aliases), role
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), turn
        )


@dataclass(frozen=True)
class Layout:
    """A named mapping whose parts give a conversation's turns, in order."""

    name: str
    parts: tuple[TurnMapping | MessageListMapping, ...]

    def path_sets(self) -> list[frozenset[str]]:
        """The required paths with each choice of the optional ones."""
        paths = {
            path: needed for part in self.parts for path, needed in part.paths().items()
        }
        optional = [path for path, needed in paths.items() if not needed]
        choices = (combinations(optional, size) for size in range(len(optional) + 1))
        return [
            frozenset(paths.keys() - set(absent))
            for choice in choices
            for absent in choice
        ]


_SYSTEM_TURN = TurnMapping("system", "system", optional=True)
_ROLE_ALIASES = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))

LAYOUTS = (
    Layout(
        "messages", (_SYSTEM_TURN, MessageListMapping("messages", "role", "content"))
    ),
    Layout(
        "from_value",
        (
            _SYSTEM_TURN,
            MessageListMapping("conversations", "from", "value", _ROLE_ALIASES),
        ),
    ),
    Layout(
        "dialog",
        (
            _SYSTEM_TURN,
            MessageListMapping("dialog.turns", "speaker", "text", _ROLE_ALIASES),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnMapping("user", "instruction", "input"),
            TurnMapping("assistant", "output"),
        ),
    ),
    Layout(
        "completion",
        (
            _SYSTEM_TURN,
            TurnMapping("user", "prompt"),
            TurnMapping("assistant", "completion"),
        ),
    ),
    Layout(
        "response",
        (
            _SYSTEM_TURN,
            TurnMapping("user", "prompt"),
            TurnMapping("assistant", "response"),
        ),
    ),
    Layout(
        "question",
        (
            _SYSTEM_TURN,
            TurnMapping("user", "question"),
            TurnMapping("assistant", "answer"),
        ),
    ),
)


def normalize_conversations(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """For every ``conv_id`` and JSON ``record``: its ``fingerprint``, ``layout`` and ``turns``.

    A record that is null, no JSON, or of no layout is kept, with null ``layout`` and ``turns``;
    grouping those by ``fingerprint`` shows the missing mappings. A null role or text is empty.
    Repeated rows are converted one by one. Nothing is shuffled.
    """
    names = _index_layout_names(layouts)
    known = sorted(frozenset().union(*names))
    depth = max(path.count(".") + path.count("[]") for path in known) + 1
    entries = [
        (_hash_schema_paths(lit(sorted(paths))), lit(name))
        for paths, name in names.items()
    ]
    layout_by_fingerprint = create_map(
        *(column for entry in entries for column in entry)
    )

    parsed = from_json("record", "variant", {"maxStringLen": str(2**31 - 1)})
    read_paths = array_intersect("paths", lit(known))
    turns = [
        when(
            col("layout") == layout.name,
            concat(*(part.read(col("parsed")) for part in layout.parts)),
        )
        for layout in layouts
    ]
    return (
        records.select("conv_id", prevent_recomputation(parsed).alias("parsed"))
        .withColumn(
            "paths",
            prevent_recomputation(_extract_json_paths(col("parsed"), lit(None), depth)),
        )
        .withColumn(
            "layout",
            try_element_at(layout_by_fingerprint, _hash_schema_paths(read_paths)),
        )
        .select(
            "conv_id",
            _hash_schema_paths(col("paths")).alias("fingerprint"),
            "layout",
            coalesce(*turns).cast(TURNS_SCHEMA).alias("turns"),
        )
    )


def aggregate_turns(rows: DataFrame, keys: Sequence[str] = ("conv_id",)) -> DataFrame:
    """From one row per turn (``turn``, ``role``, ``text``) to the ``turns`` of each conversation.

    Rows go by ``turn``, null last, then by role and text; repeated rows all stay. A null role or
    text is empty, and rows with a null key form one conversation. A conversation is one training
    example and has to fit in a row: cut endless ones by a further key, such as ``turn div 1000``.
    """
    turn = _build_turn(col("role"), col("text")).alias("content")
    ordered = sort_array(collect_list(struct(col("turn").isNull(), "turn", turn)))
    return rows.groupBy(*keys).agg(ordered["content"].alias("turns"))


def _index_layout_names(layouts: Sequence[Layout]) -> dict[frozenset[str], str]:
    names = {}
    for layout in layouts:
        for paths in layout.path_sets():
            if names.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"{layout.name} and {names[paths]} both read {sorted(paths)}"
                )
    return names


def _hash_schema_paths(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def _extract_json_paths(value: Column, path: Column, depth: int) -> Column:
    """The distinct paths inside a JSON value, such as ``messages[].role``, down to a depth."""
    if not depth:
        return array().cast("array<string>")

    def child(child_path: Column, child_value: Column) -> Column:
        return struct(child_path.alias("path"), child_value.alias("value"))

    def with_descendants(node: Column) -> Column:
        return concat(
            array(node.path), _extract_json_paths(node.value, node.path, depth - 1)
        )

    fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    elements = try_variant_get(value, "$", "array<variant>")
    children = coalesce(
        transform(
            fields, lambda field: child(concat_ws(".", path, field.key), field.value)
        ),
        transform(
            elements, lambda element: child(concat_ws("", path, lit("[]")), element)
        ),
        array(),
    )
    return array_distinct(flatten(transform(children, with_descendants)))


def _get_text_at_path(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _build_turn(role: Column, text: Column) -> Column:
    return struct(text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))
