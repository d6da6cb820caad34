"""Normalize chat records with mixed JSON layouts into canonical turns, using only Spark built-ins.

A record's schema fingerprint is a hash of its nested field paths, such as `messages[].role`. It
selects the ChatLayout that defines which fields hold the turns. Paths that no layout uses are
excluded from the fingerprint, so ids and metadata fields do not affect detection.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.documents import null_to_empty
from basketry.validation import require_columns

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        null_to_empty(role).alias("role"), null_to_empty(text).alias("text")
    )


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    map_col = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(map_col.cast("map<string, string>"), key)


@dataclass(frozen=True)
class FieldTurnSpec:
    """A fixed-role turn whose text joins the record's `names` fields with blank lines."""

    role: str
    names: tuple[str, ...]

    def paths(self) -> tuple[str, ...]:
        return self.names

    def turns(self, record: Column, present_paths: Column) -> Column:
        parts = [
            F.nullif(_get_variant_field(record, name), F.lit("")) for name in self.names
        ]
        turn = F.array(_make_turn(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return F.when(F.arrays_overlap(present_paths, F.lit(list(self.names))), turn)


@dataclass(frozen=True)
class MessageTurnSpec:
    """Turns with their own role field: the elements of `array`, or the record itself if unset.

    The text may also be a list of content parts, each a string or an object with its text under
    `piece`. Parts are joined with newlines, and those without text, such as images, are skipped.
    """

    role: str
    text: str
    array: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    piece: str = "text"

    def paths(self) -> tuple[str, ...]:
        prefix = f"{self.array}[]." if self.array else ""
        return prefix + self.role, prefix + self.text

    def _text_of(self, message: Column) -> Column:
        def get_part_text(part: Column) -> Column:
            is_string = F.schema_of_variant(part) == "STRING"
            return F.when(is_string, part.cast("string")).otherwise(
                _get_variant_field(part, self.piece)
            )

        parts = F.transform(
            _get_variant_field(message, self.text, "array<variant>"), get_part_text
        )
        return F.coalesce(
            F.array_join(parts, "\n"), _get_variant_field(message, self.text)
        )

    def turns(self, record: Column, present_paths: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            return _make_turn(
                F.coalesce(_map_lookup(role, self.aliases), role),
                self._text_of(message),
            )

        messages = (
            _get_variant_field(record, self.array, "array<variant>")
            if self.array
            else F.array(record)
        )
        has_any_path = F.arrays_overlap(present_paths, F.lit(list(self.paths())))
        return F.when(has_any_path, F.transform(messages, to_turn))


@dataclass(frozen=True)
class ChatLayout:
    """A named chat record layout whose `parts` produce the turns in order; each is optional."""

    name: str
    parts: tuple[FieldTurnSpec | MessageTurnSpec, ...]

    def paths(self) -> list[str]:
        return sorted({path for part in self.parts for path in part.paths()})


_SYSTEM_TURN = FieldTurnSpec("system", ("system",))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
# Layouts commonly used by public chat and instruction datasets.
LAYOUTS = (
    ChatLayout(
        "messages", (_SYSTEM_TURN, MessageTurnSpec("role", "content", "messages"))
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageTurnSpec("from", "value", "conversations", _ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "contents",
        (_SYSTEM_TURN, MessageTurnSpec("role", "parts", "contents", _ROLE_ALIASES)),
    ),
    ChatLayout("message", (MessageTurnSpec("role", "content"),)),
    ChatLayout("authored", (MessageTurnSpec("message.author.role", "message.text"),)),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("instruction", "input")),
            FieldTurnSpec("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "prompt",
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("prompt",)),
            FieldTurnSpec("assistant", ("completion", "response")),
        ),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("question",)),
            FieldTurnSpec("assistant", ("answer",)),
        ),
    ),
)


def extract_field_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct field paths up to `depth` levels; `[]` denotes array elements."""
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    empty_array = F.array().cast("array<string>")

    def get_entry_paths(entry: Column) -> Column:
        def get_nested_paths(child: Column, separator: str) -> Column:
            child_paths = extract_field_paths(child, depth - 1)
            return F.transform(
                child_paths, lambda path: F.concat(entry["key"], F.lit(separator), path)
            )

        if depth == 1:
            return F.array(entry["key"])
        elements = F.try_variant_get(entry["value"], "$", "array<variant>")
        element_paths = F.flatten(
            F.transform(elements, lambda element: get_nested_paths(element, "[]."))
        )
        key_path = F.array(entry["key"])
        return F.concat(
            key_path,
            get_nested_paths(entry["value"], "."),
            F.coalesce(element_paths, empty_array),
        )

    return F.coalesce(
        F.array_distinct(F.flatten(F.transform(fields, get_entry_paths))), empty_array
    )


def _schema_fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256(",".join(paths).encode()).hexdigest()


def _layout_names_by_fingerprint(layouts: Sequence[ChatLayout]) -> dict[str, str]:
    """Map each fingerprint to the name of the first layout that contains all of its paths."""
    return {
        _schema_fingerprint(path_subset): layout.name
        for layout in reversed(layouts)
        for size in range(len(layout.paths()))
        for path_subset in combinations(layout.paths(), size + 1)
    }


def detect_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return the `fingerprint`, `layout` and `turns` of each (conv_id, position, record) row.

    Layout and turns are null if the record is null, is not a JSON object, has no known field or
    mixes fields from several layouts. Group those rows to find a source's unsupported layouts.
    """
    require_columns(records, ["conv_id", "position", "record"], "chat records")
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    depth = max(path.count(".") for path in known_paths) + 1
    record = F.col("record")
    present_paths = F.col("paths")
    turns = F.lit(None)
    for layout in layouts:
        parts = [part.turns(record, present_paths) for part in layout.parts]
        layout_turns = F.flatten(F.array_compact(F.array(*parts))).cast(_TURNS_SCHEMA)
        turns = F.when(F.col("layout") == layout.name, layout_turns).otherwise(turns)
    return (
        records.select(
            "conv_id", "position", F.try_parse_json("record").alias("record")
        )
        .withColumn(
            "paths",
            F.array_intersect(F.lit(known_paths), extract_field_paths(record, depth)),
        )
        .withColumn("fingerprint", F.sha2(F.array_join(present_paths, ","), 256))
        .withColumn(
            "layout",
            _map_lookup(F.col("fingerprint"), _layout_names_by_fingerprint(layouts)),
        )
        .select("conv_id", "position", "fingerprint", "layout", turns.alias("turns"))
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Explode records into one (conv_id, position, part, role, text) row per turn.

    `part` is the turn's index within its record. A null role or text becomes an empty string.
    A record without turns, such as one with an unknown layout, produces one row with null part,
    role and text, so that no record is silently dropped.
    """
    exploded_df = detect_layouts(records, layouts).select(
        "conv_id", "position", F.posexplode_outer("turns").alias("part", "turn")
    )
    return exploded_df.select("conv_id", "position", "part", "turn.*")
