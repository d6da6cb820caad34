"""Rendering turns as training text with a loss mask, and reading both back, in built-ins only."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.documents import null_to_empty
from basketry.validation import require_columns, require_positive

_MARKER_PATTERN = re.compile(r"\[[^\[\]<>\\]+\]|<[^\[\]<>\\]+>")
_BYTE_ORDER_MARK = b"\0\0\xfe\xff"


def _default_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open and close each role's turns.

    Any other role is spelled out between the first two of the markers in `other`, and its turn
    ends with the third. Inside texts, a backslash is doubled and a control string gets one after
    its first character, so no text can pose as a turn and every text can be restored.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_default_markers)
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")

    def __post_init__(self):
        controls = self.controls
        if len(set(controls)) < len(controls) or not all(
            map(_MARKER_PATTERN.fullmatch, controls)
        ):
            raise ValueError(
                "markers must be distinct, and each of the form [name] or <name>"
            )

    @property
    def controls(self) -> list[str]:
        return [
            marker for group in (*self.markers.values(), self.other) for marker in group
        ]

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        opening = F.concat(
            F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
        )
        for name, (marker, _) in self.markers.items():
            opening = F.when(role == name, marker).otherwise(opening)
        return opening

    def closing(self, role: Column) -> Column:
        closing = F.lit(self.other[2])
        for name, (_, marker) in self.markers.items():
            closing = F.when(role == name, marker).otherwise(closing)
        return closing

    def read_turns(self, formatted: Column) -> Column:
        """The array of (role, text) that a formatted conversation was made from."""

        def turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        def after(piece: Column, marker: str) -> Column:
            return F.substring_index(piece, marker, -1)

        def read(piece: Column) -> Column:
            name = after(F.substring_index(piece, self.other[1], 1), self.other[0])
            result = turn(self.unescape(name), after(piece, self.other[1]))
            for role, (marker, _) in self.markers.items():
                text = F.substr(piece, F.lit(len(marker) + 1))
                result = F.when(
                    piece.startswith(marker), turn(F.lit(role), text)
                ).otherwise(result)
            return result

        closings = [closing for _, closing in self.markers.values()] + [self.other[2]]
        pieces = F.split(formatted, "|".join(rf"\Q{closing}\E" for closing in closings))
        return F.transform(F.array_remove(pieces, ""), read)

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """All text under the loss mask, unescaped and joined with nothing between."""

        # With four bytes per code point, a span is found without counting from the start.
        def cut(wide: Column, span: Column) -> Column:
            piece = F.substring(
                wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return self.unescape(
                F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), piece), "UTF-32")
            )

        def pieces(wide: Column) -> Column:
            return F.transform(spans, lambda span: cut(wide, span))

        return F.array_join(_bind_once(F.encode(formatted, "UTF-32"), pieces), "")


def render_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Each canonical turn as a `piece` of text, and the span of it that is under the `loss`."""
    require_columns(turns, ["conv_id", "position", "part", "role", "text"], "turns")
    role = null_to_empty("role")
    marked = turns.select(
        "conv_id",
        "position",
        "part",
        role.alias("role"),
        template.opening(role).alias("opening"),
        template.escape(null_to_empty("text")).alias("body"),
    )
    start = F.length("opening")
    real = F.isnotnull("part")
    span = F.struct(start.alias("start"), (start + F.length("body")).alias("end"))
    return marked.withColumns(
        {
            "piece": F.when(
                real, F.concat("opening", "body", template.closing(F.col("role")))
            ),
            "loss": F.when(real & (F.col("role") == trained_role), span),
        }
    ).drop("opening", "body")


def _concat_turns(rendered: DataFrame, *keys: str) -> DataFrame:
    """The pieces of each group end to end, with their spans moved along."""
    order = [F.asc_nulls_last("position"), "part", "role", "piece"]
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    before = (F.sum(F.length("piece")).over(so_far) - F.length("piece")).cast("int")
    placed = rendered.withColumn("before", before)
    span = F.expr("struct(before + loss.start AS start, before + loss.end AS end)")
    pieces = F.sort_array(F.collect_list(F.struct("before", "piece")))["piece"]
    return placed.groupBy(*keys).agg(
        F.array_join(pieces, "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.isnotnull("loss"), span))).alias(
            "loss_spans"
        ),
        F.count_if(F.isnull("piece")).alias("skipped"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Per conversation: conv_id, `formatted`, `loss_spans` and the number of `skipped` records.

    The spans (start, end) are code points of `formatted`, the end exclusive, and cover exactly the
    texts of `trained_role`. Turns go by position, nulls last, then by part, role and text; repeated
    rows are repeated turns. A null role or text is empty, and null ids form one conversation.
    Records without turns are only counted. There is one shuffle, and since a conversation becomes
    one row, it has to fit one; `format_segments` has no such limit.
    """
    return _concat_turns(render_turns(turns, template, trained_role), "conv_id")


def format_segments(
    turns: DataFrame,
    positions: int,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Like `format_conversations`, but with a row for each `segment` of that many `positions`.

    A conversation of any length is thus spread over the cluster. Its segments, in order and with
    the null one of turns without a position last, add up to its whole text. Turns are never cut,
    those of one position stay together, and spans count from the start of their segment.
    """
    require_positive(positions=positions)
    segment = F.floor(F.col("position") / positions)
    rendered = render_turns(turns, template, trained_role).withColumn(
        "segment", segment
    )
    return _concat_turns(rendered, "conv_id", "segment")
