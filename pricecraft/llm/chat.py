"""Chat conversations as training text with a loss mask."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which of them are learned, and who may speak next.

    Every control string starts with ``<|``. ``follows`` gives the roles that may
    come after each role; ``start`` is the state before the first turn.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    line_break: str = "<|n|>"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


def escape(text: Column) -> Column:
    """Put one more backslash into whatever could be read as a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, conversation: str, turn: str, role: str, text: str, template: ChatTemplate | None = None) -> DataFrame:
    """Write each conversation as text segments, each with its loss flag.

    A finite-state machine walks the roles in order of ``turn``: ``first_fault`` is
    the position, from 0, of the first turn that may not stand there, or null if
    the order is valid. Invalid conversations are formatted as they are.

    Returns ``conversation``, ``segments`` (array of ``text`` and ``loss``) and
    ``first_fault``. Joined together, the segments are the training text. A null
    text or role counts as empty. Null turns come first; turns of equal number are
    ordered by role and text, and repeated rows are turns of their own. The whole
    of a conversation is one row, as it is one training text.
    """
    template = template or ChatTemplate()
    row = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    chats = turns.groupBy(F.col(conversation).alias(conversation)).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    allowed = F.array(*[F.struct(F.lit(a).alias("last"), F.lit(b).alias("next")) for a, after in template.follows.items() for b in after])

    def step(state: Column, t: Column) -> Column:
        valid = F.array_contains(allowed, F.struct(state["role"].alias("last"), t["role"].alias("next")))
        fault = F.coalesce(state["fault"], F.when(~valid, state["place"]))
        return F.struct(t["role"].alias("role"), (state["place"] + 1).alias("place"), fault.alias("fault"))

    before = F.struct(F.lit(template.start).alias("role"), F.lit(0).alias("place"), F.lit(None).cast("int").alias("fault"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.begin), F.replace(escape(t["role"]), F.lit("\n"), F.lit(template.line_break)), F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
        )

    return chats.select(
        conversation,
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.aggregate("turns", before, step)["fault"].alias("first_fault"),
    )


def joined_text(segments: str) -> Column:
    """The training text that the segments make."""
    return F.array_join(F.col(segments)["text"], "")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (``role``, ``text``) that a formatted text holds."""
    template = template or ChatTemplate()
    parts = F.split(formatted, _literal(template.begin))
    parts = F.slice(parts, F.lit(2), F.size(parts))

    def turn(part: Column) -> Column:
        head = F.instr(part, "\n")
        role = F.replace(F.left(part, head - 1), F.lit(template.line_break), F.lit("\n"))
        text = F.substr(part, head + 1, F.length(part) - head - len(template.end))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def learned_text(segments: str) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def _literal(text: str) -> str:
    return "\\Q" + text + "\\E"
