"""Turning chat data of many layouts into one training format."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: The rest of a control string behind its opening ``<`` or ``[``.
_CONTROL = r"(?:\|\w+\|>|/?(?:s|bos|eos|pad|unk)>|/?SYS>>|/?INST\])"


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """Dotted paths of all leaf fields; an array adds ``[]`` to its path."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if isinstance(schema, T.StructType):
        dot = f"{prefix}." if prefix else ""
        return set().union(*(field_paths(f.dataType, f"{dot}{f.name}") for f in schema.fields))
    return {prefix}


def paths_fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """How one layout maps to turns.

    paths   the fields that make up the layout.
    turns   SQL for the array of ``struct<role, text>`` a row holds.
    order   for layouts with one turn per row: the column that orders turns.
    """

    paths: frozenset[str]
    turns: str
    order: str | None = None

    @property
    def fingerprint(self) -> str:
        return paths_fingerprint(self.paths)


def _layout(*paths: str, turns: str, order: str | None = None) -> Layout:
    return Layout(frozenset(paths), turns, order)


LAYOUTS = (
    _layout(
        "messages[].role",
        "messages[].content",
        turns="transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ),
    _layout(
        "conversations[].from",
        "conversations[].value",
        turns="""transform(conversations, m -> struct(
            CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role,
            m.value AS text))""",
    ),
    _layout("turn", "role", "text", turns="array(struct(role, text))", order="turn"),
    _layout(
        "instruction",
        "input",
        "output",
        turns="""array(
            struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text),
            struct('assistant' AS role, output AS text))""",
    ),
    _layout(
        "instruction",
        "output",
        turns="array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))",
    ),
    _layout(
        "prompt",
        "response",
        turns="array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))",
    ),
    _layout(
        "prompt",
        "completion",
        turns="array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))",
    ),
)


def find_layouts(schema: T.StructType) -> list[Layout]:
    """The layouts whose fingerprints the schema's fields have.

    Fields that no layout part names are ignored, so extra columns do no
    harm. A layout that is part of another one that fits isn't listed.
    """
    paths = field_paths(schema)
    known = {layout.fingerprint: layout for layout in LAYOUTS}
    found = [known[f] for layout in LAYOUTS if (f := paths_fingerprint(paths & layout.paths)) in known]
    fitting = [x for x in dict.fromkeys(found) if not any(x.paths < other.paths for other in found)]
    if not fitting:
        raise ValueError(f"no known chat layout among the fields {sorted(paths)}")
    return fitting


def _turns(layout: Layout) -> Column:
    return F.transform(
        F.coalesce(F.expr(layout.turns), F.array().cast("array<struct<role: string, text: string>>")),
        lambda t: F.struct(
            F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")
        ),
    )


def _gathered(rows: DataFrame, key: str, layout: Layout) -> DataFrame:
    """Chats with one turn per row."""
    rows = rows.select(F.col(key), F.struct(F.col(layout.order).alias("place"), _turns(layout)[0].alias("turn")).alias("row"))
    gathered = rows.groupBy(key).agg(F.array_sort(F.collect_list("row")).alias("rows"))
    nulls_first = F.concat(
        F.filter("rows", lambda r: r.place.isNull()), F.filter("rows", lambda r: r.place.isNotNull())
    )
    return gathered.select(key, F.transform(nulls_first, lambda r: r.turn).alias("turns"))


def _chosen(layouts: list[Layout]) -> Column:
    """The place in ``layouts`` of the one that a row uses.

    That is the first with all its fields filled, else the first with any.
    """

    def filled(layout: Layout) -> list[Column]:
        return [F.col(f"`{name}`").isNotNull() for name in sorted({re.split(r"[\[.]", p)[0] for p in layout.paths})]

    nothing = F.raise_error(F.lit("a row fills no field of any known chat layout"))
    choices = [F.when(reduce(join, filled(x)), i) for join in (and_, or_) for i, x in enumerate(layouts)]
    return F.coalesce(*choices, nothing.cast("int"))


def canonical_turns(chats: DataFrame, key: str) -> DataFrame:
    """Bring chats of any known layout to ``key, turns``.

    ``turns`` is an array of ``struct<role, text>`` in order. Null roles and
    texts become empty, and a null list of messages has no turns. With one
    turn per row, rows are gathered by ``key`` and sorted by turn number
    (null first), then role, then text; repeated rows are repeated turns.
    Otherwise each row is a chat, whether or not its key is unique.

    A table may mix several layouts, each with its own columns. Every row is
    then read by the layout whose fields it fills, and a row that fills none
    fails the job.
    """
    layouts = find_layouts(chats.schema)
    if len(layouts) > 1:
        chats = chats.withColumn("_layout", _chosen(layouts))
    parts = []
    for i, layout in enumerate(layouts):
        rows = chats.where(F.col("_layout") == i) if len(layouts) > 1 else chats
        parts.append(_gathered(rows, key, layout) if layout.order else rows.select(key, _turns(layout).alias("turns")))
    return reduce(DataFrame.union, parts)


def escape(text: Column) -> Column:
    """Put a backslash behind the opening sign of every control string."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*{_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    """Exactly undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{_CONTROL})", "$1")


def format_chats(chats: DataFrame, key: str) -> DataFrame:
    """Write chats in the training format.

    Returns ``key, formatted, pieces``. ``pieces`` is ``formatted`` cut into
    ``struct<text, loss>``; ``loss`` marks the assistant's texts, on which a
    model is trained. Control strings inside roles and texts are escaped, so
    nothing a user types can end a turn.
    """

    def written(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            piece(F.concat(F.lit(START), escape(turn.role), F.lit(MIDDLE)), F.lit(False)),
            piece(escape(turn.text), turn.role == "assistant"),
            piece(F.lit(END), F.lit(False)),
        )

    pieces = canonical_turns(chats, key).select(key, F.flatten(F.transform("turns", written)).alias("pieces"))
    return pieces.select(key, F.array_join("pieces.text", "").alias("formatted"), "pieces")


def parse_formatted(formatted: Column) -> Column:
    """Read the turns back from the training format."""
    chunks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda chunk, i: i > 0)

    def turn(chunk: Column) -> Column:
        return F.struct(
            unescape(F.substring_index(chunk, MIDDLE, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(chunk, MIDDLE, -1), END, 1)).alias("text"),
        )

    return F.transform(chunks, turn)


def loss_text(pieces: Column) -> Column:
    """All text that the loss covers, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p.loss), lambda p: unescape(p.text)), "")
