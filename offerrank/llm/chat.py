"""Conversations as training text, with the place of every turn found by rendering.

A chat template is any function from a list of turns to a string. Nothing else is asked of
it: successive prefixes of a conversation are rendered, and what a turn adds to the output
is its span. A template that changes earlier output when a turn is added rewrites history;
such conversations are marked, because a loss mask over them would not fit what the model
sees turn by turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

Turn = dict[str, str]
Template = Callable[[list[Turn]], str]

#: Stand in for a text to see where a template puts it; private-use characters.
_PROBES = ("", "")
_MARKED_TURN = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>\n((?:[^\\|]|\\.)*)<\|end\|>\n", re.DOTALL)


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("|", "\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """Each turn between ``<|role|>`` and ``<|end|>``; in roles and texts every ``|`` is escaped."""
    return "".join(f"<|{escaped(t['role'])}|>\n{escaped(t['text'])}<|end|>\n" for t in turns)


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    return [{"role": unescaped(role), "text": unescaped(text)} for role, text in _MARKED_TURN.findall(formatted)]


def located(turns: list[Turn], template: Template, learn: str) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], bool]:
    """The output, the span of each turn, the spans of the texts of role ``learn``, and whether history was rewritten.

    A text's span starts where the template puts a probe in its place, and is as long as the
    text makes the output longer than an empty text does.
    """
    output, spans, learned = template([]), [], []
    for i, turn in enumerate(turns):
        longer = template(turns[: i + 1])
        if not longer.startswith(output):
            return template(turns), [], [], True
        spans.append((len(output), len(longer)))
        if turn["role"] == learn:
            before = turns[:i]
            probe = next(p for p in _PROBES if p not in longer)
            start = template([*before, turn | {"text": probe}]).find(probe, len(output))
            size = len(longer) - len(template([*before, turn | {"text": ""}]))
            if start < 0 or size < 0:
                return template(turns), [], [], True
            learned.append((start, start + size))
        output = longer
    return output, spans, learned, False


_SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_FORMATTED = T.StructType(
    [T.StructField("formatted", T.StringType()), T.StructField("turn_spans", _SPAN), T.StructField("loss_spans", _SPAN), T.StructField("rewrites_history", T.BooleanType())]
)


def format_conversations(
    rows: DataFrame, template: Template = marked_turns, learn: str = "assistant", id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``turn_spans``, ``loss_spans``, ``rewrites_history``.

    Rows are ordered by turn, then role and text; a null turn comes first, and repeated rows
    are repeated turns. Null roles and texts are empty. Rows with a null id form one
    conversation. Spans count characters of ``formatted``. Where the template rewrites
    history there are no spans, so nothing is learned from by mistake. A conversation is one
    training text and is rendered in one task, once per prefix.
    """

    @arrow_udf(_FORMATTED)
    def render(conversations: pa.Array) -> pa.Array:
        out = []
        for turns in conversations.to_pylist():
            turns = [{"role": t["role"], "text": t["text"]} for t in turns]
            formatted, spans, learned, rewritten = located(turns, template, learn)
            as_rows = lambda pairs: [{"start": a, "end": b} for a, b in pairs]
            out.append({"formatted": formatted, "turn_spans": as_rows(spans), "loss_spans": as_rows(learned), "rewrites_history": rewritten})
        return pa.array(out, _ARROW)

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    grouped = rows.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", render("turns").alias("out")).select("conv_id", "out.*")


_ARROW = pa.struct(
    [("formatted", pa.string())]
    + [(name, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))) for name in ("turn_spans", "loss_spans")]
    + [("rewrites_history", pa.bool_())]
)
