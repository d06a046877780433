"""Chat transcripts as training text, from a declarative template.

A finite-state machine over the roles checks the order of the turns. The
template names the marks around a turn, the roles whose text the model should
learn, and control strings that must never appear inside a text. Those are
escaped in a way that can be undone, so the turns can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, learned roles and allowed successions of a chat format.

    ``follows`` maps a role to the roles that may come next; the empty string
    stands for the start. ``ends`` are the roles a transcript may end with.
    """

    begin: str = "<|im_start|>"
    between: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)


CHAT_TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    r"""Double every backslash and put ``\.`` behind the first character of a control string."""
    strings = (template.begin, template.between, template.end, *template.controls)
    heads = "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in strings)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({heads})", r"$1\\.")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(?:(\\)|\.)", "$1")


def _valid(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine; the state is the last role, or null once a turn was out of order."""
    def step(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.follows.items():
            allowed = allowed | ((state == before) & role.isin(*after))
        return F.when(allowed, role)
    return F.coalesce(F.aggregate(roles, F.lit(""), step).isin(*template.ends), F.lit(False))


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """One row for each conversation: ``conv_id, valid, segments, formatted``.

    ``turns`` holds ``conv_id, turn, role, text``. Turns are taken in the order
    of ``turn``, ties by role and text, nulls first; repeated rows are repeated
    turns. Null roles and texts count as empty. ``segments`` are the pieces of
    ``formatted`` in order, each with ``loss``, true where the model should
    learn. ``valid`` tells whether the order of roles is one the template
    allows; conversations that break it are formatted all the same. Rows
    without a ``conv_id`` form one conversation without an id.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))))

    def segments(turn: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.begin), escape(turn["role"], template), F.lit(template.between))
        return F.array(
            part(head, F.lit(False)),
            part(escape(turn["text"], template), turn["role"].isin(*template.learned)),
            part(F.lit(template.end), F.lit(False)))

    return (
        turns.groupBy("conv_id").agg(ordered.alias("turns"))
        .select("conv_id", _valid(F.col("turns.role"), template).alias("valid"),
                F.flatten(F.transform("turns", segments)).alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_turns(formatted: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    def turn(piece: Column) -> Column:
        halves = F.split(piece, re.escape(template.between), 2)
        text = F.split(halves[1], re.escape(template.end), 2)[0]
        return F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text"))
    pieces = F.split(formatted, re.escape(template.begin), -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
