"""Conversations as single strings with control marks, for fine-tuning chat models.

Neighbouring turns of one role become one message.  Only the texts of trained roles
count towards the loss.  Strings inside texts that look like control marks are
escaped, so that nobody can fake a turn, and :func:`turns_of` reads the turns back.
Everything here is built from Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """The control marks: ``start`` role ``message`` text (``again`` text)... ``end``.

    ``reserved`` holds further control strings of the tokenizer in use.  Inside texts
    they are escaped like the marks.  The first character of a control string must
    not occur again in any control string.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    again: str = "<|and|>"
    end: str = "<|end|>"
    reserved: Collection[str] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        firsts = {mark[:1] for mark in self._controls()}
        if "" in firsts or "\\" in firsts or any(firsts & set(mark[1:]) for mark in self._controls()):
            raise ValueError("a control string is empty, starts with a backslash or holds the start of another")

    def _controls(self) -> list[str]:
        return [self.start, self.message, self.again, self.end, *self.reserved]

    def _openings(self, backslashes: str) -> str:
        """A pattern of the first characters of control strings that hold so many backslashes behind them."""
        return "|".join(rf"{quoted(c[0])}(?={backslashes}{quoted(c[1:])})" for c in self._controls())

    def escaped(self, text: Column) -> Column:
        """Put a backslash, or one more, behind the first character of each control string."""
        return F.regexp_replace(text, f"({self._openings(r'\\*')})", r"$1\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._openings(r'\\+')})\\", "$1")


def quoted(text: str) -> str:
    """``text`` as a pattern that matches just itself."""
    return re.sub(r"([^\w\s<>/])", r"\\\1", text)


def formatted_chats(
    conversations: DataFrame, template: Template = Template(), trained: Collection[str] = ("assistant",)
) -> DataFrame:
    """Write each conversation as one string.

    ``conversations`` has the columns conv_id, turn, role and text; others are
    ignored.  Turns are taken in order of ``turn``, nulls first, then of role and
    text, and repeated rows are repeated turns.  A null role or text counts as empty,
    and the rows without a ``conv_id`` as one conversation.

    Returns ``conv_id``, the string ``formatted``, and the ``segments`` that it is
    made of, each with its ``text`` and whether the model is ``trained`` on it.  A
    conversation becomes a single value and so has to fit in an executor's memory.
    """
    role, text = (template.escaped(F.coalesce(name, F.lit(""))).alias(name) for name in ("role", "text"))
    collected = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns")
    )
    first = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )

    def message(begin: Column, number: Column) -> Column:
        length = F.coalesce(F.get("first", number + 1), F.size("turns")) - begin
        return F.struct(F.get("turns", begin)["role"].alias("role"), F.slice("turns", begin + 1, length)["text"].alias("texts"))

    def segment(text: Column | str, counts: Column | bool = False) -> Column:
        text, counts = (value if isinstance(value, Column) else F.lit(value) for value in (text, counts))
        return F.struct(text.alias("text"), counts.alias("trained"))

    def written(message: Column) -> Column:
        counts = message["role"].isin(*trained)
        opening = F.concat(F.lit(template.start), message["role"], F.lit(template.message))
        texts = F.transform(
            message["texts"],
            lambda text, i: F.array(segment(F.when(i == 0, opening).otherwise(template.again)), segment(text, counts)),
        )
        return F.concat(F.flatten(texts), F.array(segment(template.end)))

    return (
        collected.withColumn("first", first)
        .withColumn("messages", F.transform("first", message))
        .withColumn("segments", F.flatten(F.transform("messages", written)))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def turns_of(formatted: Column | str, template: Template = Template()) -> Column:
    """Read the turns back from a formatted conversation, as an array of role and text."""

    def turns(message: Column) -> Column:
        parts = F.split(F.replace(message, F.lit(template.end), F.lit("")), quoted(template.message))
        role = template.unescaped(parts[0]).alias("role")
        texts = F.split(parts[1], quoted(template.again))
        return F.transform(texts, lambda text: F.struct(role, template.unescaped(text).alias("text")))

    messages = F.filter(F.split(formatted, quoted(template.start)), lambda message: message != "")
    return F.flatten(F.transform(messages, turns))


def trained_text(segments: Column | str, template: Template = Template()) -> Column:
    """All text that counts towards the loss, without escapes, joined."""
    counting = F.filter(segments, lambda segment: segment["trained"])
    return F.array_join(F.transform(counting, lambda segment: template.unescaped(segment["text"])), "")
