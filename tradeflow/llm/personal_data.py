"""Personal data in texts: what fixed formats find, and what stands in the same contexts.

E-mail and IP addresses, card and phone numbers in their usual formats are the
seeds.  The words around them are patterns, and each pattern points at everything
that looks like an identifier beside it.  Patterns are scored by the identifiers
that they are known to surround, and identifiers by their patterns, in turns.
What stands in a pattern of high confidence is then taken for personal data, even
if its format alone would not show it: an address without a domain ending, a
number with a wrong check digit or without its country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.spans import Span, outside, sha256, written, written_column
from tradeflow.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

ROUNDS = 2
LEAST_SEEDS = 5
"""A pattern needs so many different identifiers of a kind around it."""
CONFIDENCE = 0.8
IDENTIFIER = "<identifier>"
"""Stands for a neighbouring identifier in a pattern."""
CONTEXT_WORDS = 2

# No pattern starts within a run of its own first characters, so that long runs take linear time.
_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_FOUR_PARTS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Looser forms: an address with any name or domain, and six or more digits.
_ANY_ADDRESS = re.compile(r"(?<![^\s@,;<>()\"'])[^\s@,;<>()\"']++@[^\s@,;<>()\"']++")
_ANY_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ().:-]{0,2}[0-9]){5,}+")

_SPAN = "struct<kind: int, start: int, end: int>"
_MENTION = "struct<kinds: int, known: int, start: int, end: int, instance: long, patterns: array<long>>"


def personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in ``documents`` (doc_id, text).

    Returns one row per input row: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``
    and ``n_phone``, the finds in the usual formats; ``base_sha256``, a hash of
    their places; ``spans``, all places including those found by context, as
    kind:start:end in code points, ordered by kind and start; and ``n_by_context``.

    A null text is empty.  Rows without a doc_id are left out.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null"
    )
    scanned = stored(
        documents.mapInArrow(
            _scan,
            "doc_id long, text_key long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
            f"base array<{_SPAN}>, mentions array<{_MENTION}>",
        ),
        "personal-data-scanned",
    )
    mentions = scanned.select("doc_id", "text_key", F.explode("mentions").alias("m")).select("doc_id", "text_key", "m.*")
    added = (
        mentions.where("known < 0")
        .withColumn("pattern", F.explode("patterns"))
        .join(_confident_patterns(mentions), "pattern")
        .where(F.getbit("kinds", "kind") == 1)
        .groupBy("doc_id", "text_key", "start", "end")
        .agg(F.max(F.struct("confidence", -F.col("kind"), "kind"))["kind"].alias("kind"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    )
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>"))))
    return scanned.join(added, ["doc_id", "text_key"], "left").select(
        "doc_id",
        *(f"n_{kind}" for kind in KINDS),
        "base_sha256",
        written_column(spans, KINDS).alias("spans"),
        F.coalesce(F.size("added"), F.lit(0)).cast("long").alias("n_by_context"),
    )


def _confident_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns that surround one kind of identifier: pattern, kind, confidence."""
    edges = stored(
        mentions.select(F.explode("patterns").alias("pattern"), "instance", "kinds", "known").distinct(),
        "personal-data-graph",
    )
    seeds = edges.where("known >= 0").select("instance", F.col("known").alias("kind"), F.lit(1.0).alias("belief"))
    beliefs = seeds.distinct()
    sizes = edges.groupBy("pattern").agg(F.countDistinct("instance").alias("instances"))
    for turn in range(ROUNDS):
        support = (
            edges.select("pattern", "instance").distinct()
            .join(beliefs, "instance")
            .groupBy("pattern", "kind")
            .agg(F.sum("belief").alias("support"))
            .where(f"support >= {LEAST_SEEDS}")
        )
        patterns = support.join(sizes, "pattern").select(
            "pattern", "kind", (F.col("support") / F.col("instances")).alias("confidence")
        )
        patterns = stored(patterns, "personal-data-patterns")
        believed = (
            edges.where("known < 0")
            .join(patterns, "pattern")
            .where(F.getbit("kinds", "kind") == 1)
            .groupBy("instance", "kind")
            .agg(F.max("confidence").alias("belief"))
        )
        beliefs = seeds.union(believed).groupBy("instance", "kind").agg(F.max("belief").alias("belief"))
    return patterns.where(f"confidence >= {CONFIDENCE}")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 5 + [
        pa.string(),
        pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])),
        pa.list_(
            pa.struct(
                [("kinds", pa.int32()), ("known", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                 ("instance", pa.int64()), ("patterns", pa.list_(pa.int64()))]
            )
        ),
    ]
    names = ["text_key", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "mentions"]
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base = fixed_formats(text)
            counts = [sum(kind == span[0] for span in base) for kind in range(len(KINDS))]
            spans = [dict(zip(("kind", "start", "end"), span)) for span in base]
            rows.append((_hash(text), *counts, sha256(written(base, KINDS)), spans, _mentions(text, base)))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        if columns:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])


def fixed_formats(text: str) -> list[Span]:
    """Personal data in its usual formats, by kind and start.

    Within a kind, finds are the leftmost that don't overlap; one that fails its
    check (parts up to 255, check digit, number of digits) is dropped.
    """
    spans = []
    end = 0
    for match in _AT_DOMAIN.finditer(text):
        before = text[max(end, text.rfind("@", end, match.start()) + 1) : match.start()]
        name = len(before) - len(before.rstrip(_LOCAL))
        if name:
            spans.append((EMAIL, match.start() - name, match.end()))
            end = match.end()
    for match in _FOUR_PARTS.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            spans.append((IP, *match.span()))
    for match in _DIGITS.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((CARD, *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            spans.append((PHONE, *match.span()))
    return spans


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(digit), 10)) for digit in even)) % 10 == 0


def _mentions(text: str, base: list[Span]) -> list[dict]:
    """Known identifiers, and whatever else may be one, with the words around them."""
    found = [(1 << kind, kind, start, end) for kind, start, end in base]
    taken = sorted((start, end) for _, start, end in base)
    found += [(1 << EMAIL, -1, *match.span()) for match in outside(_ANY_ADDRESS.finditer(text), taken)]
    for match in outside(_ANY_NUMBER.finditer(text), taken):
        digits = len(_NOT_DIGIT.sub("", match[0]))
        kinds = (12 <= digits <= 19) << CARD | (digits <= 15) << PHONE | (match[0].count(".") == 3) << IP
        if kinds:
            found.append((kinds, -1, *match.span()))
    starts, ends = sorted(mention[2] for mention in found), sorted(mention[3] for mention in found)
    mentions = []
    for kinds, known, start, end in found:
        # The context ends at the next identifier on either side, so that no part of a text is read over and over.
        last, following = bisect_right(ends, start), bisect_left(starts, end)
        before = text[ends[last - 1] if last else 0 : start].rsplit(None, CONTEXT_WORDS)[-CONTEXT_WORDS:]
        after = text[end : starts[following] if following < len(starts) else None].split(None, CONTEXT_WORDS)[:CONTEXT_WORDS]
        if last and len(before) < CONTEXT_WORDS:
            before = [IDENTIFIER, *before]
        if following < len(starts) and len(after) < CONTEXT_WORDS:
            after = [*after, IDENTIFIER]
        patterns = [
            _hash(" ".join(words).lower())
            for words in ([*before, "_"], ["_", *after])
            if len(words) > CONTEXT_WORDS
        ]
        mentions.append(
            {"kinds": kinds, "known": known, "start": start, "end": end,
             "instance": _hash(text[start:end]), "patterns": patterns}
        )
    return mentions


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)
