"""Leaked credentials: what fixed formats find, and what is written like them.

Assignments to names such as ``password``, access key ids and long hexadecimal
strings are found by their format.  From these labelled credentials a
probabilistic automaton per kind learns how they are written, and another learns
ordinary strings.  Every other string with letters and digits is then scored by how
much likelier a credential's automaton makes it.  Strings of digits or letters alone
are left to the formats: they are card numbers and words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.automata import Automaton, learned
from tradeflow.llm.spans import Span, outside, sha256, written
from tradeflow.llm.stored import stored

KINDS = ("assign", "access", "hex")
ASSIGN, ACCESS, HEX = range(3)
ORDINARY = 3

TRAINING_STRINGS = 1000
"""Each automaton learns from so many different strings at most, chosen by their hash."""
LEAST_STRINGS = 20
LEAST_LENGTH, LONG, MOST_SYMBOLS = 6, 16, 64
SCORE_PER_SYMBOL = 0.5
"""A credential is at least e^0.5 times likelier per character than an ordinary string."""

REDACTED = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]++")
_HEX = re.compile(r"[0-9a-f]{24,}+")
_SIGNS = "+/_.=-"
# Strings of any length that a credential may have, if they mix letters and digits, and other long strings.
_STRING = re.compile(
    rf"(?<![A-Za-z0-9{_SIGNS}])(?:(?=[A-Za-z{_SIGNS}]*+[0-9])(?=[0-9{_SIGNS}]*+[A-Za-z])[A-Za-z0-9{_SIGNS}]{{{LEAST_LENGTH},}}+"
    rf"|[A-Za-z0-9{_SIGNS}]{{{LONG},}}+)"
)
# Digits, letters up to f and other letters, by case; signs stand for themselves.
_SYMBOLS = str.maketrans(
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "9" * 10 + "a" * 6 + "z" * 20 + "A" * 6 + "Z" * 20
)
_ALPHABET = 11


def leaked_secrets(documents: DataFrame) -> DataFrame:
    """Find credentials in ``documents`` (doc_id, text).

    Returns one row per input row: ``doc_id``; ``n_assign``, ``n_access`` and
    ``n_hex``, the finds by format; ``base_sha256``, a hash of their places;
    ``spans``, all places including those found by likelihood, as kind:start:end
    in code points, ordered by start and kind; and ``n_by_likelihood``.

    A null text is empty.  Rows without a doc_id are left out.  A kind with fewer
    than 20 different examples finds nothing beyond its format.
    """
    scanned = _scanned(documents.where("doc_id is not null"))
    return scanned.mapInArrow(
        _scored(_automata(scanned)),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_by_likelihood long",
    )


def without_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every credential in column text replaced by ``[secret]``.

    All rows and columns stay; only texts that hold a credential change.
    """
    machines = _automata(_scanned(documents))
    place = documents.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redacted(text.as_py(), machines) if text.is_valid else None for text in batch.column(place)]
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return documents.mapInArrow(redact, documents.schema)


def redacted(text: str, machines: dict[int, Automaton]) -> str:
    base, _ = fixed_formats(text)
    spans = [(start, end) for _, start, end in base]
    spans += [m.span() for m in outside(_STRING.finditer(text), spans) if likeliest(m[0], machines) is not None]
    parts, end = [], 0
    for start, stop in sorted(spans):
        if start >= end:
            parts += [text[end:start], REDACTED]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def _scanned(documents: DataFrame) -> DataFrame:
    """The finds by format and the other strings to score of each text."""
    return stored(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _scan,
            "doc_id long, base array<struct<kind: int, start: int, end: int>>, "
            "strings array<struct<kind: int, start: int, string: string>>",
        ),
        "secrets-scanned",
    )


def _automata(scanned: DataFrame) -> dict[int, Automaton]:
    strings = scanned.select(F.explode("strings").alias("s")).select("s.kind", F.substring("s.string", 1, MOST_SYMBOLS).alias("string"))
    machines = {}
    for kind in range(ORDINARY + 1):
        examples = (
            strings.where(F.col("kind") == kind).select("string").distinct()
            .orderBy(F.xxhash64("string"), "string").limit(TRAINING_STRINGS).collect()
        )
        if len(examples) >= LEAST_STRINGS or kind == ORDINARY:
            machines[kind] = learned(row["string"].translate(_SYMBOLS) for row in examples)
    return machines


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = pa.int32()
    base_type = pa.list_(pa.struct([("kind", number), ("start", number), ("end", number)]))
    string_type = pa.list_(pa.struct([("kind", number), ("start", number), ("string", pa.string())]))
    for batch in batches:
        bases, strings = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base, examples = fixed_formats(text)
            bases.append([dict(zip(("kind", "start", "end"), span)) for span in base])
            taken = [(start, end) for _, start, end in base]
            others = [(ORDINARY, m.start(), m[0]) for m in outside(_STRING.finditer(text), taken)]
            strings.append([dict(zip(("kind", "start", "string"), item)) for item in examples + others])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(bases, base_type), pa.array(strings, string_type)],
            ["doc_id", "base", "strings"],
        )


def fixed_formats(text: str) -> tuple[list[Span], list[tuple[int, int, str]]]:
    """Credentials in their usual formats, by start and kind, and the strings themselves.

    Within a kind, finds are the leftmost that don't overlap; those that are too
    short are dropped.
    """
    found = [(ASSIGN, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(ACCESS, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(HEX, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    found.sort(key=lambda item: (item[1], item[0]))
    return [item[:3] for item in found], [(kind, start, string) for kind, start, _, string in found]


def likeliest(string: str, machines: dict[int, Automaton]) -> int | None:
    """The kind of credential that ``string`` is written like, if any."""
    if string.isalpha() or not any(map(str.isdigit, string)) or not any(map(str.isalpha, string)):
        return None
    symbols = string.translate(_SYMBOLS)
    ends = len(symbols) < MOST_SYMBOLS  # where examples are cut
    scores = {kind: machine.log_likelihood(symbols, _ALPHABET, ends) for kind, machine in machines.items()}
    least = scores.pop(ORDINARY) + SCORE_PER_SYMBOL * len(symbols)
    best = max(scores, key=lambda kind: (scores[kind], kind), default=None)
    return best if best is not None and scores[best] >= least else None


def _scored(machines: dict[int, Automaton]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_by_likelihood"]
        types = [pa.int64()] * 4 + [pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                base = [(span["kind"], span["start"], span["end"]) for span in row["base"]]
                added = [
                    (kind, item["start"], item["start"] + len(item["string"]))
                    for item in row["strings"]
                    if item["kind"] == ORDINARY and (kind := likeliest(item["string"], machines)) is not None
                ]
                spans = sorted(base + added, key=lambda span: (span[1], span[0]))
                counts = [sum(kind == span[0] for span in base) for kind in range(len(KINDS))]
                rows.append((row["doc_id"], *counts, sha256(written(base, KINDS)), written(spans, KINDS), len(added)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return score
