"""Places found in a text, as (kind, start, end) in code points with the end exclusive."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[int, int, int]


def written(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """kind:start:end of each span, joined by commas."""
    return ",".join(f"{kinds[kind]}:{start}:{end}" for kind, start, end in spans)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def written_column(spans: Column, kinds: Sequence[str]) -> Column:
    """As :func:`written`, for an array of structs with the fields kind, start and end."""
    names = F.lit(list(kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def outside(matches: Iterator[re.Match], taken: Sequence[tuple[int, int]]) -> Iterator[re.Match]:
    """The matches, in order, that overlap none of the sorted ``taken`` (start, end)."""
    place, reach = 0, 0
    for match in matches:
        while place < len(taken) and taken[place][0] < match.end():
            reach = max(reach, taken[place][1])
            place += 1
        if reach <= match.start():
            yield match
