"""Reading years out of value-column headers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = re.compile(r"[0-9]{4}")


def header_year(header: str) -> int | None:
    """The first run of four ASCII digits in a header, or None when there is none."""
    m = _YEAR.search(header)
    return int(m.group(0)) if m else None


def year_of_header(header: Column | str) -> Column:
    """Column version of :func:`header_year`; NULL when the header holds no year."""
    c = F.col(header) if isinstance(header, str) else header
    digits = F.regexp_extract(c, r"([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))
