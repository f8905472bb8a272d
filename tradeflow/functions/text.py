"""Label cleaning.

Partner labels arrive padded with all kinds of white space (tabs, no-break
spaces, double spaces).  Spark's plain ``trim`` only removes ASCII spaces, so
labels are trimmed of an explicit character set instead; trimming a set of
characters is a plain scan, with no regular expression per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a label is stripped of, in code-point order: the Unicode
# White_Space characters plus the information separators U+001C..U+001F,
# which is exactly the set Python's str.isspace() accepts.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The label of the sheet's aggregate line, after stripping; case-sensitive.
AGGREGATE_LABEL = "World"


def strip_space(column: Column | str) -> Column:
    """Remove leading and trailing white space; inner spaces and case stay."""
    c = F.col(column) if isinstance(column, str) else column
    return F.trim(c, F.lit(WHITE_SPACE))


def is_aggregate(partner: Column | str, label: str = AGGREGATE_LABEL) -> Column:
    """True for the sheet's aggregate line, never NULL (a NULL label is not one).

    The substring test runs first and settles almost every row without
    trimming.
    """
    c = F.col(partner) if isinstance(partner, str) else partner
    return F.coalesce(c.contains(label) & (strip_space(c) == F.lit(label)), F.lit(False))
