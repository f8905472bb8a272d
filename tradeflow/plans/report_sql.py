"""DuckDB statements that state what a report returns, kept beside the reports.

Each ``<query>.sql`` file in this package is a query over the landed tables
registered as views under their own names, and over the tables that
``sheets/opening.sql`` derives from the two sheets.  They document the
expected result in plain SQL and serve as an independent check of the Spark
plans.
"""

from __future__ import annotations

import re
from importlib import resources


def report_sql(name: str) -> str:
    """The SQL text of one report."""
    folder = resources.files(__package__)
    opening, query = (
        folder.joinpath(path).read_text(encoding="utf-8") for path in ("sheets/opening.sql", f"{name}.sql")
    )
    # A query's own WITH continues the opening's.
    return opening + re.sub("^WITH ", ", ", query, count=1, flags=re.MULTILINE)


def available() -> list[str]:
    """Names of all reports that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
