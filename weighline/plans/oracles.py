"""Reference SQL of the reports, kept as ``sql/<report>.sql`` beside this module.

Each file is a DuckDB query over views named after the tables. It restates a
report from its definition (the agreement reports as the literal pair join)
and runs as of the same history clock as the folder runs of
:mod:`weighline.plans.landed`, so the two can be compared row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> reference SQL text."""
    folder = resources.files("weighline.plans") / "sql"
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
