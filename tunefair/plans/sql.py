"""DuckDB statements that state what a query returns, over the input tables
registered as views under their own names. Tests run them next to the Spark
jobs and compare the rows.

Each statement is the file ``<query>.sql`` in this folder. A statement over
the cleaned catalog starts ``WITH {catalog_chain}``, which names the chain's
stages (labels, tracks, features, catalog, prepared, split) as common table
expressions; the chain itself is ``catalog_chain.sql``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).resolve().parent


@cache
def _read(name: str) -> str | None:
    path = HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def equivalent_sql(name: str) -> str | None:
    """The DuckDB statement for query ``name``, or None when its result
    cannot be stated exactly (models, estimates)."""
    text = _read(name)
    if text is None:
        return None
    if "{catalog_chain}" in text:
        text = text.replace("{catalog_chain}", _read("catalog_chain"))
    return text
