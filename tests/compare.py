"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def differences(spark_rows, duck_rows, digits: int = 6, show: int = 5) -> list[str]:
    """Rows found on one side only, rendered for an assertion message."""
    a, b = normalized(spark_rows, digits), normalized(duck_rows, digits)
    only_a, only_b = a - b, b - a
    out = []
    for r in list(only_a.elements())[:show]:
        out.append(f"spark only: {r}")
    for r in list(only_b.elements())[:show]:
        out.append(f"duckdb only: {r}")
    if only_a or only_b:
        out.insert(0, f"{sum(only_a.values())} spark-only and {sum(only_b.values())} duckdb-only of {sum(a.values())}/{sum(b.values())} rows")
    return out
