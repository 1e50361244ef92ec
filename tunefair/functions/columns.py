"""Built-in column expressions; none of them leaves the JVM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunefair.schemas import GENDER_CODES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(date: str | Column) -> Column:
    """Text before the first '-' of a release date; no date parsing.

    '1999-03-07', '1999-03' and '1999' give '1999', '' stays '' and NULL stays NULL.
    """
    return F.substring_index(_col(date), "-", 1)


def whole_number(text: str | Column) -> Column:
    """Text of digits only as an INT ('0000' is 0); anything else is NULL."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def encode_category(c: str | Column, mapping: Mapping[str, int]) -> Column:
    """Exact-match encoding; values outside the mapping become NULL."""
    c = _col(c)
    out = None
    for value, code in mapping.items():
        out = F.when(c == value, F.lit(code)) if out is None else out.when(c == value, F.lit(code))
    return out.cast("int")


def encode_gender(c: str | Column) -> Column:
    """'Female' is 1, 'Male' is 0, anything else (other case, spaces, NULL) NULL."""
    return encode_category(c, GENDER_CODES)


def nan_to_null(c: str | Column) -> Column:
    """One representation for a missing number: NaN becomes NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def any_credit_contains(credits: str | Column, name: str | Column) -> Column:
    """True when some credited name contains ``name`` as a literal, case-sensitive
    substring. NULL credit names never match; an empty list never matches."""
    name = _col(name)
    return F.coalesce(F.exists(_col(credits), lambda a: F.coalesce(F.instr(a["name"], name) > 0, F.lit(False))), F.lit(False))


def any_credit_equals(credits: str | Column, name: str | Column) -> Column:
    """True when some credited name equals ``name`` exactly; NULL names never match."""
    name = _col(name)
    return F.coalesce(F.exists(_col(credits), lambda a: F.coalesce(a["name"] == name, F.lit(False))), F.lit(False))


def first_credit_containing(credits: str | Column, name: str | Column) -> Column:
    """Name of the first credit, in array order, that contains ``name``."""
    name = _col(name)
    hits = F.filter(_col(credits), lambda a: F.coalesce(F.instr(a["name"], name) > 0, F.lit(False)))
    return F.get(hits, 0)["name"]
