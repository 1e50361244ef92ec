"""Filters and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefair.functions import is_missing


def keep_categories(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly; NULL is dropped."""
    return df.where(F.col(col).isin(list(values)))


def drop_ambiguous_keys(df: DataFrame, key: str, label: str) -> DataFrame:
    """One row per key that carries a single distinct label; keys with two or
    more labels are dropped completely, with no majority vote.

    This is one aggregation with map-side partial results, so a key holding a
    large share of the rows collapses before the shuffle. NULL keys form one
    group of their own; NULL labels are ignored.
    """
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(key)
        .agg(F.min(label).alias("_lo"), F.max(label).alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select(key, F.col("_lo").alias(label))
    )


def one_row_per_key(df: DataFrame, key: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first row of each key when its rows are ordered ascending by
    ``order_by`` (default: all other columns in schema order), NULL first.

    Computed as ``min(struct(order_by..., rest...))`` per key: a partial
    aggregate instead of a full sort of every row, and repeatable because the
    order covers every column.
    """
    others = [c for c in df.columns if c != key]
    order = list(order_by) if order_by is not None else others
    rest = [c for c in others if c not in order]
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order + rest)])
    first = df.groupBy(key).agg(F.min(packed).alias("_first"))
    names = order + rest
    return first.select(*[F.col(key) if c == key else F.col("_first")[f"_{names.index(c)}"].alias(c) for c in df.columns])


def complete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating column."""
    cols = list(subset) if subset is not None else df.columns
    cond: Column | None = None
    for c in cols:
        t = df.schema[c].dataType.typeName()
        bad = is_missing(c) if t in ("double", "float") else F.col(c).isNull()
        cond = bad if cond is None else (cond | bad)
    return df if cond is None else df.where(~cond)


def filter_range(df: DataFrame, col: str | Column, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo < col <= hi``; either bound may be left open."""
    c = F.col(col) if isinstance(col, str) else col
    if lo is not None:
        df = df.where(c > F.lit(lo))
    if hi is not None:
        df = df.where(c <= F.lit(hi))
    return df
