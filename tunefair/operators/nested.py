"""Operators over nested API responses stored as arrays of structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_failures(responses: DataFrame, payload: str, error: str = "error") -> tuple[DataFrame, DataFrame]:
    """Split responses into usable ones and ones to retry.

    A response is usable when it has no error and its payload is present;
    everything else goes to the retry side, so a failed call never reuses an
    earlier answer.
    """
    ok = F.col(error).isNull() & F.col(payload).isNotNull()
    return responses.where(ok), responses.where(~ok)


def flatten_items(df: DataFrame, items: str | Column, pos: str = "item_pos", item: str = "item", keep: list[str] | None = None) -> DataFrame:
    """One row per array element with its 1-based position; an empty or NULL
    array gives no row."""
    keep = keep if keep is not None else [c for c in df.columns]
    return df.select(*keep, F.posexplode(_col(items)).alias("_p", item)).withColumn(pos, (F.col("_p") + 1).cast("int")).drop("_p")


def page_items(items: str | Column, limit: int, offset: int = 0) -> Column:
    """Elements ``offset + 1`` to ``offset + limit`` of an array, in order."""
    return F.slice(_col(items), offset + 1, limit)


def zip_results(df: DataFrame, ids: str, results: str, keep: list[str], pos: str = "pos") -> DataFrame:
    """Pair the j-th requested id with the j-th answer, one row per position of
    the longer array; the shorter side is NULL past its end."""
    zipped = F.arrays_zip(F.col(ids).alias("id"), F.col(results).alias("answer"))
    return (
        df.select(*keep, F.posexplode(zipped).alias("_p", "_z"))
        .select(*keep, (F.col("_p") + 1).cast("int").alias(pos), F.col("_z.id").alias("_id"), F.col("_z.answer").alias("_answer"))
    )
