"""Statistics computed as single distributed aggregations.

Each result is small (one row per column or pair), but it is built from one
pass of partial aggregates over the data, never by collecting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(pairs: Sequence[tuple[str, ...]], value_cols: Sequence[str], out: Sequence[str]) -> str:
    """A ``stack`` expression turning one wide row into one row per entry."""
    body = ", ".join(", ".join([*(repr(p) for p in lits), f"`{v}`"]) for lits, v in zip(pairs, value_cols))
    return f"stack({len(pairs)}, {body}) as ({', '.join(out)})"


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over the rows where
    all of them are present: 1 on the diagonal, NULL where either column is
    constant or fewer than two rows exist.

    Two passes of plain sums: the first finds each column's mean, minimum and
    maximum (a handful of scalars), the second sums the centred co-moments, so
    precision does not suffer from large means such as release years. A column
    is constant exactly when its minimum equals its maximum.
    """
    cols = list(cols)
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna(how="any")
    first = x.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[(F.min(c) == F.max(c)).alias(f"k{i}") for i, c in enumerate(cols)],
    ).first()
    n = first["_n"]
    means = [first[f"m{i}"] or 0.0 for i in range(len(cols))]
    constant = [bool(first[f"k{i}"]) if first[f"k{i}"] is not None else True for i in range(len(cols))]
    centred = [F.col(c) - F.lit(m) for c, m in zip(cols, means)]
    moments = x.agg(
        *[F.sum(centred[a] * centred[b]).alias(f"s{a}_{b}") for a in range(len(cols)) for b in range(a, len(cols))]
    )
    values = []
    for i in range(len(cols)):
        for j in range(len(cols)):
            a, b = min(i, j), max(i, j)
            if i == j:
                values.append(F.lit(1.0))
            elif n < 2 or constant[a] or constant[b]:
                values.append(F.lit(None).cast("double"))
            else:
                values.append(F.col(f"s{a}_{b}") / F.sqrt(F.col(f"s{a}_{a}") * F.col(f"s{b}_{b}")))
    names = [f"c{i}" for i in range(len(values))]
    flat = moments.select(*[v.alias(nm) for v, nm in zip(values, names)])
    labels = [(a, b) for a in cols for b in cols]
    return flat.selectExpr(_stack(labels, names, ["col_a", "col_b", "corr"])).select("col_a", "col_b", F.col("corr").cast("double"))


def correlation_table(pairs: DataFrame, cols: Sequence[str], label: str = "column") -> DataFrame:
    """The pairs as a square table: one row per column, one value column per name."""
    cols = list(cols)
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    square = pairs.groupBy("col_a").pivot("col_b", cols).agg(F.first("corr"))
    return square.select(F.col("col_a").alias(label), *[F.col(c).cast("double") for c in cols]).orderBy(order[F.col(label)])


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: ordinal, n, mean, sample standard deviation (NULL under two
    rows), min and max, from one aggregation."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"sd{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{c}', {i + 1}, n{i}, mean{i}, if(n{i} < 2, NULL, sd{i}), CAST(min{i} AS DOUBLE), CAST(max{i} AS DOUBLE)" for i, c in enumerate(cols)
    )
    return wide.selectExpr(f"stack({len(cols)}, {rows}) as (feature, ordinal, n, mean, stddev, min, max)").select(
        "feature",
        F.col("ordinal").cast("int"),
        F.col("n").cast("long"),
        *[F.col(c).cast("double") for c in ("mean", "stddev", "min", "max")],
    )


def share(part, whole):
    """part / whole as DOUBLE, NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
