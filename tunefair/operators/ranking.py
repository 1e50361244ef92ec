"""Exact percent rank, chronological split, global numbering and top-k rankings.

None of these sorts a full table inside one task. Percent rank works on one
row per distinct value; global numbering range-partitions the keys; every
top-k keeps at most k rows per group before its shuffle (Spark plans a
``WindowGroupLimit`` for a ``row_number() <= k`` filter and a
``TakeOrderedAndProject`` for ``orderBy().limit(k)``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import ROUND_FLOOR, Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefair.operators.joins import broadcast_if_bounded
from tunefair.session import new_run_dir
from tunefair.sources.sinks import write_stage

# Spark plans the partial per-partition top-k (WindowGroupLimit) only for k up
# to spark.sql.optimizer.windowGroupLimitThreshold, 1000 by default; above it
# the rankings stay exact but sort whole groups, so raise that setting for a
# larger k.
GROUP_LIMIT_THRESHOLD = 1000


def value_rank_counts(df: DataFrame, col: str, weight: str | None = None) -> DataFrame:
    """One row per distinct value of ``col`` (NULL included, NULL smallest):
    rows with it, ``less`` = rows with a smaller value, and ``n`` = all rows.
    Where ``df`` is already counted, ``weight`` names the rows each row stands for.

    The per-value counts come from a partial aggregation; the running sum over
    them is range-partitioned, so even a column with very many distinct values
    is never sorted inside one task.
    """
    counts = df.groupBy(col).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("rows"))
    ranked = running_total(counts, [col], "rows", "_upto", total="n")
    return ranked.select(col, "rows", (F.col("_upto") - F.col("rows")).alias("less"), "n")


def percent_rank_column(less: str | Column = "less", n: str | Column = "n") -> Column:
    """less / (n - 1), and 0 for a table of one row."""
    less = F.col(less) if isinstance(less, str) else less
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n > 1, less / (n - 1)).otherwise(F.lit(0.0))


def with_value_ranks(df: DataFrame, col: str, max_values: int = 1_000_000, weight: str | None = None) -> DataFrame:
    """Attach ``less`` and ``n`` of ``value_rank_counts`` to every row.

    The per-value table is broadcast after its size is checked, so the big
    table is never shuffled for this join. ``df`` is read twice, so pass a
    stored table where it is costly to compute.
    """
    counts = value_rank_counts(df, col, weight).withColumnRenamed(col, "_v")
    counts = broadcast_if_bounded(counts, max_values)
    return df.join(counts.select("_v", "less", "n"), df[col].eqNullSafe(counts["_v"]), "inner").drop("_v")


def chronological_split(
    df: DataFrame,
    order_by: str,
    cuts: Sequence[Fraction] = (Fraction(3, 5), Fraction(4, 5)),
    names: Sequence[str] = ("train", "validation", "test"),
    split_col: str = "split",
    weight: str | None = None,
) -> DataFrame:
    """Label each row by the part its percent rank falls in.

    Part i holds ranks in ``(cuts[i-1], cuts[i]]``; the test is done on
    integers (``less * den <= num * (n - 1)``), so a rank of exactly 0.6 is
    never lost to rounding. Rows of one value never split across parts.
    ``weight`` names a column with the number of rows that each row stands for.
    """
    ranked = with_value_ranks(df, order_by, weight=weight)
    expr = None
    for cut, name in zip(cuts, names):
        cut = Fraction(cut)
        cond = F.col("less") * cut.denominator <= (F.col("n") - 1) * cut.numerator
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(names[len(cuts)]))
    return ranked.withColumn(split_col, expr).drop("less", "n")


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str | Column,
    name: str,
    partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Attach the sum of ``weight`` over all rows up to and including each row
    in ascending ``order_by`` order (NULL first), without a single-partition
    sort. ``order_by`` should make the order total.

    The rows are range-partitioned and stored with their partition's number;
    each row's total is the running sum inside its partition plus the sums of
    all earlier ones. Both parts must come from the stored rows: range bounds
    are sampled, so partitioning a second time could cut elsewhere. The table of
    per-partition sums has one row per partition, so broadcasting it is
    bounded by the partition count. With ``total`` the grand sum is attached
    as a column of that name.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    w = F.col(weight) if isinstance(weight, str) else weight
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n_parts, *keys).withColumn("_pid", F.spark_partition_id()).withColumn("_w", w)
    ranged = write_stage(ranged, f"{new_run_dir(df.sparkSession, 'ranges')}/table")
    within = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_w").over(within))
    sizes = ranged.groupBy("_pid").agg(F.sum("_w").alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    out = local.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + F.col("_local"))
    if total:
        out = out.withColumnRenamed("_total", total)
    return out.drop("_pid", "_w", "_local", "_offset", "_total")


def global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str = "position", partitions: int | None = None, total: str | None = None
) -> DataFrame:
    """Number rows 1..n in ascending ``order_by`` order (NULL first) without a
    single-partition sort: a running total of 1 per row. ``order_by`` should
    make the order total."""
    return running_total(df, order_by, F.lit(1).cast("long"), name, partitions, total)


def slice_keys(df: DataFrame, key: str, start: int, stop: int | None = None, position: str = "position") -> DataFrame:
    """Part of a work list in ascending ``key`` order (NULL first): rows at
    0-based positions ``start`` up to ``stop`` (exclusive, open when None),
    numbered 1..n by ``position``."""
    numbered = global_row_number(df, [key], name=position)
    kept = numbered.where(F.col(position) > start)
    return kept if stop is None else kept.where(F.col(position) <= stop)


def batch_keys(df: DataFrame, key: str, size: int = 50, batch: str = "batch_no") -> DataFrame:
    """Distinct keys in ascending order cut into consecutive batches of
    ``size``; only the last batch can be short."""
    numbered = global_row_number(df.select(key).distinct(), [key])
    return (
        numbered.groupBy(F.floor((F.col("position") - 1) / size).cast("long").alias(batch))
        .agg(F.sort_array(F.collect_list(key)).alias(f"{key}s"), F.count(F.lit(1)).cast("int").alias("n_ids"))
    )


def _order(score: str, tiebreak: str) -> list[Column]:
    return [F.col(score).desc_nulls_last(), F.col(tiebreak).asc_nulls_first()]


def top_k(df: DataFrame, score: str, k: int, tiebreak: str = "SongID", rank: str = "rank") -> DataFrame:
    """The k best rows by ``score`` descending, ties by ``tiebreak``, ranked 1..k."""
    best = df.orderBy(*_order(score, tiebreak)).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*_order(score, tiebreak))))


def balanced_top_k(
    df: DataFrame,
    group: str,
    score: str,
    k: int,
    tiebreak: str = "SongID",
    rank: str = "rank",
    group_rank: str = "group_rank",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Round-robin ranking: every group's best, then every group's second best,
    each round in score order, until k seats are filled; a group that runs out
    leaves its seats to the others. Rows with a NULL group or score are left out.

    With ``partition_by`` the ranking is built separately per partition value.
    """
    parts = list(partition_by)
    eligible = df.where(F.col(group).isNotNull() & F.col(score).isNotNull())
    within = Window.partitionBy(*parts, group).orderBy(*_order(score, tiebreak))
    ranked = eligible.withColumn(group_rank, F.row_number().over(within)).where(F.col(group_rank) <= k)
    seat_order = [F.col(group_rank).asc(), *_order(score, tiebreak)]
    if parts:
        seats = Window.partitionBy(*parts).orderBy(*seat_order)
        return ranked.withColumn(rank, F.row_number().over(seats)).where(F.col(rank) <= k)
    best = ranked.orderBy(*seat_order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*seat_order)))


def reserved_seats(k: int, shares: Mapping[object, object]) -> dict[object, int]:
    """floor(k x share) per group, in decimal arithmetic (a binary double would
    make floor(100 x 0.29) equal 28)."""
    seats = {g: int((Decimal(str(s)) * k).to_integral_value(rounding=ROUND_FLOOR)) for g, s in shares.items()}
    if sum(Decimal(str(s)) for s in shares.values()) > 1:
        raise ValueError("shares must sum to at most 1")
    return {g: s for g, s in seats.items() if s > 0}


def reserved_top_k(
    df: DataFrame,
    group: str,
    score: str,
    k: int,
    shares: Mapping[object, object],
    tiebreak: str = "SongID",
    rank: str = "rank",
    reserved: str = "reserved",
) -> DataFrame:
    """Top k with reserved seats: each group with a share keeps its best
    floor(k x share) rows, the remaining seats go to the best other rows, and
    the selection is ordered by score. Seats a group cannot fill go to others.

    Only bounded sets are ever ranked: the reserved rows (at most k) and the
    global best ``k + reserved`` rows. A row of the global best set has the same
    rank inside its group as in the whole table, because every better row of
    its group is in the set too.
    """
    seats = reserved_seats(k, shares)
    total = sum(seats.values())
    order = _order(score, tiebreak)
    eligible = df.where(F.col(group).isNotNull() & F.col(score).isNotNull())

    def is_reserved(r: Column) -> Column:
        cond = F.lit(False)
        for g, s in seats.items():
            cond = F.when(F.col(group) == F.lit(g), r <= s).otherwise(cond)
        return cond

    within = Window.partitionBy(group).orderBy(*order)
    flag = F.lit(False).alias(reserved)
    chosen = eligible.limit(0).withColumn(reserved, flag)
    if seats:
        held = (
            eligible.where(F.col(group).isin(list(seats)))
            .withColumn("_r", F.row_number().over(within))
            .where(F.col("_r") <= max(seats.values()))
            .where(is_reserved(F.col("_r")))
            .drop("_r")
        )
        chosen = held.withColumn(reserved, F.lit(True))
    best = eligible.orderBy(*order).limit(k + total).withColumn("_r", F.row_number().over(within))
    open_rows = best.where(~is_reserved(F.col("_r"))).drop("_r").withColumn(reserved, F.lit(False))
    pool = chosen.unionByName(open_rows)
    everything = Window.partitionBy()
    pool = pool.withColumn("_held", F.sum(F.col(reserved).cast("int")).over(everything))
    pool = pool.withColumn("_fill", F.row_number().over(Window.partitionBy(reserved).orderBy(*order)))
    picked = pool.where(F.col(reserved) | (F.col("_fill") <= F.lit(k) - F.col("_held"))).drop("_held", "_fill")
    return picked.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
