"""Approximate aggregates with stated error bounds.

Both keep a fixed-size sketch per group and merge sketches across partitions,
so memory stays bounded however many rows a group holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, group: Sequence[str], value: str, qs: Sequence[float], max_rank_error: float) -> DataFrame:
    """Quantiles per group whose rank error is below ``max_rank_error`` x n.

    ``percentile_approx`` with accuracy A guarantees a relative rank error of
    1 / A, so A is chosen ten times finer than the bound asked for.
    """
    accuracy = max(int(10 / max_rank_error), 100)
    est = df.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(value, list(qs), accuracy).alias("_v")
    )
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return est.select(*group, F.posexplode(F.col("_v")).alias("_i", "value")).select(
        *group, q_arr[F.col("_i")].alias("q"), "value"
    )


def approx_distinct(df: DataFrame, group: Sequence[str], col: str, max_relative_error: float = 0.05) -> DataFrame:
    """Distinct count per group from a HyperLogLog sketch whose standard error,
    1.04 / sqrt(registers), is at most a fifth of the allowed relative error."""
    bits = math.ceil(2 * math.log2(1.04 * 5 / max_relative_error))
    sketch = F.hll_sketch_agg(col, min(max(bits, 4), 21))
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("tracks"), F.hll_sketch_estimate(sketch).alias("approx"))
