"""SQL over DataFrames passed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run ``text`` with each keyword DataFrame available as ``{name}``, for
    example ``sql_over(spark, "SELECT name FROM {labels}", labels=df)``. No
    temporary view is registered, so concurrent jobs cannot clash."""
    return spark.sql(text, **tables)
