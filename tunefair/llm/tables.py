"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tunefair.session import new_run_dir
from tunefair.sources.readers import table_path
from tunefair.sources.sinks import remove_path, write_stage

# Whole texts fill a batch of 10,000 rows with 30 MB and more, which Spark and its Python workers hold several times.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for what runs inside, and are as before afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared checkpoint folder and read
    back: later stages, and retries after a lost executor, start from the files."""
    with settings(df.sparkSession, SMALL_BATCHES):
        return write_stage(df, f"{new_run_dir(df.sparkSession, name)}/table")


class Stages:
    """Stored tables of one run, which can drop those that it no longer needs.

    The shuffle files of a table go as soon as it is stored, since later stages
    start from the table.
    """

    SETTINGS = SMALL_BATCHES | {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.made: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, written once under the session's shared checkpoint folder and read back."""
        folder = new_run_dir(self.spark, name)
        with settings(self.spark, self.SETTINGS):
            table = write_stage(df, f"{folder}/table")
        self.made[id(table)] = table, folder
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove the files of a table that ``store`` returned."""
        remove_path(self.spark, self.made.pop(id(table))[1])

    def keep(self, *tables: DataFrame) -> None:
        """Drop all other tables."""
        for table, _ in list(self.made.values()):
            if not any(table is t for t in tables):
                self.drop(table)
