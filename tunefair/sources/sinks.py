"""Stage sinks.

A stage is written once and read back, which cuts the lineage between jobs:
a lost executor later re-reads the stored stage instead of recomputing the
whole chain. The default mode fails when the target already exists, so a
stage is never silently replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JSON_TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_stage(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (failing if it exists by default) and return the stored table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if not partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path)


def write_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON Lines to ``path``, which must not exist, and return the path.
    Timestamps keep their microseconds."""
    df.write.mode("errorifexists").option("timestampFormat", JSON_TIMESTAMPS).json(path)
    return path


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path`` (local, HDFS or object store), and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run, with all it holds."""
    files, hadoop_path = _file_system(spark, path)
    files.delete(hadoop_path, True)


def path_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    files, hadoop_path = _file_system(spark, path)
    return files.getContentSummary(hadoop_path).getLength()


def path_version(spark: SparkSession, path: str) -> str:
    """Size and time of the last change of a table, which tell whether it is the same as before."""
    files, hadoop_path = _file_system(spark, path)
    return f"{path_size(spark, path)}@{files.getFileStatus(hadoop_path).getModificationTime()}"


def _attempts(spark: SparkSession, path: str) -> tuple[str, bool]:
    """The finished attempt under ``path`` and True, or where to write the next and False."""
    attempt = 0
    while path_exists(spark, f"{path}/attempt={attempt}"):
        if path_exists(spark, f"{path}/attempt={attempt}/_SUCCESS"):
            return f"{path}/attempt={attempt}", True
        attempt += 1
    return f"{path}/attempt={attempt}", False


def finished_stage(spark: SparkSession, path: str) -> DataFrame | None:
    """What ``stage_once`` stored under ``path``, or None if no run has finished it."""
    stored, finished = _attempts(spark, path)
    return spark.read.parquet(stored) if finished else None


def stage_once(df: DataFrame, path: str) -> DataFrame:
    """The table stored under ``path``, writing ``df`` there first if no finished
    copy exists. A restarted job reuses what its first run stored.

    Each attempt writes a folder of its own, and only one that Spark marked as
    complete is read, so a run that died while writing leaves no partial table.
    """
    stored, finished = _attempts(df.sparkSession, path)
    if not finished:
        write_stage(df, stored)
    return df.sparkSession.read.schema(df.schema).parquet(stored)
