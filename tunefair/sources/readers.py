"""Declared-schema readers.

Every raw table is read with the schema in ``tunefair.schemas`` instead of an
inferred one, so a scan never runs an extra inference job and column pruning
reaches the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefair.schemas import FEATURES, RAW_TABLES
from tunefair.sources.sinks import JSON_TIMESTAMPS, path_size

PARTITION_BYTES = 2 << 20  # of stored tables, whose rows one task joins and sorts in memory
FEWEST_PARTITIONS = 8


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_partitions(spark: SparkSession, root: str, *names: str) -> int:
    """How many partitions let tasks sort the rows of these tables without spilling."""
    return max(FEWEST_PARTITIONS, sum(path_size(spark, table_path(root, name)) for name in names) // PARTITION_BYTES)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet dataset, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_json(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines from one path or several; pass a schema to skip the inference pass over the files."""
    return spark.read.option("timestampFormat", JSON_TIMESTAMPS).json(path if isinstance(path, str) else list(path), schema=schema)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return read_parquet(spark, table_path(root, name), RAW_TABLES[name])


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of arriving files.

    The path is given as a glob, which lets both a folder of part files and a
    single file be the source. The glob matches only the table's own name.
    """
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_artist_dump(spark: SparkSession, root: str) -> DataFrame:
    """Artist records exactly as delivered: no trimming, repeats kept."""
    return read_table(spark, root, "artist_records")


def unify_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns present in ``schema`` to its types, keeping other columns."""
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types and df.schema[c].dataType != types[c] else F.col(c) for c in df.columns]
    )


def read_shards(frames: Sequence[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """Append shards by column name, optionally unifying their column types first.

    Shards whose columns differ in type (a long in one, a double in another)
    cannot be read by one multi-path scan, so each is read on its own and cast.
    """
    if schema is not None:
        frames = [unify_types(f, schema) for f in frames]
    return reduce(DataFrame.unionByName, frames)


def read_shard_files(
    spark: SparkSession,
    paths: Mapping[str, str] | Sequence[str],
    schema: T.StructType | None = None,
    shard_col: str | None = None,
) -> DataFrame:
    """Numbered shards stored as separate datasets, read as one table.

    ``paths`` maps a shard label to its location (a plain list labels shards by
    position, from 1). Each shard is read on its own, so shards whose columns
    differ in type can still be combined: with ``schema`` every shard is cast
    to it before the by-name union. With ``shard_col`` the label becomes a
    column.
    """
    items = paths.items() if isinstance(paths, Mapping) else [(str(i + 1), p) for i, p in enumerate(paths)]
    frames = []
    for label, path in items:
        df = spark.read.parquet(path)
        if shard_col:
            df = df.withColumn(shard_col, F.lit(label))
        frames.append(df)
    return read_shards(frames, schema)


def read_feature_shards(spark: SparkSession, root: str, names: Iterable[str] = ("feature_rows", "legacy_feature_rows")) -> DataFrame:
    """All flat feature shards as one table, key and mode unified to DOUBLE."""
    target = RAW_TABLES["feature_rows"]
    frames = [read_table(spark, root, n).select("SongID", *FEATURES, "shard") for n in names]
    return read_shards(frames, target)
