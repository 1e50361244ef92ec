"""Readers for the raw tables and sinks for stage tables."""

from tunefair.sources.readers import (
    read_artist_dump,
    read_feature_shards,
    read_json,
    read_parquet,
    read_shard_files,
    read_shards,
    read_table,
    stream_table,
    table_partitions,
    table_path,
)
from tunefair.sources.sinks import finished_stage, path_exists, path_size, path_version, stage_once, write_json, write_stage

__all__ = [
    "read_artist_dump",
    "read_feature_shards",
    "read_json",
    "read_parquet",
    "read_shard_files",
    "read_shards",
    "read_table",
    "stream_table",
    "table_partitions",
    "table_path",
    "finished_stage",
    "path_exists",
    "path_size",
    "path_version",
    "stage_once",
    "write_json",
    "write_stage",
]
