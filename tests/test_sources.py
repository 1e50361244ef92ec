"""Readers, sinks and lookups: exact round trips through fresh folders."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefair.operators.lookup import enrich_batches
from tunefair.operators.ranking import slice_keys
from tunefair.operators.sql import sql_over
from tunefair.plans.features import collect_features
from tunefair.schemas import ARTIST_RECORDS, AUDIO_FEATURES, FEATURES
from tunefair.sources import read_json, read_shard_files, write_stage


def test_json_round_trip_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    rows = [(1, "g1", "Ann ", "Ann", "Female", "Person", None, 1990, ["A"], None),
            (2, "g2", None, None, None, "Group", "North", None, None, None)]
    src = spark.createDataFrame(rows, ARTIST_RECORDS)
    src.write.json(f"{folder}/artists")
    back = read_json(spark, f"{folder}/artists", ARTIST_RECORDS)
    assert back.schema == ARTIST_RECORDS
    assert sorted(back.collect()) == sorted(src.collect())


def test_shards_with_differing_types_combine(spark):
    folder = tempfile.mkdtemp(prefix="shards-")
    a = spark.createDataFrame([("s1", 1.5, 3)], "SongID string, energy double, key long")
    b = spark.createDataFrame([("s2", 0.5, 4.0)], "SongID string, energy double, key double")
    a.write.parquet(f"{folder}/one")
    b.write.parquet(f"{folder}/two")
    target = T.StructType([T.StructField("SongID", T.StringType()), T.StructField("energy", T.DoubleType()), T.StructField("key", T.DoubleType())])
    got = read_shard_files(spark, {"1": f"{folder}/one", "5_2": f"{folder}/two"}, target, shard_col="shard")
    assert dict(got.dtypes)["key"] == "double"
    assert sorted(map(tuple, got.collect())) == [("s1", 1.5, 3.0, "1"), ("s2", 0.5, 4.0, "5_2")]


def test_stage_write_refuses_to_overwrite(spark):
    path = f"{tempfile.mkdtemp(prefix='stage-')}/t"
    df = spark.range(3)
    assert write_stage(df, path).count() == 3
    with pytest.raises(Exception):
        write_stage(df, path)


def test_sql_over_named_frames(spark):
    labels = spark.createDataFrame([("a", "Female"), ("b", "Male")], "name string, gender string")
    got = sql_over(spark, "SELECT name FROM {labels} WHERE gender = 'Male'", labels=labels).collect()
    assert [r["name"] for r in got] == ["b"]


def test_slice_keys(spark):
    df = spark.createDataFrame([(n,) for n in ["d", None, "b", "a", "c"]], "name string")
    got = [(r["position"], r["name"]) for r in slice_keys(df, "name", 2, 4).orderBy("position").collect()]
    assert got == [(3, "b"), (4, "c")]


def test_enrich_batches_routes_failures(spark):
    """A made-up, deterministic resolver stands in for the feature service."""

    def resolver(ids):
        if "boom" in ids:
            raise TimeoutError("timeout")
        return [None if i.startswith("x") else {f: float(len(i)) for f in FEATURES} for i in ids]

    batches = spark.createDataFrame(
        [(1, ["a", "xb", "cc"]), (2, ["boom", "d"]), (3, ["eee"])], "batch_id long, song_ids array<string>"
    )
    out = f"{tempfile.mkdtemp(prefix='lookup-')}/answers"
    answers = enrich_batches(batches, "song_ids", resolver, "audio_features", T.ArrayType(AUDIO_FEATURES), out, partitions=2)
    failed = answers.where(F.col("error").isNotNull()).select("batch_id").collect()
    assert [r[0] for r in failed] == [2]
    responses = answers.select("batch_id", F.lit("1").alias("shard"), F.current_timestamp().alias("fetched_at"), "song_ids", "error", "audio_features")
    rows = sorted((r["batch_id"], r["pos"], r["SongID"], r["tempo"]) for r in collect_features(responses).collect())
    assert rows == [(1, 1, "a", 1.0), (1, 3, "cc", 2.0), (3, 1, "eee", 3.0)]
