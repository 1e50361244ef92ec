"""Feature responses, catalog assembly and cleaning on rows built here."""

import math

from pyspark.sql import functions as F

from tunefair.plans.catalog import build, clean, distinct_features, prepared_catalog
from tunefair.plans.features import collect_features
from tunefair.schemas import CATALOG_COLUMNS, FEATURE_RESPONSES, FEATURES
from tunefair.sources import readers

NAN = float("nan")


def answer(base, **over):
    values = {f: base + i for i, f in enumerate(FEATURES)}
    values.update(over)
    return values


def test_collect_features_pairs_by_position(spark):
    rows = [
        (1, "1", None, ["a", "b", "c"], None, [answer(1.0), None, answer(2.0, tempo=NAN)]),
        (2, "1", None, ["d", "e"], None, [answer(3.0)]),
        (3, "2", None, ["f"], "timeout", None),
        (4, "2", None, ["a"], None, [answer(1.0)]),
    ]
    got = collect_features(spark.createDataFrame(rows, FEATURE_RESPONSES)).collect()
    keys = sorted((r["batch_id"], r["pos"], r["SongID"]) for r in got)
    assert keys == [(1, 1, "a"), (1, 3, "c"), (2, 1, "d"), (4, 1, "a")]
    c = [r for r in got if r["SongID"] == "c"][0]
    assert c["tempo"] is None and c["danceability"] == 2.0


def catalog_rows(spark, tracks, features):
    t = spark.createDataFrame(tracks, "Artist string, Gender string, SongID string, Popularity bigint, Year string")
    schema = "SongID string, " + ", ".join(f"{f} double" for f in FEATURES)
    f = spark.createDataFrame(features, schema)
    return build(t, distinct_features(f))


def feats(sid, base, **over):
    v = answer(base, **over)
    return (sid, *[v[f] for f in FEATURES])


def test_build_keeps_every_track_and_multiplies_conflicts(spark):
    tracks = [("A", "Female", "s1", 10, "2001"), ("B", "Male", "s2", 0, "2002"), ("B", "Male", "s3", 5, "2003")]
    features = [feats("s1", 1.0), feats("s1", 1.0), feats("s2", 2.0), feats("s2", 2.0, tempo=99.0), feats("zz", 3.0)]
    cat = catalog_rows(spark, tracks, features)
    assert cat.columns == list(CATALOG_COLUMNS)
    counts = {r["SongID"]: r["count"] for r in cat.groupBy("SongID").count().collect()}
    assert counts == {"s1": 1, "s2": 2, "s3": 1}
    s3 = cat.where("SongID = 's3'").first()
    assert all(s3[f] is None for f in FEATURES)


def test_clean_prefers_complete_rows_and_casts(spark):
    tracks = [
        ("A", "Female", "s1", 10, "2001"), ("A", "Female", "s1", 10, "2001"),
        ("Z", "Male", "s2", 3, "1999"), ("B", "Female", "s2", 3, "1999"),
        ("C", "Male", "s3", 1, ""), ("D", "Male", "s4", 2, "0000"), ("E", "Female", "s5", 4, "2005"),
    ]
    features = [feats("s1", 1.0), feats("s2", 2.0), feats("s3", 3.0), feats("s4", 4.0), feats("s5", 5.0, energy=NAN)]
    prepared = clean(catalog_rows(spark, tracks, features))
    got = {r["SongID"]: (r["Artist"], r["Gender"], r["Year"]) for r in prepared.collect()}
    assert got == {"s1": ("A", 1, 2001), "s2": ("B", 1, 1999), "s3": ("C", 0, None), "s4": ("D", 0, 0)}
    assert dict(prepared.dtypes)["Gender"] == "int" and dict(prepared.dtypes)["Year"] == "int"


def test_nan_and_null_are_one_version(spark):
    features = [feats("s1", 1.0, tempo=NAN), feats("s1", 1.0, tempo=NAN), feats("s1", 1.0, tempo=None), feats("s1", 1.0, tempo=None)]
    schema = "SongID string, " + ", ".join(f"{f} double" for f in FEATURES)
    distinct = distinct_features(spark.createDataFrame(features, schema)).collect()
    tempos = [r["tempo"] for r in distinct]
    assert len(distinct) == 2
    assert sum(t is None for t in tempos) == 1 and sum(t is not None and math.isnan(t) for t in tempos) == 1


def test_store_splits_gives_every_part_a_table(spark):
    import tempfile

    from tunefair.plans.catalog import store_splits

    rows = spark.createDataFrame([("s1", 2000, "train"), ("s2", 2001, "train"), ("s3", 2002, "validation")],
                                 "SongID string, Year int, split string")
    tables = store_splits(rows, f"{tempfile.mkdtemp(prefix='splits-')}/model")
    assert {k: v.count() for k, v in tables.items()} == {"train": 2, "validation": 1, "test": 0}
    assert all(t.columns == ["SongID", "Year"] for t in tables.values())


def test_catalog_partitions_follow_the_size_of_the_tables(spark, data_dir, monkeypatch):
    whole = sorted(map(tuple, prepared_catalog(spark, f"{data_dir}/sf0.001").collect()))
    monkeypatch.setattr(readers, "PARTITION_BYTES", 1000)
    rows = prepared_catalog(spark, f"{data_dir}/sf0.001")
    assert rows.select(F.spark_partition_id()).distinct().count() > 8
    assert sorted(map(tuple, rows.collect())) == whole
