"""Properties of the dedup and join operators over generated rows, including
NULLs and repeats."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tunefair.operators.dedup import drop_ambiguous_keys, one_row_per_key
from tunefair.plans.catalog import build, distinct_features
from tunefair.schemas import FEATURES

names = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é", "é", " a"]))
genders = st.one_of(st.none(), st.sampled_from(["Female", "Male", "Other"]))
rows = st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3", "s4"]), names, genders, st.one_of(st.none(), st.integers(0, 3))), max_size=30)
SCHEMA = "SongID string, Artist string, Gender string, Popularity long"


def as_set(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=12, deadline=None)
@given(rows, st.integers(1, 5))
def test_one_row_per_key_ignores_partitioning_and_is_idempotent(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA)
    order = ["Artist", "Gender", "Popularity"]
    once = one_row_per_key(df, "SongID", order)
    assert as_set(once) == as_set(one_row_per_key(df.repartition(parts), "SongID", order))
    assert as_set(one_row_per_key(once, "SongID", order)) == as_set(once)
    expected = {}
    for r in data:
        key = tuple((v is not None, v) for v in (r[1], r[2], r[3]))
        if r[0] not in expected or key < expected[r[0]][0]:
            expected[r[0]] = (key, r)
    assert as_set(once) == Counter(r for _, r in expected.values())


@settings(max_examples=12, deadline=None)
@given(rows, st.integers(1, 5))
def test_ambiguous_keys_ignore_repeats_and_partitioning(spark, data, parts):
    pairs = [(a, g) for _, a, g, _ in data]
    df = spark.createDataFrame(pairs, "name string, gender string")
    got = as_set(drop_ambiguous_keys(df, "name", "gender"))
    assert got == as_set(drop_ambiguous_keys(spark.createDataFrame(pairs * 2, "name string, gender string").repartition(parts), "name", "gender"))
    labels = {}
    for a, g in pairs:
        if g is not None:
            labels.setdefault(a, set()).add(g)
    assert got == Counter((a, next(iter(gs))) for a, gs in labels.items() if len(gs) == 1)


@settings(max_examples=10, deadline=None)
@given(rows, st.lists(st.tuples(st.sampled_from(["s1", "s2", "s9"]), st.sampled_from([0.1, 0.2, float("nan")])), max_size=8))
def test_feature_join_loses_no_track(spark, data, feats):
    tracks = spark.createDataFrame([(a, g, s, p, "2001") for s, a, g, p in data], "Artist string, Gender string, SongID string, Popularity long, Year string")
    schema = "SongID string, " + ", ".join(f"{f} double" for f in FEATURES)
    features = spark.createDataFrame([(s, v, *([1.0] * (len(FEATURES) - 1))) for s, v in feats], schema)
    distinct = distinct_features(features)
    versions = Counter(r["SongID"] for r in distinct.collect())
    catalog = build(tracks, distinct)
    per_track = Counter(r["SongID"] for r in catalog.collect())
    for s, n in Counter(r[0] for r in data).items():
        assert per_track[s] == n * max(versions.get(s, 0), 1)


def test_salted_join_equals_plain_join_under_a_hot_key(spark):
    from tunefair.operators.joins import salted_join

    big_rows = [("hot", f"s{i}") for i in range(300)] + [("cold", "s1"), (None, "s2"), ("missing", "s3"), ("hot", None)]
    big = spark.createDataFrame(big_rows, "Artist string, SongId string")
    small = spark.createDataFrame([("hot", "Female"), ("cold", "Male"), (None, "Male")], "name string, gender string")
    for how in ("inner", "left"):
        salted = salted_join(big, small, "Artist", "name", ["SongId"], how, buckets=7)
        plain = big.join(small, big["Artist"] == small["name"], how)
        assert as_set(salted) == as_set(plain)
    spread = salted_join(big, small, "Artist", "name", ["SongId"], "inner", buckets=7)
    assert spread.columns == ["Artist", "SongId", "name", "gender"]
