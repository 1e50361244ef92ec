"""Percent rank, chronological split, numbering and top-k rules, checked
against brute-force versions computed in plain Python."""

import hashlib
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunefair.operators.ranking import (
    balanced_top_k,
    batch_keys,
    chronological_split,
    global_row_number,
    reserved_seats,
    reserved_top_k,
    value_rank_counts,
)


def years_frame(spark, years):
    return spark.createDataFrame([(i, y) for i, y in enumerate(years)], "id long, Year int")


def split_counts(spark, years):
    parts = chronological_split(years_frame(spark, years), "Year").groupBy("split").count().collect()
    got = {r["split"]: r["count"] for r in parts}
    return tuple(got.get(p, 0) for p in ("train", "validation", "test"))


def test_split_cases(spark):
    assert split_counts(spark, list(range(2000, 2011))) == (7, 2, 2)
    assert split_counts(spark, [2000] * 5 + [2001] * 4 + [2002]) == (9, 0, 1)
    assert split_counts(spark, [2000] * 4) == (4, 0, 0)
    assert split_counts(spark, [2000]) == (1, 0, 0)
    assert split_counts(spark, [None, 0, 2000, 2001, 2002, 2003]) == (4, 1, 1)


def brute_split(years):
    n = len(years)
    key = [(-1 if y is None else y) for y in years]
    out = []
    for k in key:
        less = sum(1 for x in key if x < k)
        p = Fraction(less, n - 1) if n > 1 else Fraction(0)
        out.append("train" if p <= Fraction(3, 5) else "validation" if p <= Fraction(4, 5) else "test")
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(1990, 1996)), min_size=1, max_size=40))
def test_split_matches_brute_force(spark, years):
    got = {r["id"]: r["split"] for r in chronological_split(years_frame(spark, years), "Year").collect()}
    assert [got[i] for i in range(len(years))] == brute_split(years)


def test_value_rank_counts_match_percent_rank(spark):
    years = [None, None, 3, 1, 1, 2, 5, 5, 5, 0]
    df = years_frame(spark, years)
    counts = {r["Year"]: (r["less"], r["n"]) for r in value_rank_counts(df, "Year").collect()}
    window = df.withColumn("p", F.percent_rank().over(Window.orderBy(F.col("Year").asc_nulls_first())))
    for r in window.collect():
        less, n = counts[r["Year"]]
        assert abs(less / (n - 1) - r["p"]) < 1e-12


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="abcé ", max_size=4), max_size=60, unique=True))
def test_global_row_number_is_the_sorted_position(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["position"] for r in global_row_number(df, ["name"], partitions=3, total="n").collect()}
    expected = {n: i + 1 for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_batch_keys_cover_every_key_once(spark):
    ids = [f"id{i:03d}" for i in range(123)] * 2
    batches = batch_keys(spark.createDataFrame([(i,) for i in ids], "SongId string"), "SongId", 50).collect()
    sizes = sorted((r["batch_no"], r["n_ids"]) for r in batches)
    assert sizes == [(0, 50), (1, 50), (2, 23)]
    flat = [x for r in sorted(batches, key=lambda r: r["batch_no"]) for x in r["SongIds"]]
    assert flat == sorted(set(ids))


def scores(spark):
    rows = [("m1", "M", 90), ("m2", "M", 80), ("m3", "M", 70), ("m4", "M", 60), ("f1", "F", 50), ("f2", "F", 40),
            ("n1", None, 99), ("n2", "F", None)]
    return spark.createDataFrame(rows, "SongID string, g string, score long")


def order_of(df):
    return [r["SongID"] for r in df.orderBy("rank").collect()]


def test_balanced_top_k(spark):
    df = scores(spark)
    assert order_of(balanced_top_k(df, "g", "score", 3)) == ["m1", "f1", "m2"]
    assert order_of(balanced_top_k(df, "g", "score", 4)) == ["m1", "f1", "m2", "f2"]
    assert order_of(balanced_top_k(df, "g", "score", 6)) == ["m1", "f1", "m2", "f2", "m3", "m4"]


def test_reserved_top_k(spark):
    df = scores(spark)
    assert order_of(reserved_top_k(df, "g", "score", 4, {"F": "0.25"})) == ["m1", "m2", "m3", "f1"]
    assert order_of(reserved_top_k(df, "g", "score", 4, {"F": "0.5", "M": "0.5"})) == ["m1", "m2", "f1", "f2"]
    assert order_of(reserved_top_k(df, "g", "score", 5, {"F": "0.8"})) == ["m1", "m2", "m3", "f1", "f2"]


def test_seats_use_decimal_arithmetic():
    assert reserved_seats(100, {"F": "0.29"}) == {"F": 29}
    assert reserved_seats(100, {"F": 0.29}) == {"F": 29}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("FM"), st.integers(0, 9)), min_size=1, max_size=30), st.integers(1, 12))
def test_even_prefixes_are_balanced(spark, rows, k):
    df = spark.createDataFrame([(f"s{i:02d}", g, s) for i, (g, s) in enumerate(rows)], "SongID string, g string, score long")
    ranked = [r["g"] for r in balanced_top_k(df, "g", "score", k).orderBy("rank").collect()]
    left = {g: sum(1 for x, _ in rows if x == g) for g in "FM"}
    for j in range(2, len(ranked) + 1, 2):
        prefix = ranked[:j]
        if all(prefix.count(g) < left[g] for g in "FM"):
            assert prefix.count("F") == prefix.count("M")


def brute_reserved(rows, k, shares):
    from decimal import Decimal

    eligible = [r for r in rows if r[1] is not None and r[2] is not None]
    best = sorted(eligible, key=lambda r: (-r[2], r[0]))
    held = []
    for g, share in shares.items():
        seats = int(Decimal(share) * k)
        held += [r for r in best if r[1] == g][:seats]
    rest = [r for r in best if r not in held][: k - len(held)]
    return [r[0] for r in sorted(held + rest, key=lambda r: (-r[2], r[0]))]


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("FMX")), st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=25),
    st.integers(1, 10),
    st.sampled_from([{"F": "0.5"}, {"F": "0.3", "X": "0.2"}, {"M": "0.25"}, {"F": "0.5", "M": "0.5"}]),
)
def test_reserved_top_k_matches_brute_force(spark, data, k, shares):
    rows = [(f"s{i:02d}", g, s) for i, (g, s) in enumerate(data)]
    df = spark.createDataFrame(rows, "SongID string, g string, score long")
    got = order_of(reserved_top_k(df, "g", "score", k, shares))
    assert got == brute_reserved(rows, k, shares)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("FMX")), st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=25),
    st.integers(1, 10),
)
def test_balanced_top_k_matches_brute_force(spark, data, k):
    rows = [(f"s{i:02d}", g, s) for i, (g, s) in enumerate(data)]
    df = spark.createDataFrame(rows, "SongID string, g string, score long")
    eligible = sorted((r for r in rows if r[1] is not None and r[2] is not None), key=lambda r: (-r[2], r[0]))
    seen = Counter()
    keyed = []
    for r in eligible:
        seen[r[1]] += 1
        keyed.append(((seen[r[1]], -r[2], r[0]), r[0]))
    expected = [sid for _, sid in sorted(keyed)[:k]]
    assert order_of(balanced_top_k(df, "g", "score", k)) == expected


def test_balanced_top_k_beyond_the_partial_limit_threshold(spark):
    rows = [(f"s{i:04d}", "F" if i % 3 else "M", i % 97) for i in range(2400)]
    df = spark.createDataFrame(rows, "SongID string, g string, score long")
    ranked = balanced_top_k(df, "g", "score", 1500).orderBy("rank").collect()
    assert len(ranked) == 1500 and [r["rank"] for r in ranked] == list(range(1, 1501))
    assert sum(r["g"] == "M" for r in ranked) == 750


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbering_many_rows_with_other_columns(spark, reuse):
    """Beyond the range sample, with all columns read, whether or not Spark reuses exchanges."""
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(60_000).selectExpr("sha1(cast(id AS string)) AS name", "id % 7 AS other", "id")
        rows = global_row_number(df, ["name"]).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    expected = sorted((hashlib.sha1(str(i).encode()).hexdigest(), i % 7, i) for i in range(60_000))
    assert sorted((r["position"], r["name"], r["other"], r["id"]) for r in rows) == [(k + 1, *e) for k, e in enumerate(expected)]
