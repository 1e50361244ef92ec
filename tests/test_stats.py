"""Statistics operators against numpy on rows built here."""

import math

import numpy as np

from tunefair.operators.approx import approx_distinct, approx_quantiles
from tunefair.operators.stats import column_summary, correlation_pairs, correlation_table
from tunefair.plans import tracks


def test_correlation_matches_numpy_and_nulls_constants(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(size=200)
    b = 2 * a + rng.normal(size=200)
    year = 2000 + rng.integers(0, 20, size=200) + 1e-3 * a
    rows = [(float(x), float(y), float(z), 5.0) for x, y, z in zip(a, b, year)]
    df = spark.createDataFrame(rows, "a double, b double, year double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_pairs(df, ["a", "b", "year", "c"]).collect()}
    ref = np.corrcoef(np.vstack([a, b, year]))
    names = ["a", "b", "year"]
    for i, x in enumerate(names):
        for j, y in enumerate(names):
            assert math.isclose(got[(x, y)], ref[i, j], abs_tol=1e-9)
    assert got[("c", "c")] == 1.0 and got[("a", "c")] is None and got[("c", "year")] is None
    table = correlation_table(correlation_pairs(df, ["a", "b", "c"]), ["a", "b", "c"]).collect()
    assert [r["column"] for r in table] == ["a", "b", "c"]
    assert table[1]["a"] == table[0]["b"]


def test_correlation_with_one_row_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_pairs(df, ["a", "b"]).collect()}
    assert got == {("a", "a"): 1.0, ("b", "b"): 1.0, ("a", "b"): None, ("b", "a"): None}


def test_column_summary(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, None), (6.0, None)], "x double, y double")
    got = {r["feature"]: r for r in column_summary(df, ["x", "y"]).collect()}
    assert got["x"]["n"] == 3 and math.isclose(got["x"]["mean"], 3.0) and math.isclose(got["x"]["stddev"], np.std([1, 2, 6], ddof=1))
    assert got["y"]["n"] == 1 and got["y"]["stddev"] is None and got["y"]["min"] == 3.0


def test_approx_quantiles_within_rank_error(spark):
    values = [(g, v) for g in (0, 1) for v in range(1000 + 500 * g)]
    df = spark.createDataFrame(values, "g int, v long")
    for r in approx_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9], 0.01).collect():
        n = 1000 + 500 * r["g"]
        assert abs((r["value"] + 1) - math.ceil(r["q"] * n)) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    rows = [(s, f"name{i % (100 * s)}") for s in (1, 2, 3) for i in range(5000)]
    df = spark.createDataFrame(rows, "shard int, Artist string")
    for r in approx_distinct(df, ["shard"], "Artist").collect():
        assert abs(r["approx"] - 100 * r["shard"]) <= 0.05 * 100 * r["shard"]


def test_distinct_artists_per_round_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r["shard"]: r["artists"] for r in tracks.shard_census(spark, root).where("shard IS NOT NULL").collect()}
    found = {r["shard"]: r["approx_artists"] for r in tracks.approx_distinct_artists_per_shard(spark, root).where("shard IS NOT NULL").collect()}
    assert exact.keys() == found.keys()
    assert all(abs(found[s] - n) <= 0.05 * n for s, n in exact.items())
