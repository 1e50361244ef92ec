"""Label resolution, credit matching and year parsing on rows built here."""

from pyspark.sql import functions as F

from tunefair import functions as tf
from tunefair.plans.labels import resolve_labels
from tunefair.plans.search import collect_hits
from tunefair.schemas import ARTIST_RECORDS, SEARCH_RESPONSES


def records(spark, pairs):
    rows = [(i, f"g{i}", n, n, g, None, None, None, None, None) for i, (n, g) in enumerate(pairs)]
    return spark.createDataFrame(rows, ARTIST_RECORDS)


def test_resolve_labels_edge_cases(spark):
    pairs = [
        ("a1", "Female"),
        ("a2", "Male"), ("a2", "Male"),
        ("a3", "Female"), ("a3", "Male"), ("a3", "Male"),
        ("a4", "Female"), ("a4", "Other"), ("a4", None),
        ("a5", "female"),
        ("a6", " Male"),
        ("A1", "Male"),
        (None, "Male"),
        ("é", "Female"), ("é", "Male"),
    ]
    got = {(r["name"], r["gender"]) for r in resolve_labels(records(spark, pairs)).collect()}
    assert got == {("a1", "Female"), ("a2", "Male"), ("a4", "Female"), ("A1", "Male"), (None, "Male"),
                   ("é", "Female"), ("é", "Male")}


def test_resolve_labels_ignores_repeats(spark):
    pairs = [("x", "Female"), ("y", "Male"), ("z", "Female"), ("z", "Male")]
    once = sorted(map(tuple, resolve_labels(records(spark, pairs)).collect()))
    thrice = sorted(map(tuple, resolve_labels(records(spark, pairs * 3)).collect()))
    assert once == thrice == [("x", "Female"), ("y", "Male")]


def response(rid, query, items, error=None):
    tracks = None if error else {"items": items}
    return (rid, query, 1, 0, None, error, tracks)


def item(sid, credits, date="2001-02-03", pop=5):
    return {"id": sid, "popularity": pop, "artists": None if credits is None else [{"name": c} for c in credits],
            "album": {"release_date": date}}


def test_credit_match_rules(spark):
    rows = [
        response(1, "Ann", [item("t1", ["Ann"]), item("t2", ["Bo", "Annex Trio"]), item("t3", ["Ann", "Anna"]),
                            item("t4", ["ann"]), item("t5", []), item("t6", None), item("t7", [None])]),
        response(2, "A%", [item("t8", ["Ann"]), item("t9", ["xA%y"])]),
        response(3, "", [item("t10", ["Bo"]), item("t11", [None])]),
        response(4, "Ann", None, error="timeout"),
        response(5, "Nobody", [item("t12", ["Nobody"])]),
    ]
    responses = spark.createDataFrame(rows, SEARCH_RESPONSES)
    labels = spark.createDataFrame([("Ann", "Female"), ("A%", "Male"), ("", "Male")], "name string, gender string")
    got = sorted((r["response_id"], r["item_pos"], r["SongId"]) for r in collect_hits(responses, labels).collect())
    assert got == [(1, 1, "t1"), (1, 2, "t2"), (1, 3, "t3"), (2, 2, "t9"), (3, 1, "t10")]


def test_hits_keep_only_the_first_page(spark):
    items = [item(f"t{i:02d}", ["Cy"]) for i in range(60)]
    responses = spark.createDataFrame([response(1, "Cy", items)], SEARCH_RESPONSES)
    labels = spark.createDataFrame([("Cy", "Male")], "name string, gender string")
    hits = collect_hits(responses, labels)
    assert hits.count() == 50
    assert hits.agg(F.max("item_pos")).first()[0] == 50


def test_release_year_and_whole_number(spark):
    df = spark.createDataFrame([(d,) for d in ["1999-03-07", "1999-03", "1999", "0000", "", None, "12ab"]], "d string")
    got = df.select(tf.release_year("d").alias("t"), tf.whole_number(tf.release_year("d")).alias("y")).collect()
    assert [(r["t"], r["y"]) for r in got] == [
        ("1999", 1999), ("1999", 1999), ("1999", 1999), ("0000", 0), ("", None), (None, None), ("12ab", None)
    ]


def test_encode_gender_is_exact(spark):
    df = spark.createDataFrame([(g,) for g in ["Female", "Male", "female", " Male", "Other", None]], "g string")
    assert [r[0] for r in df.select(tf.encode_gender("g")).collect()] == [1, 0, None, None, None, None]
