"""Stored popularity models: found, reused, chosen and applied to new tracks."""

import pytest
from pyspark.sql import functions as F

from tunefair.plans import catalog, model


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def rmse(df, prediction):
    return df.agg(F.sqrt(F.avg((prediction - F.col("Popularity")) ** 2))).first()[0]


def test_a_stored_model_is_loaded_and_not_fitted(spark, root, monkeypatch):
    fitted, parts = model.popularity_model(spark, root)
    expected = model.predict(fitted, parts["test"], "regress").orderBy("SongID").collect()

    def no_fit(*_, **__):
        raise AssertionError("fitted again")

    monkeypatch.setattr(model, "fit_forest", no_fit)
    again, parts = model.popularity_model(spark, root)
    assert model.predict(again, parts["test"], "regress").orderBy("SongID").collect() == expected
    best = model.predicted_top_k(spark, root, 5).orderBy("rank").collect()
    assert [r["SongID"] for r in best] == [r["SongID"] for r in sorted(expected, key=lambda r: (-r["prediction"], r["SongID"]))[:5]]
    monkeypatch.setattr(model, "PREDICTORS", model.PREDICTORS[:-1])
    assert model.stored_popularity_model(spark, root) is None


def test_new_tracks(spark, root):
    scores = model.score_new_tracks(spark, root).cache()
    assert scores.count() == scores.select("SongID").distinct().count() > 0
    assert scores.join(catalog.prepared_catalog(spark, root), "SongID").count() == 0
    assert scores.where("prediction NOT BETWEEN 0 AND 100 OR Year IS NULL").count() == 0
    mean = model.train_mean(model.popularity_model(spark, root)[1]["train"])
    assert rmse(scores, F.col("prediction")) < rmse(scores, F.lit(mean))


def test_tuning(spark, root):
    rows = model.tune_popularity_model(spark, root).orderBy("setting_no").collect()
    assert [(r["setting_no"], r["num_trees"], r["max_depth"]) for r in rows] == [(i, *s) for i, s in enumerate(model.TUNED_SETTINGS, 1)]
    best = min(rows, key=lambda r: (r["validation_rmse"], r["setting_no"]))
    assert [r["chosen"] for r in rows] == [r is best for r in rows] == [r["test_rmse"] is not None for r in rows]
    parts = model.popularity_model(spark, root)[1]
    assert best["validation_rmse"] < rmse(model.usable(parts["validation"]), F.lit(model.train_mean(parts["train"])))


def test_underexposed_tracks(spark, root):
    rows = model.underexposed_tracks(spark, root).collect()
    truth = {r["SongID"]: r for r in model.usable(catalog.prepared_catalog(spark, root)).collect()}
    assert len(rows) == len(truth) and all(r["Popularity"] == truth[r["SongID"]]["Popularity"] and r["gap"] == r["expected"] - r["Popularity"] for r in rows)
    for gender in (0, 1):
        own = sorted((r for r in rows if r["Gender"] == gender), key=lambda r: (-r["gap"], r["SongID"]))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
    mean = sum(r["Popularity"] for r in rows) / len(rows)
    assert sum(r["gap"] ** 2 for r in rows) < sum((r["Popularity"] - mean) ** 2 for r in rows)
