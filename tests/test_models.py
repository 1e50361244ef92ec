"""Model checks: fitted on train only, one prediction per usable row, no label
among the predictors, better than constant baselines, and repeatable."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tunefair.operators.ranking import balanced_top_k
from tunefair.plans import model


@pytest.fixture(scope="module")
def parts(spark, data_dir):
    return model.stored_split(spark, f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="model-"))


@pytest.fixture(scope="module")
def classifier(parts):
    return model.fit_forest(parts["train"], "classify")


@pytest.fixture(scope="module")
def regressor(parts):
    return model.fit_forest(parts["train"], "regress")


def test_predictors_exclude_label_and_ids():
    assert "Popularity" not in model.PREDICTORS
    assert "Artist" not in model.PREDICTORS and "SongID" not in model.PREDICTORS
    assert len(model.PREDICTORS) == 13


def with_truth(pred, part):
    return pred.join(part.select("SongID", "Popularity"), "SongID")


def test_classifier_beats_constant_baselines(parts, classifier):
    mode = model.most_frequent(parts["train"])
    median = model.usable(parts["train"]).approxQuantile("Popularity", [0.5], 0)[0]
    pred = with_truth(model.predict(classifier, parts["validation"], "classify", mode), parts["validation"])
    usable = model.usable(parts["validation"]).count()
    assert pred.count() == usable == pred.select("SongID").distinct().count()
    m = pred.agg(
        F.avg((F.col("prediction") == F.col("Popularity")).cast("double")).alias("hit"),
        F.avg((F.col("Popularity") == mode).cast("double")).alias("mode_hit"),
        F.avg(F.abs(F.col("prediction") - F.col("Popularity"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("Popularity"))).alias("median_mae"),
        F.min("prediction").alias("lo"),
        F.max("prediction").alias("hi"),
    ).first()
    assert m["hit"] >= m["mode_hit"]
    assert m["mae"] < m["median_mae"]
    assert 0 <= m["lo"] and m["hi"] <= 100


def test_regressor_beats_the_mean(parts, regressor):
    mean = model.train_mean(parts["train"])
    pred = with_truth(model.predict(regressor, parts["validation"], "regress"), parts["validation"])
    m = pred.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("Popularity")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("Popularity")) ** 2)).alias("mean_rmse"),
    ).first()
    assert m["rmse"] < m["mean_rmse"]


def test_same_data_gives_same_predictions(parts, regressor):
    again = model.fit_forest(parts["train"], "regress")
    a = {r["SongID"]: r["prediction"] for r in model.predict(regressor, parts["test"], "regress").collect()}
    b = {r["SongID"]: r["prediction"] for r in model.predict(again, parts["test"], "regress").collect()}
    assert a == b


def test_predicted_ranking_is_balanced(parts, regressor):
    scored = model.predict(regressor, parts["test"], "regress")
    ranked = [r["Gender"] for r in balanced_top_k(scored, "Gender", "prediction", 100).orderBy("rank").collect()]
    supply = {g: scored.where(F.col("Gender") == g).count() for g in (0, 1)}
    for j in range(2, len(ranked) + 1, 2):
        prefix = ranked[:j]
        if all(prefix.count(g) < supply[g] for g in (0, 1)):
            assert prefix.count(0) == prefix.count(1)


def test_median_class_rule(spark):
    probs = [([0.5, 0.2, 0.3], 0), ([0.1, 0.1, 0.8], 0), ([0.3, 0.0, 0.7], 0), ([0.2, 0.35, 0.45], 0)]
    df = spark.createDataFrame(probs, "p array<double>, floor int")
    got = [r[0] for r in df.select(model.median_class("p", "floor")).collect()]
    # median of row 1 is class 0; row 2 class 2 is 8x as likely; row 3 class 2 is
    # only 2.3x; row 4's median class 1 is under twice as likely as class 0.
    assert got == [0, 2, 2, 0]


def test_feature_importance_ranks_every_predictor(spark, data_dir):
    result = model.popularity_feature_importance(spark, f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="imp-"))
    rows = sorted(result.collect(), key=lambda r: r["rank"])
    assert sorted(r["predictor"] for r in rows) == sorted(model.PREDICTORS)
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert [r["rank"] for r in rows] == list(range(1, 14))
    assert rows[0]["predictor"] == "danceability"
