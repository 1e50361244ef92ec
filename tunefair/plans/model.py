"""Popularity models on the chronological split, and rankings of their scores.

Training reads the stored split tables, so the fit's repeated passes never
recompute the catalog chain. Forests are fitted with a fixed seed on a fixed
partitioning sorted by SongID, which makes the same data and settings give
the same model and predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefair.operators.ranking import balanced_top_k, global_row_number, top_k
from tunefair.operators.stats import correlation_pairs
from tunefair.plans.catalog import build, clean, distinct_features, prepared_catalog, read_splits, split_catalog, store_splits
from tunefair.plans.features import collect_features
from tunefair.plans.labels import artist_labels
from tunefair.plans.search import collect_hits
from tunefair.schemas import FEATURES, GENDER_CODES, TRACK_COLUMNS
from tunefair.session import new_run_dir, shared_dir
from tunefair.sources import path_exists, path_version, read_table, table_path, write_stage

# Predictors, in order; Artist, SongID and the label never enter them.
PREDICTORS = ("Gender", "Year", *FEATURES)
LABEL = "Popularity"
# Popularity is a class from 0 to 100; the label metadata names all of them,
# since Spark would otherwise infer the count from the largest label seen.
N_CLASSES = 101


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 20
    max_depth: int = 8
    max_bins: int = 16
    min_instances_per_node: int = 20
    feature_subset: str = "all"
    seed: int = 20200601
    # Fit partitions; None takes one per ``rows_per_partition`` train rows (at
    # least 8). A count fixed by the data keeps fits repeatable.
    partitions: int | None = None
    rows_per_partition: int = 500_000
    # Split statistics per task; with 101 classes they dominate executor
    # memory. None sizes them from the heap each concurrent task can use.
    max_memory_mb: int | None = None


def usable(df: DataFrame) -> DataFrame:
    """Rows a model can use: a known Year (the only column cleaning may leave NULL)."""
    return df.where(F.col("Year").isNotNull())


def assembler(predictors: Sequence[str] = PREDICTORS) -> VectorAssembler:
    """Packs the predictors into one vector column."""
    return VectorAssembler(inputCols=list(predictors), outputCol="features")


def training_frame(prepared: DataFrame) -> DataFrame:
    """SongID, the label as DOUBLE and the 13 predictors packed in one vector."""
    rows = usable(prepared).select("SongID", F.col(LABEL).cast("double").alias("label"), *PREDICTORS)
    return assembler().transform(rows).select("SongID", "label", "features")


def assemble_training_frame(spark: SparkSession, root: str) -> DataFrame:
    """SongID, the label as DOUBLE and the predictors as an array, one row per usable prepared track."""
    frame = training_frame(prepared_catalog(spark, root))
    return frame.select("SongID", "label", vector_to_array("features").alias("features"))


def _fit_input(train: DataFrame, settings: ForestSettings, classes: int | None) -> DataFrame:
    label = F.col(LABEL).cast("double")
    if classes:
        label = label.alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": classes}})
    else:
        label = label.alias("label")
    rows = usable(train).select("SongID", label, *PREDICTORS)
    parts = settings.partitions or max(8, -(-rows.count() // settings.rows_per_partition))
    return rows.repartition(parts, "SongID").sortWithinPartitions("SongID")


def _memory_units(text: str) -> int:
    """Megabytes in a Spark memory setting such as '4g' or '512m'."""
    text = text.strip().lower()
    scale = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    return int(float(text[:-1]) * scale[text[-1]]) if text[-1] in scale else int(int(text) / (1024 * 1024))


def split_memory_mb(spark: SparkSession) -> int:
    """Memory for one task's split statistics: an eighth of the heap share of
    each concurrently running task, between 8 and 32 MB. Larger buffers only
    make each pass shuffle more mostly-empty statistics."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        heap_mb = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() // (1024 * 1024)
        tasks = sc.defaultParallelism
    else:
        heap_mb = _memory_units(sc.getConf().get("spark.executor.memory", "1g"))
        tasks = int(sc.getConf().get("spark.executor.cores", "1"))
    return int(min(32, max(8, heap_mb / (8 * max(tasks, 1)))))


def fit_forest(train: DataFrame, task: str = "classify", settings: ForestSettings = ForestSettings(), predictors: Sequence[str] = PREDICTORS) -> PipelineModel:
    """Fit a random forest of Popularity on ``train`` only."""
    common = dict(
        featuresCol="features",
        labelCol="label",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_instances_per_node,
        seed=settings.seed,
        maxMemoryInMB=settings.max_memory_mb or split_memory_mb(train.sparkSession),
        featureSubsetStrategy=settings.feature_subset,
    )
    if task == "classify":
        forest = RandomForestClassifier(**common)
        classes = N_CLASSES
    elif task == "regress":
        forest = RandomForestRegressor(**common)
        classes = None
    else:
        raise ValueError(f"unknown task {task!r}")
    return Pipeline(stages=[assembler(predictors), forest]).fit(_fit_input(train, settings, classes))


# A class other than the floor class is allowed only when the forest finds it
# this many times as probable: vote shares of rare classes are noisy, and the
# margin keeps the exact-hit rate from dropping below the floor class's.
FLOOR_MARGIN = 2.0


@F.pandas_udf(T.LongType())
def median_class(probability: pd.Series, floor_class: pd.Series) -> pd.Series:
    """The class closest to the median of each row's class distribution, among
    the floor class and the classes ``FLOOR_MARGIN`` times as probable as it
    (ties to the smaller).

    The median minimises the expected absolute error; admitting only classes
    more likely than the floor class keeps the expected exact-hit rate at or
    above that of always predicting the floor class.
    """
    if probability.empty:
        return pd.Series([], dtype="int64")
    p = np.stack(probability.to_numpy())
    floor = floor_class.to_numpy().astype(np.int64)
    rows = np.arange(len(p))
    median = np.argmax(np.cumsum(p, axis=1) >= 0.5 * p.sum(axis=1, keepdims=True), axis=1)
    allowed = p >= FLOOR_MARGIN * p[rows, floor][:, None]
    allowed[rows, floor] = True
    distance = np.where(allowed, np.abs(np.arange(p.shape[1])[None, :] - median[:, None]), p.shape[1] + 1)
    return pd.Series(np.argmin(distance, axis=1).astype(np.int64))


def most_frequent(train: DataFrame, col: str = LABEL) -> int | None:
    """The most frequent value of ``col`` in train (ties to the smaller): one
    scalar from a distributed aggregation."""
    freq = usable(train).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    return freq.agg(F.max_by(col, F.struct("_c", -F.col(col))).alias("v")).first()["v"]


def train_mean(train: DataFrame, col: str = LABEL) -> float | None:
    """Mean of ``col`` over the usable train rows, as one scalar."""
    return usable(train).agg(F.avg(col).alias("v")).first()["v"]


def predict(model: PipelineModel, rows: DataFrame, task: str = "classify", mode: int | None = None) -> DataFrame:
    """Score rows without looking at their label: SongID, Gender and prediction.

    A classifier's prediction is ``median_class`` of its class probabilities
    with train's most frequent class (``mode``) as the floor; a regression is
    clipped to the label range 0 to 100.
    """
    scored = model.transform(usable(rows).select("SongID", *PREDICTORS))
    if task == "classify":
        if mode is None:
            prediction = F.col("prediction").cast("long")
        else:
            prediction = median_class(vector_to_array("probability"), F.lit(int(mode)))
    else:
        prediction = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0))
    return scored.select("SongID", "Gender", prediction.alias("prediction"))


def stored_split(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Compute the split of the raw tables in ``root`` and store its parts under ``out``."""
    return store_splits(split_catalog(spark, root), f"{out}/split")


def _with_label(pred: DataFrame, part: DataFrame) -> DataFrame:
    return pred.join(part.select("SongID", LABEL), "SongID")


def model_popularity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean and split the catalog, fit the classifier on train, store it, and
    predict the validation part: SongID, true Popularity and predicted class."""
    out = out or new_run_dir(spark, "classifier")
    parts = stored_split(spark, root, out)
    model = fit_forest(parts["train"], "classify")
    model.write().save(f"{out}/model")
    pred = predict(model, parts["validation"], "classify", most_frequent(parts["train"]))
    return _with_label(pred, parts["validation"]).select("SongID", LABEL, "prediction")


def _models_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/tunefair/popularity-models"


def _catalog_version(spark: SparkSession, root: str) -> str:
    return " ".join(path_version(spark, table_path(root, name)) for name in ("track_hits", "artist_records", "feature_rows", "legacy_feature_rows"))


def fit_popularity_model(spark: SparkSession, root: str, out: str) -> tuple[PipelineModel, dict[str, DataFrame]]:
    """Fit the forest regression on the train part and store it under ``out`` with all
    parts. It is entered in the list of stored models once both are complete."""
    parts = stored_split(spark, root, out)
    model = fit_forest(parts["train"], "regress")
    model.write().save(f"{out}/model")
    entry = spark.range(1).select(
        F.lit(root).alias("root"), F.lit(_catalog_version(spark, root)).alias("version"), F.array(*map(F.lit, PREDICTORS)).alias("predictors"), F.lit(out).alias("out"), F.current_timestamp().alias("stored_at")
    )
    entry.write.mode("append").parquet(_models_path(spark))
    return model, parts


def stored_popularity_model(spark: SparkSession, root: str) -> tuple[PipelineModel, dict[str, DataFrame]] | None:
    """The newest stored model of the tables in ``root`` as they are now, with its
    train, validation and test parts, or None. A model with other predictors than
    today's, or one whose files are gone, is passed over."""
    if not path_exists(spark, _models_path(spark)):
        return None
    models = spark.read.parquet(_models_path(spark)).where((F.col("root") == root) & (F.col("version") == _catalog_version(spark, root)))
    fitting = models.where(F.col("predictors") == F.array(*map(F.lit, PREDICTORS))).orderBy(F.desc("stored_at"))
    for entry in fitting.select("out").toLocalIterator():
        if path_exists(spark, f"{entry['out']}/model") and path_exists(spark, f"{entry['out']}/split"):
            return PipelineModel.load(f"{entry['out']}/model"), read_splits(spark, f"{entry['out']}/split")
    return None


def popularity_model(spark: SparkSession, root: str) -> tuple[PipelineModel, dict[str, DataFrame]]:
    """The stored model of the tables in ``root``, fitted now only if there is none."""
    return stored_popularity_model(spark, root) or fit_popularity_model(spark, root, new_run_dir(spark, "regressor"))


def popularity_forest_regression(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit a forest regression on the train part, store it, and score the validation and test parts."""
    model, parts = fit_popularity_model(spark, root, out or new_run_dir(spark, "regressor"))
    scored = [_with_label(predict(model, parts[p], "regress"), parts[p]).withColumn("split", F.lit(p)) for p in ("validation", "test")]
    return scored[0].unionByName(scored[1]).select("SongID", "split", LABEL, "prediction")


def score_new_tracks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predicted popularity of the tracks found by new searches that the prepared
    catalog lacks. The stored model is loaded, and the scores are stored."""
    out = out or new_run_dir(spark, "new-tracks")
    model, parts = popularity_model(spark, root)
    hits = collect_hits(read_table(spark, root, "search_responses"), artist_labels(spark, root)).withColumnRenamed("SongId", "SongID")
    fresh = clean(build(hits.select(*TRACK_COLUMNS), distinct_features(collect_features(read_table(spark, root, "feature_responses")))))
    for part in parts.values():
        fresh = fresh.join(part.select("SongID"), "SongID", "left_anti")
    fresh = write_stage(usable(fresh), f"{out}/tracks")
    scores = fresh.drop("Gender").join(predict(model, fresh, "regress"), "SongID")
    return write_stage(scores.select("SongID", "Artist", "Gender", "Year", LABEL, "prediction"), f"{out}/scores")


def squared_error(model: PipelineModel, part: DataFrame) -> float | None:
    """Root mean squared error of a regression over the usable rows of ``part``."""
    error = F.col("prediction") - F.col(LABEL)
    return _with_label(predict(model, part, "regress"), part).agg(F.sqrt(F.avg(error * error))).first()[0]


# Trees and depth of the forests that tuning compares.
TUNED_SETTINGS = ((10, 4), (20, 6), (20, 8), (40, 6))


def tune_popularity_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit one forest regression per setting on the train part, choose the one with the
    lowest error on the validation part, store it, and measure it once on the test part."""
    out = out or new_run_dir(spark, "tuning")
    stored = stored_popularity_model(spark, root)
    parts = stored[1] if stored else stored_split(spark, root, out)
    models = [fit_forest(parts["train"], "regress", replace(ForestSettings(), num_trees=n, max_depth=d)) for n, d in TUNED_SETTINGS]
    errors = [squared_error(m, parts["validation"]) for m in models]
    best = min(range(len(models)), key=lambda i: (errors[i] is None, errors[i] or 0, i))
    models[best].write().save(f"{out}/model")
    test = squared_error(models[best], parts["test"])
    rows = [(i + 1, n, d, errors[i], i == best, test if i == best else None) for i, (n, d) in enumerate(TUNED_SETTINGS)]
    return spark.createDataFrame(rows, "setting_no int, num_trees int, max_depth int, validation_rmse double, chosen boolean, test_rmse double")


def underexposed_tracks(spark: SparkSession, root: str, folds: int = 3, out: str | None = None) -> DataFrame:
    """Tracks ranked by how far their popularity falls short of what year and sound
    suggest, within each gender.

    Each track's expected popularity comes from a forest fitted on the other folds,
    so its own popularity never counts. Gender and artist are no predictors, since
    an existing disadvantage would then pass as normal.
    """
    out = out or new_run_dir(spark, "underexposed")
    fold = F.pmod(F.xxhash64("SongID"), F.lit(folds))
    rows = write_stage(usable(prepared_catalog(spark, root)), f"{out}/prepared")
    scores = None
    for i in range(folds):
        model = fit_forest(rows.where(fold != i), "regress", predictors=[p for p in PREDICTORS if p != "Gender"])
        own = predict(model, rows.where(fold == i), "regress").select("SongID", F.col("prediction").alias("expected"))
        scores = own if scores is None else scores.union(own)
    gaps = rows.select("SongID", "Artist", "Gender", LABEL).join(scores, "SongID").withColumn("gap", F.col("expected") - F.col(LABEL))
    gaps = write_stage(gaps.withColumn("_shortfall", -F.col("gap")), f"{out}/gaps")
    ranked = [global_row_number(gaps.where(F.col("Gender") == g), ["_shortfall", "SongID"], "rank") for g in GENDER_CODES.values()]
    return ranked[0].unionByName(ranked[1]).select("SongID", "Artist", "Gender", LABEL, "expected", "gap", F.col("rank").cast("long").alias("rank"))


def model_validation_error(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both forests and two constant baselines (train's most frequent value and
    train's mean) scored on validation by mae, rmse and exact-hit share, all
    from one aggregation."""
    out = out or new_run_dir(spark, "model_errors")
    parts = stored_split(spark, root, out)
    classifier = fit_forest(parts["train"], "classify")
    regressor = fit_forest(parts["train"], "regress")
    classifier.write().save(f"{out}/classifier")
    regressor.write().save(f"{out}/regressor")
    mode, mean = most_frequent(parts["train"]), train_mean(parts["train"])

    truth = usable(parts["validation"]).select("SongID", LABEL)
    cls = predict(classifier, parts["validation"], "classify", mode).select("SongID", F.col("prediction").alias("_cls"))
    reg = predict(regressor, parts["validation"], "regress").select("SongID", F.col("prediction").alias("_reg"))
    scored = truth.join(cls, "SongID").join(reg, "SongID").select(
        "*", F.lit(mode).cast("double").alias("_mode"), F.lit(mean).cast("double").alias("_mean")
    )
    models = {"classifier": "_cls", "regressor": "_reg", "constant_mode": "_mode", "constant_mean": "_mean"}
    aggs = [a for name, col in models.items() for a in _metric_aggs(col, name)]
    wide = scored.agg(*aggs)
    entries = [(m, metric) for m in models for metric in ("mae", "rmse", "exact_share")]
    body = ", ".join(f"'{m}', '{metric}', `{m}__{metric}`" for m, metric in entries)
    return wide.selectExpr(f"stack({len(entries)}, {body}) as (model, metric, value)")


def _metric_aggs(col: str, name: str) -> list:
    pred = F.col(col).cast("double")
    truth = F.col(LABEL).cast("double")
    err = pred - truth
    return [
        F.avg(F.abs(err)).alias(f"{name}__mae"),
        F.sqrt(F.avg(err * err)).alias(f"{name}__rmse"),
        F.avg((pred == truth).cast("double")).alias(f"{name}__exact_share"),
    ]


def _test_scores(spark: SparkSession, root: str) -> DataFrame:
    model, parts = popularity_model(spark, root)
    return predict(model, parts["test"], "regress")


def predicted_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k test tracks with the highest popularity predicted by the stored model."""
    best = top_k(_test_scores(spark, root), "prediction", k)
    return best.select("rank", "SongID", "Gender", "prediction")


def predicted_balanced_ranking(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The gender-balanced top k of test tracks by predicted popularity."""
    ranked = balanced_top_k(_test_scores(spark, root), "Gender", "prediction", k)
    return ranked.select("rank", "SongID", "Gender", "prediction")


def popularity_feature_importance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which predictors drive popularity: the regression forest's importance of
    each of the 13 predictors (they sum to 1), ranked, next to each
    predictor's Pearson correlation with Popularity on the train part. The stored
    model is used unless ``out`` names a place for a new one."""
    fitted, parts = fit_popularity_model(spark, root, out) if out else popularity_model(spark, root)
    weights = [float(w) for w in fitted.stages[-1].featureImportances.toArray()]
    corr = correlation_pairs(usable(parts["train"]), [LABEL, *PREDICTORS]).where(
        (F.col("col_a") == LABEL) & (F.col("col_b") != LABEL)
    )
    importance = F.element_at(F.create_map(*[x for p, w in zip(PREDICTORS, weights) for x in (F.lit(p), F.lit(w))]), F.col("col_b"))
    scored = corr.select(F.col("col_b").alias("predictor"), importance.alias("importance"), F.col("corr").alias("correlation"))
    return top_k(scored, "importance", len(PREDICTORS), tiebreak="predictor").select("rank", "predictor", "importance", "correlation")
