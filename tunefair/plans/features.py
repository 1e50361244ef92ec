"""Audio features: batch lookup responses and the flat feature shards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefair import functions as tf
from tunefair.operators.dedup import complete_rows as drop_incomplete
from tunefair.operators.lookup import answers_from_table, ask_in_waves
from tunefair.operators.nested import route_failures, zip_results
from tunefair.operators.ranking import batch_keys
from tunefair.schemas import FEATURES, RAW_TABLES
from tunefair.session import new_run_dir
from tunefair.sources import read_feature_shards as read_shards
from tunefair.sources import read_table, write_stage

# Track ids per audio-feature lookup call.
BATCH_SIZE = 50


def zipped_answers(responses: DataFrame) -> DataFrame:
    """Successful batches, one row per position of the longer of the id list
    and the answer list: batch_id, pos, ``_id``, ``_answer`` and ``_n_ids``."""
    ok, _ = route_failures(responses, "audio_features")
    ok = ok.withColumn("_n_ids", F.size("song_ids"))
    return zip_results(ok, "song_ids", "audio_features", keep=["batch_id", "_n_ids"])


def collect_features(responses: DataFrame) -> DataFrame:
    """One flat feature row per requested id that got an answer: batch_id,
    pos, SongID and the 11 features with NaN given as NULL. An id answered in
    several batches gives several rows."""
    z = zipped_answers(responses)
    answered = z.where((F.col("pos") <= F.col("_n_ids")) & F.col("_answer").isNotNull())
    return answered.select(
        "batch_id", "pos", F.col("_id").alias("SongID"), *[tf.nan_to_null(F.col("_answer")[f]).alias(f) for f in FEATURES]
    )


def collect_audio_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the retry table of failed batches and the feature shard; both
    writes fail if their target exists. Returns the stored shard."""
    out = out or new_run_dir(spark, "feature_shard")
    responses = read_table(spark, root, "feature_responses")
    _, retry = route_failures(responses, "audio_features")
    write_stage(retry.select("batch_id", "shard", "fetched_at", "song_ids", "error"), f"{out}/retry")
    return write_stage(collect_features(responses), f"{out}/features")


def zip_feature_results(spark: SparkSession, root: str) -> DataFrame:
    """Each requested id of a successful batch next to the answer at its position, NaN kept as stored."""
    z = zipped_answers(read_table(spark, root, "feature_responses"))
    return z.select(
        "batch_id",
        "pos",
        F.col("_id").alias("SongID"),
        F.col("_answer").isNotNull().alias("answered"),
        *[F.col("_answer")[f].alias(f) for f in FEATURES],
    )


def normalize_missing_features(spark: SparkSession, root: str) -> DataFrame:
    """Flat feature rows with every NaN cell given as NULL, so missing has one representation."""
    rows = read_table(spark, root, "feature_rows")
    return rows.select("SongID", *[tf.nan_to_null(f).alias(f) for f in FEATURES], "shard")


def complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with every value present: no NULL anywhere, no NaN feature."""
    return drop_incomplete(read_table(spark, root, "feature_rows"))


def read_feature_shards(spark: SparkSession, root: str) -> DataFrame:
    """Both flat feature shards appended by name, key and mode as DOUBLE."""
    return read_shards(spark, root)


def conflicting_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Track ids whose feature rows disagree: the number of distinct versions
    (NaN equal to NaN, NULL to NULL), all rows, and the shards holding them."""
    shards = read_shards(spark, root)
    versions = shards.groupBy("SongID", *FEATURES).agg(F.count(F.lit(1)).alias("_rows"), F.collect_set("shard").alias("_sh"))
    per_id = versions.groupBy("SongID").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_rows").alias("rows"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("_sh")))).alias("shards"),
    )
    return per_id.where(F.col("versions") >= 2)


def feature_lookup_batches(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    """Distinct stored track ids in ascending order, cut into lookup batches."""
    ids = read_table(spark, root, "track_hits").select(F.col("SongId"))
    batches = batch_keys(ids, "SongId", size)
    return batches.select("batch_no", F.col("SongIds").alias("song_ids"), "n_ids")


def pending_ids(spark: SparkSession, root: str, responses: DataFrame) -> DataFrame:
    """Distinct stored track ids that have neither a flat feature row nor a
    non-NULL answer in ``responses``."""
    ids = read_table(spark, root, "track_hits").select(F.col("SongId").alias("SongID")).distinct()
    answered = read_shards(spark, root).select("SongID").unionByName(collect_features(responses).select("SongID")).distinct()
    return ids.join(answered, "SongID", "left_anti")


def resume_pending_feature_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stored track ids still without features, flagged when already requested."""
    responses = read_table(spark, root, "feature_responses")
    pending = pending_ids(spark, root, responses)
    requested = (
        responses
        .select(F.explode("song_ids").alias("SongID"))
        .distinct()
        .withColumn("requested", F.lit(True))
    )
    return pending.join(requested, "SongID", "left").select("SongID", F.coalesce("requested", F.lit(False)).alias("requested"))


def look_up_features(
    pending: DataFrame, ask: Callable[[DataFrame], DataFrame], out: str, first_batch: int = 0, shard: str = "lookup", size: int = BATCH_SIZE
) -> DataFrame:
    """Ask for the features of all ``pending`` ids, ``size`` in a call, and return the
    stored answers, one row per call in the shape of ``feature_responses``.

    ``ask`` turns rows (batch_no, song_ids) into rows that also have
    ``audio_features`` and ``error``, as ``enrich_batches`` or
    ``answers_from_table`` do. A failed call is stored with its error, and its ids
    stay pending. Batches are numbered from ``first_batch``. With the same ``out``
    an interrupted job goes on where it stopped.
    """
    batches = batch_keys(pending.select("SongID"), "SongID", size).select("batch_no", F.col("SongIDs").alias("song_ids"))

    def answered(some: DataFrame) -> DataFrame:
        columns = {"batch_id": F.col("batch_no") + first_batch, "shard": F.lit(shard), "fetched_at": F.current_timestamp()}
        answers = F.col("audio_features").cast(RAW_TABLES["feature_responses"]["audio_features"].dataType)
        return ask(some).withColumns(columns).withColumn("audio_features", answers).select("batch_no", *RAW_TABLES["feature_responses"].names)

    return ask_in_waves(batches, answered, out)


def lookup_pending_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Look up every track id that still lacks features in ``feature_source`` and store
    the answers as new responses: one row per id, with NULL features if unanswered."""
    responses = read_table(spark, root, "feature_responses")
    source = answers_from_table(read_table(spark, root, "feature_source"), "SongID", "song_ids", "audio_features")
    first = responses.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    found = look_up_features(pending_ids(spark, root, responses), source, out or new_run_dir(spark, "feature-lookup"), first)
    answer = F.get("audio_features", F.col("pos"))
    rows = found.select("batch_no", "audio_features", F.posexplode("song_ids").alias("pos", "SongID")).select("SongID", "batch_no", answer.alias("answer"))
    return rows.select("SongID", "batch_no", F.col("answer").isNotNull().alias("answered"), *[tf.nan_to_null(F.col("answer")[f]).alias(f) for f in FEATURES])


def retry_failed_feature_batches(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed only in failed batches and never answered, for a retry run."""
    responses = read_table(spark, root, "feature_responses")
    _, failed = route_failures(responses, "audio_features")
    listed = failed.select("batch_id", F.explode("song_ids").alias("SongID")).distinct()
    answered = collect_features(responses).select("SongID").distinct()
    return (
        listed.join(answered, "SongID", "left_anti")
        .groupBy("SongID")
        .agg(F.count(F.lit(1)).alias("failed_batches"), F.max("batch_id").alias("last_batch_id"))
    )


def feature_coverage_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Per scrape round (and in total, shard NULL): stored track rows and the
    share whose id has any flat feature row."""
    tracks = read_table(spark, root, "track_hits").select("shard", "SongId")
    have = read_shards(spark, root).select(F.col("SongID").alias("SongId")).distinct().withColumn("_has", F.lit(True))
    flagged = tracks.join(have, "SongId", "left")
    per = flagged.rollup("shard").agg(F.count(F.lit(1)).alias("tracks"), F.count_if(F.col("_has")).alias("covered"))
    return per.select("shard", "tracks", "covered", (F.col("covered") / F.col("tracks")).alias("coverage"))


def feature_drift_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Per feature lookup round and feature: rows, cells present (NaN counts
    as missing), mean and sample standard deviation. A round whose answers
    differ from the others stands out before its rows are mixed into the
    catalog. One aggregation over both flat shards."""
    shards = read_shards(spark, root)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(FEATURES):
        v = tf.nan_to_null(f)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    wide = shards.groupBy("shard").agg(*aggs)
    body = ", ".join(f"'{f}', n{i}, m{i}, s{i}" for i, f in enumerate(FEATURES))
    return wide.selectExpr("shard", "_rows AS rows", f"stack({len(FEATURES)}, {body}) AS (feature, present, mean, stddev)")
