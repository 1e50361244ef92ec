"""Streaming jobs: the same rows as the batch jobs, and a restart over newly
arrived files neither loses nor repeats rows."""

import tempfile

from pyspark.sql import functions as F

from compare import normalized
from tunefair.plans.features import collect_features
from tunefair.plans.search import collect_hits
from tunefair.plans.labels import artist_labels
from tunefair.schemas import FEATURES
from tunefair.sources import read_table
from tunefair.streaming.jobs import stream_feature_rows, stream_response_health, stream_track_hits


def two_arrivals(spark, src, table, key):
    """Copy ``table`` into a fresh folder as two files that arrive one after
    the other; returns the folder and a function that delivers the second."""
    root = tempfile.mkdtemp(prefix="arrivals-")
    rows = read_table(spark, src, table)
    cut = rows.agg(F.percentile_approx(key, 0.5)).first()[0]
    target = f"{root}/{table}.parquet"
    rows.where(F.col(key) <= cut).coalesce(1).write.parquet(target)
    for other in ("artist_records",):
        read_table(spark, src, other).write.parquet(f"{root}/{other}.parquet")

    def deliver():
        rows.where(F.col(key) > cut).coalesce(1).write.mode("append").parquet(target)

    return root, deliver


def test_track_hits_stream_resumes(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    root, deliver = two_arrivals(spark, src, "search_responses", "response_id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    first = stream_track_hits(spark, root, out=out).count()
    deliver()
    final = stream_track_hits(spark, root, out=out)
    batch = collect_hits(read_table(spark, src, "search_responses"), artist_labels(spark, src))
    assert first < final.count()
    assert normalized(final.collect()) == normalized(batch.collect())


def test_feature_stream_is_distinct_and_complete(spark, data_dir):
    src = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = stream_feature_rows(spark, src, out=out)
    responses = read_table(spark, src, "feature_responses")
    expected = collect_features(responses).select("SongID", *FEATURES).distinct()
    assert normalized(got.collect()) == normalized(expected.collect())
    failed = responses.where(F.col("error").isNotNull() | F.col("audio_features").isNull())
    retry = spark.read.parquet(f"{out}/retry")
    assert sorted(r[0] for r in retry.select("batch_id").collect()) == sorted(r[0] for r in failed.select("batch_id").collect())


def test_feature_stream_resumes(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    root, deliver = two_arrivals(spark, src, "feature_responses", "batch_id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    stream_feature_rows(spark, root, out=out)
    deliver()
    final = stream_feature_rows(spark, root, out=out)
    expected = collect_features(read_table(spark, src, "feature_responses")).select("SongID", *FEATURES).distinct()
    assert normalized(final.collect()) == normalized(expected.collect())


def test_health_counts_late_rows_in_their_hour(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    root, deliver = two_arrivals(spark, src, "search_responses", "response_id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    stream_response_health(spark, root, out=out)
    deliver()
    got = stream_response_health(spark, root, out=out)
    responses = read_table(spark, src, "search_responses")
    failed = F.col("error").isNotNull() | F.col("tracks").isNull()
    expected = responses.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(failed).alias("failures"), F.count_distinct("query").alias("queries")
    )
    assert normalized(got.collect()) == normalized(expected.collect())
