"""Streaming ingest of search and feature responses, and hourly call health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefair.operators.nested import route_failures
from tunefair.plans.features import collect_features
from tunefair.plans.labels import artist_labels
from tunefair.plans.search import collect_hits, is_answered
from tunefair.schemas import FEATURES
from tunefair.session import new_run_dir
from tunefair.sources import path_exists, stage_once, stream_table

# How late a response may arrive and still count in its own hour.
LATENESS = "3 days"


def _run_to_end(query) -> None:
    """Wait for an available-now query; re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_track_hits(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flat track rows for labelled names from a stream of search responses.

    The label table is resolved once per run folder and stored, so every
    micro-batch joins the same fixed table (and a restart keeps using it).
    Each micro-batch is read once and written to two tables, hits and failed
    calls, under a folder named by its micro-batch id: a batch replayed after a
    failure rewrites its own folders, so a restart with the same ``out``
    neither loses nor repeats rows.
    """
    out = out or new_run_dir(spark, "stream_track_hits")
    labels = stage_once(artist_labels(spark, root), f"{out}/labels")
    responses = stream_table(spark, root, "search_responses", max_files_per_trigger)
    hits_schema = collect_hits(spark.createDataFrame([], responses.schema), labels).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _, failed = route_failures(batch, "tracks")
            collect_hits(batch, labels).write.mode("overwrite").parquet(f"{out}/tracks/micro_batch={batch_id}")
            failed.select("response_id", "query", "shard", "fetched_at", "error").write.mode("overwrite").parquet(
                f"{out}/retry/micro_batch={batch_id}"
            )
        finally:
            batch.unpersist()

    query = (
        responses.writeStream.option("checkpointLocation", f"{out}/_checkpoints/ingest")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    if not path_exists(spark, f"{out}/tracks"):
        return spark.createDataFrame([], hits_schema)
    return spark.read.parquet(f"{out}/tracks").select(*hits_schema.names)


def _tagged_elements(batches: DataFrame) -> DataFrame:
    """One element per output row of a feature batch response, read in a
    single pass: a feature row ('row') per requested id paired with a non-NULL
    answer (NaN given as NULL), or one 'retry' element for a failed batch."""
    ok = F.col("error").isNull() & F.col("audio_features").isNotNull()
    no_text, no_ts = F.lit(None).cast("string"), F.lit(None).cast("timestamp")

    def feature_row(i):
        answer = F.get(F.col("audio_features"), i - 1)
        values = [F.when(~F.isnan(answer[f]), answer[f]).alias(f) for f in FEATURES]
        return F.struct(
            F.lit("row").alias("kind"), F.get(F.col("song_ids"), i - 1).alias("SongID"), *values,
            F.lit(None).cast("long").alias("batch_id"), no_text.alias("shard"), no_ts.alias("fetched_at"),
            F.lit(None).cast("array<string>").alias("song_ids"), no_text.alias("error"),
        )

    retry = F.struct(
        F.lit("retry").alias("kind"), no_text.alias("SongID"), *[F.lit(None).cast("double").alias(f) for f in FEATURES],
        F.col("batch_id"), F.col("shard"), F.col("fetched_at"), F.col("song_ids"), F.col("error"),
    )
    positions = F.sequence(F.lit(1), F.greatest(F.size("song_ids"), F.lit(1)))
    answered = F.filter(positions, lambda i: (i <= F.size("song_ids")) & F.get(F.col("audio_features"), i - 1).isNotNull())
    elements = F.when(ok, F.transform(answered, feature_row)).otherwise(F.array(retry))
    return batches.select(F.explode(elements).alias("e")).select("e.*")


def stream_feature_rows(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct feature rows per track id from a stream of batch responses.

    Each micro-batch is read once: every response becomes its feature rows or
    one retry entry, deduplicated in the state store (one entry per distinct
    feature row, spread over the shuffle partitions; retry entries are unique
    by batch id), and written to the feature and retry tables under a folder
    per micro-batch id, which a replayed batch rewrites. An id answered again
    identically adds nothing.
    """
    out = out or new_run_dir(spark, "stream_feature_rows")
    batches = stream_table(spark, root, "feature_responses", max_files_per_trigger)
    keys = ["kind", "SongID", *FEATURES, "batch_id"]
    elements = _tagged_elements(batches).dropDuplicates(keys)
    columns = ["SongID", *FEATURES]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("kind") == "row").select(*columns).write.mode("overwrite").parquet(f"{out}/features/micro_batch={batch_id}")
            batch.where(F.col("kind") == "retry").select("batch_id", "shard", "fetched_at", "song_ids", "error").write.mode(
                "overwrite"
            ).parquet(f"{out}/retry/micro_batch={batch_id}")
        finally:
            batch.unpersist()

    query = (
        elements.writeStream.option("checkpointLocation", f"{out}/_checkpoints/ingest")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    schema = elements.select(*columns).schema
    if not path_exists(spark, f"{out}/features"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out}/features").select(*columns)


def stream_response_health(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Calls, failures and distinct queries per hour of fetch time.

    The stream keeps running counts per (hour, query) in window state under a
    three-day watermark, so late answers still land in their own hour. Every
    micro-batch's updated counts are written to a change log under its batch
    id (rewriting a batch on replay is harmless); the report takes the latest
    count of each (hour, query) and sums per hour.
    """
    out = out or new_run_dir(spark, "stream_response_health")
    responses = stream_table(spark, root, "search_responses", max_files_per_trigger)
    failed = ~is_answered()
    per_query = (
        responses.withWatermark("fetched_at", LATENESS)
        .groupBy(F.window("fetched_at", "1 hour").alias("w"), "query")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(failed).alias("failures"))
        .select(F.col("w.start").alias("window_start"), "query", "calls", "failures")
    )
    log = f"{out}/changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/micro_batch={batch_id}")

    query = (
        per_query.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/health")
        .foreachBatch(write_changes)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    changes = spark.read.parquet(log)
    latest = changes.groupBy("window_start", "query").agg(
        F.max_by(F.struct("calls", "failures"), "micro_batch").alias("_last")
    )
    return latest.groupBy("window_start").agg(
        F.sum("_last.calls").alias("calls"),
        F.sum("_last.failures").alias("failures"),
        F.count(F.lit(1)).alias("queries"),
    )
