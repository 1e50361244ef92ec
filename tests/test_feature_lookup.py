"""Feature lookups in batches: failed calls, repeated runs and restarts. The service is made up for the test."""

from pyspark.sql import functions as F

from tunefair.operators.lookup import answers_from_table, ask_in_waves
from tunefair.plans import features
from tunefair.sources import read_table


def test_a_second_run_asks_only_for_unanswered_ids(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    responses, source = read_table(spark, root, "feature_responses"), read_table(spark, root, "feature_source")
    table = answers_from_table(source, "SongID", "song_ids", "audio_features")

    def partly_down(batches):
        """Every third call fails."""
        fails = F.col("batch_no") % 3 == 0
        return table(batches).withColumns({"error": F.when(fails, "timeout"), "audio_features": F.when(~fails, F.col("audio_features"))})

    pending = features.pending_ids(spark, root, responses)
    before = {r[0] for r in pending.collect()}
    first = features.look_up_features(pending, partly_down, str(tmp_path / "first"), first_batch=1000)
    assert first.select(F.max(F.size("song_ids"))).first()[0] <= 50 and first.where("error IS NOT NULL").count() > 0
    assert first.schema.names[1:] == responses.schema.names and first.agg(F.min("batch_id")).first()[0] == 1000

    known, failed = {r[0] for r in source.select("SongID").collect()}, {i for r in first.where("error IS NOT NULL").collect() for i in r["song_ids"]}
    still = features.pending_ids(spark, root, responses.unionByName(first.drop("batch_no")))
    assert {r[0] for r in still.collect()} == {i for i in before if i in failed or i not in known}
    second = features.look_up_features(still, table, str(tmp_path / "second"))
    left = features.pending_ids(spark, root, responses.unionByName(first.drop("batch_no")).unionByName(second.drop("batch_no")))
    assert {r[0] for r in left.collect()} == before - known


def test_a_restart_repeats_only_unfinished_waves(spark, tmp_path):
    batches, asked = spark.range(25).withColumnRenamed("id", "batch_no"), []

    def ask(some, stop_at=None):
        asked.append(sorted(r[0] for r in some.collect()))
        if asked[-1][0] == stop_at:
            raise ConnectionError("made up for the test")
        return some.withColumn("answer", F.col("batch_no") * 2)

    out = str(tmp_path / "waves")
    try:
        ask_in_waves(batches, lambda some: ask(some, 10), out, wave_size=10)
    except ConnectionError:
        pass
    found = ask_in_waves(batches.limit(0), ask, out, wave_size=10)
    assert {tuple(r) for r in found.collect()} == {(i, 2 * i) for i in range(25)}
    assert [own[0] for own in asked] == [0, 10, 10, 20]
