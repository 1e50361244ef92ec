"""Keeping the stored prepared catalog up to date without building it again.

A new scrape round or a corrected label touches some tracks. Only their rows are
taken through the chain once more, and merged into the stored catalog by SongID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefair.plans.catalog import build, clean, distinct_features
from tunefair.plans.labels import artist_labels
from tunefair.plans.tracks import consolidate
from tunefair.plans.updates import merge_labels, relabel_names
from tunefair.session import new_run_dir
from tunefair.sources import read_feature_shards, read_shard_files, read_table, write_stage


def prepare(hits: DataFrame, labels: DataFrame, features: DataFrame) -> DataFrame:
    """The prepared catalog of some track rows: relabelled, with features, cleaned."""
    return clean(build(consolidate(hits, labels), distinct_features(features)))


def prepare_touched(touched: DataFrame, hits: DataFrame, labels: DataFrame, features: DataFrame) -> DataFrame:
    """The prepared rows of the tracks in ``touched`` (SongID) alone."""
    own = hits.join(touched.withColumnRenamed("SongID", "SongId"), "SongId", "left_semi")
    return prepare(own, labels, features.join(touched, "SongID", "left_semi"))


def merge_catalog(stored: DataFrame, touched: DataFrame, fresh: DataFrame) -> DataFrame:
    """``stored`` with the rows of the ``touched`` tracks replaced by ``fresh`` ones."""
    return stored.join(touched, "SongID", "left_anti").select(stored.columns).unionByName(fresh)


def catalog_changes(stored: DataFrame, touched: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per touched track that ``fresh`` adds, changes or removes: ``change``,
    ``old_gender`` and the columns of ``fresh``. Tracks that stay equal give none."""
    columns = F.struct(*stored.columns)
    old = stored.join(touched, "SongID", "left_semi").select("SongID", columns.alias("_old"))
    both = old.join(fresh.select("SongID", columns.alias("_new")), "SongID", "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    shown = [F.col("SongID") if c == "SongID" else F.col("_new")[c].alias(c) for c in stored.columns]
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(change.alias("change"), F.col("_old.Gender").alias("old_gender"), *shown)


def store_rounds(hits: DataFrame, out: str) -> dict[int, str]:
    """Each scrape round of ``hits`` as a table of its own: the path by round number."""
    hits.write.mode("errorifexists").partitionBy("shard").parquet(out)
    return {r["shard"]: f"{out}/shard={r['shard']}" for r in hits.select("shard").distinct().orderBy("shard").collect()}


def add_scrape_round(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The tracks that the newest scrape round adds to the prepared catalog or changes in it.

    The catalog of the earlier rounds is stored first. Then only the tracks that
    the newest round holds are prepared again, from all rounds, and the updated
    catalog is stored.
    """
    out = out or new_run_dir(spark, "scrape-round")
    labels = write_stage(artist_labels(spark, root), f"{out}/labels")
    features, hits = read_feature_shards(spark, root), read_table(spark, root, "track_hits")
    rounds = store_rounds(hits, f"{out}/rounds")
    read = lambda numbers: read_shard_files(spark, [rounds[n] for n in numbers]) if numbers else hits.drop("shard").limit(0)
    *earlier, newest = list(rounds) or [None]
    stored = write_stage(prepare(read(earlier), labels, features), f"{out}/prepared-before")
    touched = read([newest] if rounds else []).select(F.col("SongId").alias("SongID")).distinct()
    fresh = write_stage(prepare_touched(touched, read(list(rounds)), labels, features), f"{out}/fresh")
    write_stage(merge_catalog(stored, touched, fresh), f"{out}/prepared")
    return catalog_changes(stored, touched, fresh).drop("old_gender")


def apply_label_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The tracks that corrected artist labels add to the prepared catalog, change in
    it or remove from it. Only tracks found under a name whose label changed are
    prepared again, and the updated catalog is stored."""
    out = out or new_run_dir(spark, "label-corrections")
    features, hits = read_feature_shards(spark, root), read_table(spark, root, "track_hits")
    labels = write_stage(artist_labels(spark, root), f"{out}/labels-before")
    relabelled = write_stage(relabel_names(read_table(spark, root, "artist_records"), read_table(spark, root, "artist_updates")), f"{out}/relabelled")
    corrected = write_stage(merge_labels(labels, relabelled), f"{out}/labels")
    stored = write_stage(prepare(hits, labels, features), f"{out}/prepared-before")
    names = relabelled.where("NOT old_gender <=> new_gender AND name IS NOT NULL").select(F.col("name").alias("Artist"))
    touched = write_stage(hits.join(names, "Artist", "left_semi").select(F.col("SongId").alias("SongID")).distinct(), f"{out}/touched")
    fresh = write_stage(prepare_touched(touched, hits, corrected, features), f"{out}/fresh")
    write_stage(merge_catalog(stored, touched, fresh), f"{out}/prepared")
    return catalog_changes(stored, touched, fresh)
