"""The catalog chain: tracks plus features, cleaning, and the chronological split.

``prepared_catalog`` is a lazy plan over the raw tables. Jobs that read its rows
more than once store them first instead of recomputing the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefair import functions as tf
from tunefair.operators.dedup import complete_rows, one_row_per_key
from tunefair.operators.joins import attach_features as left_attach
from tunefair.operators.joins import salted_join
from tunefair.operators.nested import route_failures
from tunefair.operators.ranking import chronological_split
from tunefair.operators.stats import share
from tunefair.plans.features import collect_features
from tunefair.plans.labels import artist_labels
from tunefair.plans.search import collect_hits
from tunefair.plans.tracks import consolidate, consolidated_tracks
from tunefair.schemas import CATALOG_COLUMNS, FEATURES, LABELS
from tunefair.session import new_run_dir
from tunefair.sources import path_exists, read_feature_shards, read_table, table_partitions, write_stage

SPLITS = ("train", "validation", "test")


def distinct_features(shards: DataFrame, partitions: int | None = None) -> DataFrame:
    """Feature rows without their shard, each distinct version once (NaN equal
    to NaN and NULL to NULL, as Spark groups them).

    The rows are hash-partitioned by SongID before deduplication, so the same
    partitioning serves the distinct and the later join on SongID: the feature
    side is shuffled once instead of twice. Spark chooses their number unless
    ``partitions`` gives it.
    """
    keys = [partitions, "SongID"] if partitions else ["SongID"]
    return shards.select("SongID", *FEATURES).repartition(*keys).distinct()


def build(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Every track row with its features: 11 NULLs when none match, once per
    distinct matching feature row otherwise."""
    return left_attach(tracks, features, "SongID").select(*CATALOG_COLUMNS)


def catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """The 16-column catalog as a lazy plan over the raw tables.

    Tracks and features meet in as many partitions as their files call for. Each
    row is sorted several times on the way to the prepared catalog, and larger
    partitions would spill to disk every time.
    """
    partitions = table_partitions(spark, root, "track_hits", "feature_rows", "legacy_feature_rows")
    tracks = consolidated_tracks(spark, root).repartition(partitions, "SongID")
    return build(tracks, distinct_features(read_feature_shards(spark, root), partitions))


def build_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the 16-column catalog; fails if ``out`` exists."""
    out = out or f"{new_run_dir(spark, 'catalog')}/catalog"
    return write_stage(catalog_table(spark, root), out)


def attach_features(spark: SparkSession, root: str) -> DataFrame:
    """Stored track rows with the distinct rows of the newer feature shard."""
    hits = read_table(spark, root, "track_hits").select(
        "Artist", "Gender", F.col("SongId").alias("SongID"), "Popularity", "Year"
    )
    features = distinct_features(read_table(spark, root, "feature_rows"))
    return build(hits, features)


def clean(catalog: DataFrame) -> DataFrame:
    """One complete row per track: exact repeats go, then rows with a NULL or
    NaN, then all but the first row per SongID (ordered by every other column,
    so a complete row always wins and the pick is repeatable); finally Year
    becomes an INT (non-numbers NULL, '0000' zero) and Gender 1 for female,
    0 for male."""
    complete = complete_rows(catalog.distinct())
    order = [c for c in CATALOG_COLUMNS if c != "SongID"]
    one = one_row_per_key(complete, "SongID", order)
    return one.select(
        "Artist",
        tf.encode_gender("Gender").alias("Gender"),
        "SongID",
        "Popularity",
        tf.whole_number("Year").alias("Year"),
        *FEATURES,
    )


def prepared_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned catalog (one complete row per SongID) as a lazy plan over the raw tables."""
    return clean(catalog_table(spark, root))


def catalog_or(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """``prepared`` when given (a stored prepared catalog, say), else the lazy
    prepared catalog over the raw tables in ``root``."""
    return prepared if prepared is not None else prepared_catalog(spark, root)


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog cleaned into one complete row per track, Year as INT and Gender as 1 (female) or 0."""
    return prepared_catalog(spark, root)


def split(prepared: DataFrame) -> DataFrame:
    """train for percent rank of Year <= 0.6, validation up to 0.8, test above."""
    return chronological_split(prepared, "Year")


def split_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The prepared catalog with its chronological part in ``split``. The prepared
    rows are stored first, as ranking their years and labelling them both read them."""
    return split(write_stage(prepared_catalog(spark, root), f"{new_run_dir(spark, 'prepared')}/table"))


def split_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Every prepared row with its part: train, validation or test by the percent rank of Year."""
    return split_catalog(spark, root)


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows before and after each cleaning step, from one grouping of
    the catalog by all its columns."""
    catalog = catalog_table(spark, root)
    grouped = catalog.groupBy(*CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    complete = F.lit(True)
    for c in CATALOG_COLUMNS:
        bad = tf.is_missing(c) if c in FEATURES else F.col(c).isNull()
        complete = complete & ~bad
    counts = grouped.agg(
        F.sum("_copies").alias("catalog"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(complete).alias("complete"),
        F.count_distinct(F.when(complete, F.col("SongID"))).alias("one_per_song"),
    )
    return counts.selectExpr(
        "stack(4, 1, 'catalog', catalog, 2, 'distinct', `distinct`, 3, 'complete', complete, 4, 'one_per_song', one_per_song)"
        " as (step_no, step, rows)"
    ).select(F.col("step_no").cast("int"), "step", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def split_counts(prepared: DataFrame) -> DataFrame:
    """``rows`` per (Year, Gender) with the part each year belongs to: the split
    worked out on counts, without labelling any single row."""
    counts = prepared.groupBy("Year", "Gender").agg(F.count(F.lit(1)).alias("rows"))
    stored = write_stage(counts, f"{new_run_dir(prepared.sparkSession, 'year-counts')}/table")
    return chronological_split(stored, "Year", weight="rows")


def part_summary(counts: DataFrame) -> DataFrame:
    """Rows and female rows per part of ``split_counts``, zero rows for an empty part."""
    aggs = []
    for i, name in enumerate(SPLITS):
        in_part = F.col("split") == name
        for alias, cond in ((f"t{i}", in_part), (f"f{i}", in_part & (F.col("Gender") == 1))):
            aggs.append(F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).alias(alias))
    body = ", ".join(f"'{name}', t{i}, f{i}" for i, name in enumerate(SPLITS))
    wide = counts.agg(*aggs).selectExpr(f"stack({len(SPLITS)}, {body}) as (split, tracks, female)")
    return wide.select("split", "tracks", "female", share(F.col("female"), F.col("tracks")).alias("female_share"))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """After cleaning and splitting by year: tracks and female tracks per part."""
    return part_summary(split_counts(prepared_catalog(spark, root)))


def split_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (part, Year); each year lands in exactly one part."""
    return split_counts(prepared_catalog(spark, root)).groupBy("split", "Year").agg(F.sum("rows").alias("rows"))


def store_splits(parts: DataFrame, out: str) -> dict[str, DataFrame]:
    """Store each part as its own table: one write partitioned by part, so
    ``out/split=train``, ``out/split=validation`` and ``out/split=test`` each
    hold only their rows with the prepared catalog's columns. An empty part
    still gets an empty table. The write fails if ``out`` exists."""
    spark = parts.sparkSession
    prepared_schema = parts.drop("split").schema
    parts.write.mode("errorifexists").partitionBy("split").parquet(out)
    for name in SPLITS:
        path = f"{out}/split={name}"
        if not path_exists(spark, path):
            spark.createDataFrame([], prepared_schema).write.parquet(path)
    return read_splits(spark, out)


def read_splits(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The parts that ``store_splits`` wrote under ``out``."""
    return {name: spark.read.parquet(f"{out}/split={name}") for name in SPLITS}


def store_model_splits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the train, validation and test tables and report what each holds."""
    out = out or new_run_dir(spark, "splits")
    tables = store_splits(split_catalog(spark, root), out)
    reports = [
        t.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("Gender") == 1).alias("female_rows"),
            F.min("Year").alias("min_year"),
            F.max("Year").alias("max_year"),
        ).select(F.lit(name).alias("split"), "*")
        for name, t in tables.items()
    ]
    out_df = reports[0]
    for r in reports[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def catalog_end_to_end(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole chain from the raw dumps and stored responses to the split
    model tables, storing every stage once:

    labels -> track shard (+ retry) -> tracks -> feature shard (+ retry) ->
    features -> catalog -> train / validation / test.

    Each stage is read back from storage by the next, so a lost executor
    recomputes at most one stage.
    """
    out = out or new_run_dir(spark, "end_to_end")
    labels = write_stage(artist_labels(spark, root), f"{out}/labels")

    responses = read_table(spark, root, "search_responses")
    _, failed_searches = route_failures(responses, "tracks")
    write_stage(failed_searches.select("response_id", "query", "shard", "fetched_at", "error"), f"{out}/search_retry")
    new_hits = write_stage(collect_hits(responses, labels), f"{out}/track_shard")
    stored = read_table(spark, root, "track_hits").drop("shard")
    all_hits = stored.unionByName(new_hits.drop("response_id", "item_pos"))
    tracks = write_stage(consolidate(all_hits, labels), f"{out}/tracks")

    batches = read_table(spark, root, "feature_responses")
    _, failed_batches = route_failures(batches, "audio_features")
    write_stage(failed_batches.select("batch_id", "shard", "fetched_at", "song_ids", "error"), f"{out}/feature_retry")
    new_features = write_stage(collect_features(batches), f"{out}/feature_shard")
    shards = read_feature_shards(spark, root).drop("shard").unionByName(new_features.drop("batch_id", "pos"))
    features = write_stage(distinct_features(shards), f"{out}/features")

    catalog = write_stage(build(tracks, features), f"{out}/catalog")
    prepared = write_stage(clean(catalog), f"{out}/prepared")
    tables = store_splits(split(prepared), f"{out}/model")
    parts = [t.withColumn("split", F.lit(name)) for name, t in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def missing_track_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every collected track that the prepared catalog lacks, with the first step
    that lost it, seen from the end: ``incomplete`` (some feature or other value is
    missing in each of its catalog rows), ``no_features`` (no feature row at all),
    ``conflict`` (an artist name of it carries both labels) or ``unlabelled``."""
    hits = read_table(spark, root, "track_hits").select(F.col("SongId").alias("SongID"), "Artist", "Popularity", "Year").distinct()
    names = read_table(spark, root, "artist_records").where(F.col("gender").isin(list(LABELS))).groupBy("name").agg(F.count_distinct("gender").alias("_labels"))
    marked = salted_join(hits, names, "Artist", "name", ["SongID"], "left")
    # A track with a NULL in each of its labelled rows can't be in the prepared catalog, whatever its features.
    usable = (F.col("_labels") == 1) & F.col("Artist").isNotNull() & F.col("Popularity").isNotNull() & F.col("Year").isNotNull()
    tracks = marked.groupBy("SongID").agg(F.bool_or(F.coalesce(F.col("_labels") == 1, F.lit(False))).alias("labelled"), F.bool_or(F.coalesce(F.col("_labels") == 2, F.lit(False))).alias("conflict"), F.bool_or(F.coalesce(usable, F.lit(False))).alias("usable"))
    whole = F.lit(True)
    for f in FEATURES:
        whole = whole & ~tf.is_missing(f)
    features = read_feature_shards(spark, root).groupBy("SongID").agg(F.bool_or(whole).alias("complete"))
    found = tracks.join(features, "SongID", "left").where(~(F.col("usable") & F.coalesce("complete", F.lit(False))))
    reason = F.when(F.col("labelled"), F.when(F.col("complete").isNotNull(), "incomplete").otherwise("no_features")).otherwise(F.when(F.col("conflict"), "conflict").otherwise("unlabelled"))
    return found.select("SongID", reason.alias("reason"))
