"""Stored track rows: consolidation, relabelling and shard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunefair import functions as tf
from tunefair.operators.approx import approx_distinct
from tunefair.operators.dedup import drop_ambiguous_keys, filter_range, one_row_per_key
from tunefair.operators.joins import relabel, salted_join
from tunefair.operators.ranking import percent_rank_column, value_rank_counts
from tunefair.operators.stats import share
from tunefair.plans.labels import artist_labels
from tunefair.schemas import FEMALE, LABELS, MALE
from tunefair.session import new_run_dir
from tunefair.sources import read_table, table_partitions, write_stage
from tunefair.sources.readers import FEWEST_PARTITIONS


def consolidate(tracks: DataFrame, labels: DataFrame, partitions: int | None = None) -> DataFrame:
    """All track rows relabelled by their artist's resolved label. Rows of
    unlabelled names vanish; repeats stay (the result is a multiset)."""
    joined = relabel(tracks, labels, partitions=partitions)
    return joined.select(
        "Artist", F.col("_label").alias("Gender"), F.col("SongId").alias("SongID"), "Popularity", "Year"
    )


def consolidated_tracks(spark: SparkSession, root: str) -> DataFrame:
    """All stored track rows relabelled by resolved artist labels, as a lazy plan.
    Spark plans the join of small tables, whose labels it may send to every task."""
    partitions = table_partitions(spark, root, "track_hits", "artist_records")
    return consolidate(read_table(spark, root, "track_hits"), artist_labels(spark, root), partitions if partitions > FEWEST_PARTITIONS else None)


def consolidate_tracks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the consolidated track table; fails if ``out`` exists."""
    out = out or f"{new_run_dir(spark, 'tracks')}/tracks"
    return write_stage(consolidated_tracks(spark, root), out)


def distinct_track_hits(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stored track row once (NULL equal to NULL)."""
    return read_table(spark, root, "track_hits").distinct()


def drop_ambiguous_names(spark: SparkSession, root: str) -> DataFrame:
    """One gender per track id from the stored rows; ids with two genders go."""
    return drop_ambiguous_keys(read_table(spark, root, "track_hits"), "SongId", "Gender")


def one_row_per_song(spark: SparkSession, root: str) -> DataFrame:
    """The first stored row per track id by Artist, Gender, Popularity, Year,
    shard (NULL first), so the choice is repeatable."""
    hits = read_table(spark, root, "track_hits")
    return one_row_per_key(hits, "SongId", ["Artist", "Gender", "Popularity", "Year", "shard"])


def year_range_filter(spark: SparkSession, root: str, lo: int = 2005, hi: int = 2015) -> DataFrame:
    """Stored rows with lo < year <= hi; rows without a whole-number year go."""
    hits = read_table(spark, root, "track_hits")
    return filter_range(hits, tf.whole_number("Year"), lo, hi)


def global_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    """Percent rank of each distinct release year over all stored rows."""
    hits = read_table(spark, root, "track_hits").select(tf.whole_number("Year").alias("year"))
    counts = value_rank_counts(hits, "year")
    return counts.select("year", "rows", percent_rank_column().alias("percent_rank"))


def shard_census(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct artist names per scrape round, plus a grand total.

    Rows are reduced to one per round and name first, then to one per name, so
    that distinct names are plain counts and no row is copied.
    """
    flags = {"_female": F.col("Gender") == FEMALE, "_male": F.col("Gender") == MALE}
    hits = read_table(spark, root, "track_hits")
    names = hits.groupBy("shard", "Artist").agg(F.count(F.lit(1)).alias("_rows"), *[F.max(c).alias(n) for n, c in flags.items()])
    overall = names.groupBy("Artist").agg(F.sum("_rows").alias("_rows"), *[F.max(n).alias(n) for n in flags])
    named = F.col("Artist").isNotNull()
    counts = [
        F.sum("_rows").alias("tracks"),
        F.count_if(named).alias("artists"),
        F.count_if(named & F.col("_female")).alias("female_artists"),
        F.count_if(named & F.col("_male")).alias("male_artists"),
    ]
    total = overall.groupBy(F.lit(None).cast("int").alias("shard")).agg(*counts)
    return names.groupBy("shard").agg(*counts).unionByName(total)


def shard_label_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per round, how often the gender written with a row disagrees with the
    resolved label of its artist (a NULL written gender disagrees)."""
    hits = read_table(spark, root, "track_hits")
    joined = relabel(hits, artist_labels(spark, root), how="left")
    labelled = F.col("_label").isNotNull()
    differs = labelled & ~F.coalesce(F.col("Gender") == F.col("_label"), F.lit(False))
    per = joined.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(labelled).alias("labelled"), F.count_if(differs).alias("mismatched")
    )
    return per.withColumn("mismatch_share", share(F.col("mismatched"), F.col("labelled")))


def cross_credited_songs(spark: SparkSession, root: str) -> DataFrame:
    """Tracks found under two or more labelled names, flagged when credited to
    both genders."""
    tracks = consolidated_tracks(spark, root)
    per = tracks.groupBy("SongID").agg(
        F.count_distinct("Artist").alias("artists"),
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("Gender") == FEMALE) > 0).alias("_f"),
        (F.count_if(F.col("Gender") == MALE) > 0).alias("_m"),
    )
    return per.where(F.col("artists") >= 2).select("SongID", "artists", "rows", (F.col("_f") & F.col("_m")).alias("both_genders"))


def gender_shares(spark: SparkSession, root: str) -> DataFrame:
    """Artists, rows and share of all rows per label in the consolidated tracks."""
    tracks = consolidated_tracks(spark, root)
    per = tracks.groupBy("Gender").agg(F.count_distinct("Artist").alias("artists"), F.count(F.lit(1)).alias("tracks"))
    total = F.sum("tracks").over(Window.partitionBy())
    return per.select("Gender", "artists", "tracks", (F.col("tracks") / total).alias("track_share"))


# Popularity bands in the order they are reported; they overlap, and a value of
# exactly 10 falls in none of them.
BANDS = (("=0", "= 0"), ("<10", "< 10"), (">10", "> 10"), (">80", "> 80"))


def band_condition(test: str, score: str = "Popularity"):
    """The test of one popularity band as a column."""
    return F.expr(f"`{score}` {test}")


def band_counts(df: DataFrame, group: str, group_values: tuple, all_label: str | None = "all") -> DataFrame:
    """Rows per band and group value (plus every group together), zeros included,
    from one aggregation."""
    aggs = []
    groups = list(group_values) + ([None] if all_label else [])
    entries = []
    for bi, (band, test) in enumerate(BANDS):
        cond = band_condition(test)
        for gi, g in enumerate(groups):
            in_group = cond if g is None else cond & (F.col(group) == F.lit(g))
            aggs.append(F.count_if(in_group).alias(f"b{bi}_{gi}"))
            entries.append((band, all_label if g is None else g, f"b{bi}_{gi}"))
    wide = df.agg(*aggs)
    body = ", ".join(f"'{b}', {repr(g) if isinstance(g, str) else g}, {c}" for b, g, c in entries)
    return wide.selectExpr(f"stack({len(entries)}, {body}) as (band, {group}, tracks)")


def popularity_bands(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated rows per gender in the bands =0, <10, >10 and >80."""
    out = band_counts(consolidated_tracks(spark, root), "Gender", LABELS)
    return out.select("band", F.col("Gender").cast("string"), F.col("tracks").cast("long"))


def year_profile(spark: SparkSession, root: str, since: int = 2006) -> DataFrame:
    """Range of release years, year-zero and unparsed rows, and the share of
    rows released in ``since`` or later."""
    year = tf.whole_number("Year")
    tracks = consolidated_tracks(spark, root).select(year.alias("year"))
    return tracks.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_if(F.col("year") == 0).alias("year_zero"),
        F.count_if(F.col("year").isNull()).alias("unparsed"),
        F.count_if(F.col("year") >= since).alias("recent"),
        F.count(F.lit(1)).alias("_n"),
    ).select("first_year", "last_year", "year_zero", "unparsed", "recent", share(F.col("recent"), F.col("_n")).alias("recent_share"))


def approx_distinct_artists_per_shard(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an estimate of distinct artist names per round, within 5%."""
    hits = read_table(spark, root, "track_hits")
    est = approx_distinct(hits, ["shard"], "Artist", 0.05)
    return est.select("shard", "tracks", F.col("approx").alias("approx_artists"))



def female_share_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Per scrape round, after relabelling: labelled track rows, female rows and
    their share, and the female share among the round's distinct names, to
    see whether some rounds under-sample female artists."""
    hits = read_table(spark, root, "track_hits")
    joined = relabel(hits, artist_labels(spark, root))
    female = F.col("_label") == FEMALE
    names = joined.groupBy("shard", "Artist").agg(F.count(F.lit(1)).alias("_rows"), F.count_if(female).alias("_female"))
    per = names.groupBy("shard").agg(
        F.sum("_rows").alias("tracks"),
        F.sum("_female").alias("female"),
        F.count(F.lit(1)).alias("artists"),
        F.count_if(F.col("_female") > 0).alias("female_artists"),
    )
    return per.select(
        "shard", "tracks", "female", share(F.col("female"), F.col("tracks")).alias("female_share"),
        "artists", share(F.col("female_artists"), F.col("artists")).alias("female_artist_share"),
    )


def label_by_record(hits: DataFrame, credits: DataFrame, records: DataFrame, labels: DataFrame) -> DataFrame:
    """Every track row with the gender of the artist records that its credit links
    to, if these agree, else with its name's label; rows with neither vanish.

    The links are brought down to one gender per (track, credit) first, so a track
    row never multiplies however many links it has.
    """
    genders = records.where(F.col("gender").isin(list(LABELS))).select(F.col("record_id").alias("_record"), F.col("gender").alias("_linked")).distinct()
    linked = salted_join(credits.distinct(), genders, "record_id", "_record", ["SongId", "credit"])
    agreed = linked.groupBy("SongId", F.col("credit").alias("Artist")).agg(F.min("_linked").alias("_linked"), F.max("_linked").alias("_other")).where("_linked = _other")
    found = relabel(hits.join(agreed.drop("_other"), ["SongId", "Artist"], "left"), labels, how="left")
    by = F.when(F.col("_linked").isNotNull(), "record").otherwise("name")
    rows = found.select("Artist", F.coalesce("_linked", "_label").alias("Gender"), F.col("SongId").alias("SongID"), "Popularity", "Year", by.alias("labelled_by"))
    return rows.where("Gender IS NOT NULL")


def consolidate_tracks_by_record(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the track table labelled by linked artist records, which keeps tracks of
    namesakes with different genders; fails if ``out`` exists."""
    tables = [read_table(spark, root, name) for name in ("track_hits", "track_credits", "artist_records")]
    return write_stage(label_by_record(*tables, artist_labels(spark, root)), out or f"{new_run_dir(spark, 'tracks')}/tracks")
