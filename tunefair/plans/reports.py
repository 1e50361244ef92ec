"""Representation reports over the prepared catalog (Gender 1 = female)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunefair.operators.approx import approx_quantiles
from tunefair.operators.stats import column_summary, correlation_pairs as pair_correlations
from tunefair.operators.stats import correlation_table as square_table
from tunefair.operators.stats import share
from tunefair.plans.catalog import catalog_or
from tunefair.plans.tracks import BANDS, band_condition
from tunefair.schemas import FEATURES
from tunefair.session import new_run_dir
from tunefair.sources import write_stage

# Columns of the correlation matrix, in order.
CORRELATION_COLUMNS = ("Gender", "Popularity", "Year", *FEATURES)

FEMALE_CODE = 1


def _female() -> F.Column:
    return F.col("Gender") == FEMALE_CODE


def female_share_by_year(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Prepared tracks and the female share per release year (NULL as its own year)."""
    prepared = catalog_or(spark, root, prepared)
    per = prepared.groupBy("Year").agg(F.count(F.lit(1)).alias("tracks"), F.count_if(_female()).alias("female"))
    return per.withColumn("female_share", share(F.col("female"), F.col("tracks")))


def popularity_by_gender_year(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Mean popularity and share of zero popularity per release year and gender."""
    prepared = catalog_or(spark, root, prepared)
    return prepared.groupBy("Year", "Gender").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg("Popularity").alias("mean_popularity"),
        share(F.count_if(F.col("Popularity") == 0), F.count(F.lit(1))).alias("zero_share"),
    )


def feature_means_by_gender(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Mean of every audio feature for female and for male artists' tracks."""
    prepared = catalog_or(spark, root, prepared)
    return prepared.groupBy("Gender").agg(F.count(F.lit(1)).alias("tracks"), *[F.avg(f).alias(f) for f in FEATURES])


def artist_stats(prepared: DataFrame) -> DataFrame:
    """Per artist name: its label, tracks, mean and best popularity, zero share
    and year range. Names holding many rows are reduced by partial aggregation
    before the shuffle."""
    return prepared.groupBy("Artist").agg(
        F.min("Gender").alias("Gender"),
        F.count(F.lit(1)).alias("tracks"),
        F.avg("Popularity").alias("mean_popularity"),
        F.max("Popularity").alias("max_popularity"),
        share(F.count_if(F.col("Popularity") == 0), F.count(F.lit(1))).alias("zero_share"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
    )


def artist_popularity_summary(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Tracks, popularity and year range per artist name."""
    return artist_stats(catalog_or(spark, root, prepared))


def top_artists_by_gender(spark: SparkSession, root: str, min_tracks: int = 5, k: int = 10, prepared: DataFrame | None = None) -> DataFrame:
    """The k names per gender with the best mean popularity among names with
    at least ``min_tracks`` prepared tracks."""
    stats = artist_stats(catalog_or(spark, root, prepared)).where(F.col("tracks") >= min_tracks)
    order = Window.partitionBy("Gender").orderBy(F.desc("mean_popularity"), F.desc("tracks"), F.asc("Artist"))
    ranked = stats.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("Gender", "rank", "Artist", "tracks", "mean_popularity")


def female_share_top_k_by_year(spark: SparkSession, root: str, k: int = 100, prepared: DataFrame | None = None) -> DataFrame:
    """Per year, the female share among its k most popular tracks next to the
    female share of the whole year."""
    prepared = catalog_or(spark, root, prepared).where(F.col("Year").isNotNull())
    order = Window.partitionBy("Year").orderBy(F.desc("Popularity"), F.asc("SongID"))
    top = prepared.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k)
    top_stats = top.groupBy("Year").agg(F.count(F.lit(1)).alias("top_rows"), F.count_if(_female()).alias("female"))
    year_stats = prepared.groupBy("Year").agg(share(F.count_if(_female()), F.count(F.lit(1))).alias("year_share"))
    return top_stats.join(year_stats, "Year").select(
        "Year", "top_rows", "female", share(F.col("female"), F.col("top_rows")).alias("female_share"), "year_share"
    )


def popularity_decile_shares(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Female share per ten-point popularity band (100 counted in the top band)."""
    prepared = catalog_or(spark, root, prepared)
    band = F.least(F.floor(F.col("Popularity") / 10) * 10, F.lit(90)).cast("int")
    per = prepared.where(F.col("Popularity").isNotNull()).groupBy(band.alias("band_lo")).agg(
        F.count(F.lit(1)).alias("tracks"), F.count_if(_female()).alias("female")
    )
    return per.withColumn("female_share", share(F.col("female"), F.col("tracks")))


def feature_summary_stats(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each audio feature."""
    return column_summary(catalog_or(spark, root, prepared), FEATURES)


def representation_gap(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Female share per popularity band against the overall female share."""
    prepared = catalog_or(spark, root, prepared)
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(_female()).alias("_f")]
    for i, (_, test) in enumerate(BANDS):
        cond = band_condition(test)
        aggs += [F.count_if(cond).alias(f"t{i}"), F.count_if(cond & _female()).alias(f"f{i}")]
    body = ", ".join(f"'{b}', t{i}, f{i}" for i, (b, _) in enumerate(BANDS))
    wide = prepared.agg(*aggs).selectExpr(f"stack({len(BANDS)}, {body}) as (band, tracks, female)", "_n", "_f")
    female_share = share(F.col("female"), F.col("tracks"))
    overall = share(F.col("_f"), F.col("_n"))
    return wide.select(
        "band",
        "tracks",
        "female",
        female_share.alias("female_share"),
        overall.alias("overall_share"),
        (female_share - overall).alias("gap"),
    )


def correlation_pairs(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of every pair among gender, popularity, year and the audio features."""
    rows = catalog_or(spark, root, prepared).where(F.col("Year").isNotNull()).select(*CORRELATION_COLUMNS)
    if prepared is None:  # two passes follow, so the chain's result is stored
        rows = write_stage(rows, f"{new_run_dir(spark, 'correlation')}/table")
    return pair_correlations(rows, CORRELATION_COLUMNS)


def correlation_table(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """The correlation matrix as a square table labelled by column name."""
    return square_table(correlation_pairs(spark, root, prepared), CORRELATION_COLUMNS)


# Quantiles reported per gender, and the allowed rank error as a share of n.
POPULARITY_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_popularity_quantiles(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Popularity quantiles per gender within a rank error of 1% of the group size."""
    prepared = catalog_or(spark, root, prepared)
    est = approx_quantiles(prepared, ["Gender"], "Popularity", POPULARITY_QUANTILES, 0.01)
    return est.select("Gender", "q", F.col("value").cast("long"))


def approx_year_cuts(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Release years where the 60% and 80% cuts of the split fall."""
    prepared = catalog_or(spark, root, prepared).where(F.col("Year").isNotNull()).withColumn("_all", F.lit(1))
    est = approx_quantiles(prepared, ["_all"], "Year", (0.6, 0.8), 0.005)
    return est.select("q", F.col("value").cast("int").alias("year"))


def artist_share_by_year(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Per release year (NULL as its own year), the distinct artist names with
    prepared tracks and the share of them that are female: representation
    counted by artists rather than by tracks."""
    prepared = catalog_or(spark, root, prepared)
    names = prepared.where(F.col("Artist").isNotNull()).groupBy("Year", "Artist").agg(F.max(_female()).alias("_female"))
    per = names.groupBy("Year").agg(F.count(F.lit(1)).alias("artists"), F.count_if("_female").alias("female_artists"))
    return per.withColumn("female_artist_share", share(F.col("female_artists"), F.col("artists")))
