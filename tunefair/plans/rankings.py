"""Popularity rankings of the prepared catalog, plain and gender-balanced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefair.operators.ranking import balanced_top_k as balanced
from tunefair.operators.ranking import reserved_top_k as reserved
from tunefair.operators.ranking import top_k
from tunefair.operators.joins import salted_join
from tunefair.plans.catalog import catalog_or
from tunefair.plans.labels import name_areas
from tunefair.sources import read_table

# Seats reserved for female artists (Gender 1) in the reserved ranking.
FEMALE_SHARE = "0.5"


def top_k_popular(spark: SparkSession, root: str, k: int = 100, prepared: DataFrame | None = None) -> DataFrame:
    """The k most popular prepared tracks, ties by SongID."""
    best = top_k(catalog_or(spark, root, prepared), "Popularity", k)
    return best.select("rank", "SongID", "Artist", "Gender", "Popularity")


def balanced_top_k(spark: SparkSession, root: str, k: int = 50, prepared: DataFrame | None = None) -> DataFrame:
    """Round-robin balanced top k with each track's rank inside its gender."""
    ranked = balanced(catalog_or(spark, root, prepared), "Gender", "Popularity", k)
    return ranked.select("rank", "SongID", "Gender", "Popularity", "group_rank")


def balanced_popularity_ranking(spark: SparkSession, root: str, k: int = 100, prepared: DataFrame | None = None) -> DataFrame:
    """The top k kept as close to 50/50 between female and male artists as
    supply allows: each round seats each gender's next best track."""
    ranked = balanced(catalog_or(spark, root, prepared), "Gender", "Popularity", k)
    return ranked.select("rank", "SongID", "Artist", "Gender", "Popularity")


def balanced_top_k_per_year(spark: SparkSession, root: str, k: int = 10, prepared: DataFrame | None = None) -> DataFrame:
    """The round-robin balanced top k for every release year."""
    prepared = catalog_or(spark, root, prepared).where(F.col("Year").isNotNull())
    ranked = balanced(prepared, "Gender", "Popularity", k, partition_by=["Year"])
    return ranked.select("Year", "rank", "SongID", "Gender", "Popularity")


def reserved_top_k(spark: SparkSession, root: str, k: int = 100, prepared: DataFrame | None = None) -> DataFrame:
    """Top k with floor(k x share) seats reserved for female artists."""
    picked = reserved(catalog_or(spark, root, prepared), "Gender", "Popularity", k, {1: FEMALE_SHARE})
    return picked.select("rank", "SongID", "Gender", "Popularity", "reserved")


def ranking_female_seats(spark: SparkSession, root: str, k: int = 100, prepared: DataFrame | None = None) -> DataFrame:
    """What balancing costs and buys: for the plain, round-robin balanced and
    reserved-seat top k, the seats filled, the seats held by female artists and
    the mean popularity of the seated tracks."""
    prepared = catalog_or(spark, root, prepared)
    rankings = {
        "top_k": top_k(prepared, "Popularity", k),
        "balanced": balanced(prepared, "Gender", "Popularity", k),
        "reserved": reserved(prepared, "Gender", "Popularity", k, {1: FEMALE_SHARE}),
    }
    parts = [
        r.agg(
            F.count(F.lit(1)).alias("seats"),
            F.count_if(F.col("Gender") == 1).alias("female_seats"),
            F.avg("Popularity").alias("mean_popularity"),
        ).select(F.lit(name).alias("ranking"), "*")
        for name, r in rankings.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def balanced_top_k_by_area(spark: SparkSession, root: str, k: int = 10, prepared: DataFrame | None = None) -> DataFrame:
    """Regional charts: the round-robin balanced top k of prepared tracks per
    artist area. A name's area is the one its records agree on; tracks of
    names without one are left out."""
    areas = name_areas(read_table(spark, root, "artist_records")).where(F.col("area").isNotNull())
    tracks = catalog_or(spark, root, prepared)
    placed = salted_join(tracks, areas, "Artist", "name", ["SongID"], "inner").drop("name")
    ranked = balanced(placed, "Gender", "Popularity", k, partition_by=["area"])
    return ranked.select("area", "rank", "SongID", "Artist", "Gender", "Popularity")
