"""Artist label resolution: one gender label per artist name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefair import functions as tf
from tunefair.operators.dedup import drop_ambiguous_keys, keep_categories
from tunefair.operators.ranking import global_row_number
from tunefair.schemas import FEMALE, LABELS, MALE
from tunefair.session import new_run_dir
from tunefair.sources import read_table, write_stage


def resolve_labels(records: DataFrame) -> DataFrame:
    """Keep records labelled exactly 'Female' or 'Male' (so 'female', ' Male',
    'Other' and NULL go before any conflict check), then drop every name that
    carries both labels. Names compare exactly; a NULL name is a key of its own.
    Exact repeats cannot change the result."""
    kept = keep_categories(records.select("name", "gender"), "gender", LABELS)
    return drop_ambiguous_keys(kept, "name", "gender")


def artist_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label table as a lazy plan over the declared-schema artist dump."""
    return resolve_labels(read_table(spark, root, "artist_records"))


def resolve_artist_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Resolve labels and store the label table; fails if ``out`` exists."""
    out = out or f"{new_run_dir(spark, 'labels')}/artist_labels"
    return write_stage(artist_labels(spark, root), out)


def read_artist_dump(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered record as stored, with the number of aliases."""
    records = read_table(spark, root, "artist_records")
    n_aliases = F.when(F.col("aliases").isNotNull(), F.size("aliases")).cast("int")
    return records.select("record_id", "name", "gender", n_aliases.alias("n_aliases"))


def keep_gender_labels(spark: SparkSession, root: str) -> DataFrame:
    """Artist records labelled exactly 'Female' or 'Male'; repeats stay."""
    records = read_table(spark, root, "artist_records")
    return keep_categories(records, "gender", LABELS).select("record_id", "name", "gender")


def encode_gender(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its gender code: 1 for exactly 'Female', 0 for exactly 'Male', else NULL."""
    records = read_table(spark, root, "artist_records")
    return records.select("record_id", "gender", tf.encode_gender("gender").alias("gender_code"))


def namesake_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Names whose records carry both labels, which resolution drops."""
    records = read_table(spark, root, "artist_records")
    per_name = records.groupBy("name").agg(
        F.count_if(F.col("gender") == FEMALE).alias("female_records"),
        F.count_if(F.col("gender") == MALE).alias("male_records"),
        F.count(F.lit(1)).alias("records"),
    )
    return per_name.where((F.col("female_records") > 0) & (F.col("male_records") > 0))


def label_census(spark: SparkSession, root: str) -> DataFrame:
    """Records per label before resolution, names per label after it, and the
    records lost to other values."""
    records = read_table(spark, root, "artist_records")
    labels = artist_labels(spark, root)
    rec = records.agg(
        F.count_if(F.col("gender") == FEMALE).alias("f"),
        F.count_if(F.col("gender") == MALE).alias("m"),
        F.count_if(~F.coalesce(F.col("gender").isin(list(LABELS)), F.lit(False))).alias("o"),
    ).selectExpr(f"stack(3, '{FEMALE}', f, '{MALE}', m, 'lost', o) as (label, records)")
    nam = labels.agg(
        F.count_if(F.col("gender") == FEMALE).alias("f"),
        F.count_if(F.col("gender") == MALE).alias("m"),
    ).selectExpr(f"stack(3, '{FEMALE}', f, '{MALE}', m, 'lost', CAST(0 AS BIGINT)) as (label, names)")
    return rec.join(nam, "label").select("label", F.col("records").cast("long"), F.col("names").cast("long"))


def slice_work_list(spark: SparkSession, root: str) -> DataFrame:
    """The second half of the label table in name order (NULL first), as a
    restarted scrape picks it up: positions after floor(n / 2)."""
    numbered = global_row_number(artist_labels(spark, root), ["name"], total="_n")
    return numbered.where(F.col("position") > F.floor(F.col("_n") / 2)).select(
        F.col("position").cast("long"), "name", "gender"
    )


def label_loss_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Where label resolution loses records: per artist type (NULL as its own
    type), records, records labelled exactly 'Female' or 'Male', and the share
    lost to other values or NULL. Groups carry no gender, so most loss should
    sit there."""
    records = read_table(spark, root, "artist_records")
    kept = F.coalesce(F.col("gender").isin(list(LABELS)), F.lit(False))
    per = records.groupBy("artist_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("gender") == FEMALE).alias("female"),
        F.count_if(F.col("gender") == MALE).alias("male"),
        F.count_if(~kept).alias("lost"),
    )
    return per.withColumn("lost_share", F.col("lost") / F.col("records"))


def name_areas(records: DataFrame) -> DataFrame:
    """One area per artist name: the area its records agree on, else NULL
    (no area, or namesakes from different areas)."""
    per = records.where(F.col("area").isNotNull()).groupBy("name").agg(
        F.min("area").alias("_lo"), F.max("area").alias("_hi")
    )
    return per.select("name", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("area"))
