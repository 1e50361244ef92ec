"""Joins of the catalog chain.

No join names a physical strategy. With adaptive execution on, Spark measures
the shuffled sizes and turns a sort-merge join into a broadcast join only when
the measured side is small, and splits a skewed partition (one artist name can
hold a large share of the rows) into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefair.session import new_run_dir
from tunefair.sources.sinks import write_stage


# Buckets a hot join key is spread over; the dimension side is copied this often.
SALT_BUCKETS = 16


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    spread_by: list[str],
    how: str = "inner",
    buckets: int = SALT_BUCKETS,
    partitions: int | None = None,
) -> DataFrame:
    """Equi-join a large table to a table with one row per key, safe against
    a key that holds a large share of the large table.

    Each large-side row gets a bucket from a hash of ``spread_by`` and each
    small-side row is copied into every bucket, so the rows of a hot key are
    split over ``buckets`` tasks instead of one. Every large-side row still
    meets exactly the copies of its own key, so the result equals the plain
    join. ``how`` is "inner" or "left". Spark chooses the number of partitions
    unless ``partitions`` gives it.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(buckets)))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    if partitions:
        salted_big, copies = salted_big.repartition(partitions, big_key, "_salt"), copies.repartition(partitions, small_key, "_salt")
    cond = (salted_big[big_key] == copies[small_key]) & (salted_big["_salt"] == copies["_salt"])
    return salted_big.join(copies, cond, how).drop(salted_big["_salt"]).drop(copies["_salt"])


def relabel(tracks: DataFrame, labels: DataFrame, artist: str = "Artist", name: str = "name", gender: str = "gender", how: str = "inner", partitions: int | None = None) -> DataFrame:
    """Equi-join on the exact name; the label table's gender arrives as
    ``_label`` next to the one written with the track. With the default inner
    join, unlabelled and NULL names vanish; nothing is deduplicated. The join
    is salted by track id, since one name can hold a large share of the rows."""
    lab = labels.select(F.col(name).alias("_name"), F.col(gender).alias("_label"))
    return salted_join(tracks, lab, artist, "_name", ["SongId"], how, partitions=partitions).drop("_name")


def attach_features(tracks: DataFrame, features: DataFrame, key: str = "SongID") -> DataFrame:
    """Left join: every track survives, with NULL features when none match and
    once per matching feature row otherwise."""
    return tracks.join(features, on=key, how="left")


def broadcast_if_bounded(small: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``small`` for broadcast only after counting it; above ``max_rows``
    it stays a shuffled join side. Use it for derived lookup tables (one row
    per distinct year, say) whose size the data alone does not bound.

    The table is first written once under the session's shared folder, so
    counting it and joining it compute it once, and a lost executor re-reads
    it instead of recomputing its input.
    """
    stored = write_stage(small, f"{new_run_dir(small.sparkSession, 'lookup')}/table")
    return F.broadcast(stored) if stored.count() <= max_rows else stored
