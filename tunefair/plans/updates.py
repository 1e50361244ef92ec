"""Artist labels kept up to date from later deliveries of the artist dump.

A record can be delivered many times. Its current version is the one that was
edited last; of versions edited at the same time the later delivered one counts,
and the first dump loses to any other. Deliveries may hold old versions again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunefair.operators.dedup import keep_categories
from tunefair.plans.labels import resolve_labels
from tunefair.schemas import FEMALE, LABELS, MALE, RAW_TABLES
from tunefair.session import new_run_dir
from tunefair.sources import read_json, read_table, write_json, write_stage

VERSION = ("name", "sort_name", "gender", "aliases")


def latest_versions(records: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the current version of each ``record_id``. Rows without an
    ``update_id`` belong to the first dump."""
    newest = F.struct("last_updated", "update_id")  # a NULL update_id sorts below all others
    return records.groupBy("record_id").agg(F.max_by(F.struct(*columns, "last_updated"), newest).alias("_v")).select("record_id", "_v.*")


def current_records(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Every record of the first dump and all ``updates`` in its current version."""
    columns = ["record_id", *VERSION, "last_updated"]
    first = base.select(*columns, F.lit(None).cast("long").alias("update_id"))
    return latest_versions(first.unionByName(updates.select(*columns, "update_id")), *VERSION)


def relabel_names(base: DataFrame, updates: DataFrame) -> DataFrame:
    """(name, old_gender, new_gender) for every name that ``updates`` may affect:
    its label from ``base`` alone and from the current versions, NULL for none.

    Only names that a changed record had or has are resolved again. The first
    dump is filtered by them, so it is shuffled only if the updates are too large
    to be broadcast.
    """
    base = base.select("record_id", "name", "gender", "last_updated").distinct()
    newer = latest_versions(updates, "name", "gender")
    met = base.join(newer.select("record_id", F.col("last_updated").alias("_edited")), "record_id")
    is_stale = F.coalesce(F.col("last_updated") > F.col("_edited"), F.lit(False))  # an old version, delivered again
    winners = newer.join(met.where(is_stale).select("record_id"), "record_id", "left_anti")
    affected = met.where(~is_stale).select("name").union(winners.select("name")).distinct().withColumnRenamed("name", "_name")

    own = base.join(affected, base["name"].eqNullSafe(affected["_name"]), "left_semi")
    now = own.join(winners.select("record_id"), "record_id", "left_anti").select("name", "gender").union(winners.select("name", "gender"))
    old, new = (resolve_labels(rows).withColumnRenamed("gender", f"{side}_gender").withColumnRenamed("name", f"_{side}") for rows, side in ((own, "old"), (now, "new")))
    found = affected.join(old, F.col("_name").eqNullSafe(F.col("_old")), "left").join(new, F.col("_name").eqNullSafe(F.col("_new")), "left")
    return found.select(F.col("_name").alias("name"), "old_gender", "new_gender")


def merge_labels(labels: DataFrame, relabelled: DataFrame) -> DataFrame:
    """The label table with the names of ``relabelled`` put in or taken out."""
    names = relabelled.select(F.col("name").alias("_name"))
    kept = labels.join(names, labels["name"].eqNullSafe(names["_name"]), "left_anti")
    return kept.unionByName(relabelled.where("new_gender IS NOT NULL").select("name", F.col("new_gender").alias("gender")))


def store_dumps(spark: SparkSession, root: str, out: str) -> tuple[str, list[str]]:
    """The artist tables as JSON Lines: the first dump, and one folder per later delivery."""
    updates = read_table(spark, root, "artist_updates")
    first = write_json(read_table(spark, root, "artist_records"), f"{out}/dump")
    deliveries = [r["delivery"] for r in updates.select("delivery").distinct().orderBy("delivery").collect()]
    return first, [write_json(updates.where(F.col("delivery").eqNullSafe(d)), f"{out}/delivery-{d}") for d in deliveries]


def update_artist_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The names whose label changes once the later deliveries are read, with the old
    and the new label. The dumps are JSON Lines, and the new label table is stored."""
    out = out or new_run_dir(spark, "label-update")
    first, later = store_dumps(spark, root, out)
    base = read_json(spark, first, RAW_TABLES["artist_records"])
    updates = read_json(spark, later, RAW_TABLES["artist_updates"]) if later else read_table(spark, root, "artist_updates")
    relabelled = write_stage(relabel_names(base, updates), f"{out}/relabelled")
    write_stage(merge_labels(resolve_labels(base), relabelled), f"{out}/artist_labels")
    return relabelled.where(~F.col("old_gender").eqNullSafe(F.col("new_gender")))


def record_changes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """(delivery, name, gender, step): +1 where a record takes a version in a
    delivery, -1 where it gives one up. ``delivery`` is NULL for the first dump."""
    columns = ["record_id", "name", "gender", "last_updated"]
    first = base.select(*columns, F.lit(None).cast("long").alias("update_id"), F.lit(None).cast("int").alias("delivery"))
    rows = first.unionByName(updates.select(*columns, "update_id", "delivery"))
    version = F.struct("last_updated", "update_id", F.struct("name", "gender").alias("own"))
    best = rows.groupBy("record_id", "delivery").agg(F.max(version).alias("version"))
    in_order = Window.partitionBy("record_id").orderBy(F.asc_nulls_first("delivery"))
    now = F.max("version").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("version").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    moved = best.select("delivery", now.alias("now"), before.alias("before")).where("before IS NULL OR now <> before")
    steps = F.array(F.struct(F.col("now.own").alias("own"), F.lit(1).alias("step")), F.when(F.col("before").isNotNull(), F.struct(F.col("before.own").alias("own"), F.lit(-1).alias("step"))))
    return moved.select("delivery", F.explode(steps).alias("s")).where("s IS NOT NULL").select("delivery", "s.own.*", "s.step")


def label_history(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Counts after the first dump and after each delivery, from one pass of changes.

    A record changes its version in few deliveries, and a name its label in fewer.
    Changes are added up per name first and then over all names, so no snapshot is
    computed from its records, and only one row per delivery is left to be summed.
    """
    is_label = F.coalesce(F.col("gender").isin(list(LABELS)), F.lit(False))
    sums = {"f": F.when(F.col("gender") == FEMALE, F.col("step")), "m": F.when(F.col("gender") == MALE, F.col("step")), "records": F.col("step"), "lost_records": F.when(~is_label, F.col("step"))}
    steps = record_changes(base, updates).groupBy("name", "delivery").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in sums.items()))
    until = Window.partitionBy("name").orderBy(F.asc_nulls_first("delivery")).rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumns({"f_now": F.sum("f").over(until), "m_now": F.sum("m").over(until)})

    def entered(state: Callable[[Column, Column], Column]) -> Column:
        """+1 where a name enters a state with this delivery, -1 where it leaves it."""
        now, before = state(F.col("f_now"), F.col("m_now")), state(F.col("f_now") - F.col("f"), F.col("m_now") - F.col("m"))
        return F.sum(now.cast("int") - before.cast("int"))

    states = {"female_names": lambda f, m: (f > 0) & (m == 0), "male_names": lambda f, m: (m > 0) & (f == 0), "conflicts": lambda f, m: (f > 0) & (m > 0)}
    per_delivery = steps.groupBy("delivery").agg(F.sum("records").alias("records"), *(entered(s).alias(n) for n, s in states.items()), F.sum("lost_records").alias("lost_records"))
    edited = base.select(F.lit(None).cast("int").alias("delivery"), "last_updated").union(updates.select("delivery", "last_updated")).groupBy("delivery").agg(F.max("last_updated").alias("edited"))
    all_ = edited.withColumnRenamed("delivery", "_d").join(per_delivery, F.col("_d").eqNullSafe(F.col("delivery")), "left")
    so_far = Window.orderBy(F.asc_nulls_first("_d")).rowsBetween(Window.unboundedPreceding, 0)  # one row per delivery
    counts = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("records", *states, "lost_records")]
    return all_.select(F.col("_d").alias("delivery"), F.max("edited").over(so_far).alias("snapshot_at"), *counts)


def artist_label_history(spark: SparkSession, root: str) -> DataFrame:
    """How labels, conflicts and lost records develop from the first dump (delivery NULL) on."""
    return label_history(read_table(spark, root, "artist_records"), read_table(spark, root, "artist_updates"))


def namesake_split_by_alias(spark: SparkSession, root: str) -> DataFrame:
    """Names with female and male records whose sort names or aliases tell the two
    apart: every record has one, and none occurs with both genders. Two rows a name."""
    records = current_records(read_table(spark, root, "artist_records"), read_table(spark, root, "artist_updates"))
    known = F.filter(F.coalesce("aliases", F.array().cast("array<string>")), lambda a: a.isNotNull())
    kept = keep_categories(records.withColumn("aliases", known), "gender", LABELS)
    both = kept.groupBy("name").agg(F.count_distinct("gender").alias("n")).where("n = 2").select(F.col("name").alias("_name"))
    kept = kept.join(both, F.col("name").eqNullSafe(F.col("_name")), "left_semi")
    sides = kept.groupBy("name", "gender").agg(
        F.bool_and(F.col("sort_name").isNotNull()).alias("all_sorted"), F.bool_and(F.size("aliases") > 0).alias("all_aliased"),
        F.array_sort(F.collect_set("sort_name")).alias("sort_names"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("aliases")))).alias("aliases"),
    )
    pairs = sides.groupBy("name").agg(*(F.max(F.when(F.col("gender") == g, F.struct("all_sorted", "all_aliased", "sort_names", "aliases"))).alias(g) for g in LABELS))
    apart = lambda complete, values: F.col(f"{FEMALE}.{complete}") & F.col(f"{MALE}.{complete}") & ~F.arrays_overlap(f"{FEMALE}.{values}", f"{MALE}.{values}")
    found = pairs.withColumns({"by_sort_name": apart("all_sorted", "sort_names"), "by_alias": apart("all_aliased", "aliases")}).where("by_sort_name OR by_alias")
    rows = F.explode(F.array(*(F.struct(F.lit(g).alias("gender"), F.col(f"{g}.sort_names"), F.col(f"{g}.aliases")) for g in LABELS)))
    return found.select("name", rows.alias("r"), "by_sort_name", "by_alias").select("name", "r.gender", "by_sort_name", "by_alias", "r.sort_names", "r.aliases")
