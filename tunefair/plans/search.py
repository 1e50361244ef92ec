"""Track search responses: flattening, credit matching and scrape bookkeeping.

Responses are stored one row per search call with the hits as an array of
structs. All work here is built-in array and generator expressions
(``slice``, ``posexplode``, ``exists``), so it runs inside whole-stage codegen
on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefair import functions as tf
from tunefair.operators.nested import flatten_items, page_items, route_failures
from tunefair.plans.labels import artist_labels
from tunefair.session import new_run_dir
from tunefair.sources import read_table, write_stage

# Hits per search page.
PAGE_SIZE = 50

TRACK_SHARD_COLUMNS = ("response_id", "item_pos", "Artist", "Gender", "SongId", "Popularity", "Year")


def is_answered() -> F.Column:
    """A search call that returned tracks without an error."""
    return F.col("error").isNull() & F.col("tracks").isNotNull()


def successful_items(responses: DataFrame, limit: int | None = None, offset: int = 0) -> DataFrame:
    """One row per hit of a successful response: response_id, query, item_pos
    (1-based array position) and the hit struct as ``item``."""
    ok, _ = route_failures(responses, "tracks")
    items = F.col("tracks.items")
    if limit is not None:
        items = page_items(items, limit, offset)
    flat = flatten_items(ok.select("response_id", "query", items.alias("_items")), "_items", keep=["response_id", "query"])
    if offset:
        flat = flat.withColumn("item_pos", F.col("item_pos") + offset)
    return flat


def collect_hits(responses: DataFrame, labels: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Flat track rows for labelled names from stored search responses.

    A response counts when its query equals a label name exactly. Of its first
    ``page_size`` hits, a hit is kept once when some credited name contains the
    query as a literal, case-sensitive substring. Names answered twice give
    rows from both answers.
    """
    ok, _ = route_failures(responses, "tracks")
    lab = labels.select(F.col("name").alias("query"), F.col("gender").alias("Gender"))
    paged = ok.select("response_id", "query", page_items("tracks.items", page_size).alias("_items")).join(lab, "query")
    flat = flatten_items(paged, "_items", keep=["response_id", "query", "Gender"])
    kept = flat.where(tf.any_credit_contains("item.artists", "query"))
    return kept.select(
        "response_id",
        "item_pos",
        F.col("query").alias("Artist"),
        "Gender",
        F.col("item.id").alias("SongId"),
        F.col("item.popularity").alias("Popularity"),
        tf.release_year("item.album.release_date").alias("Year"),
    )


def collect_track_hits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the retry table of failed calls and the track shard; both writes
    fail if their target exists. Returns the stored shard."""
    out = out or new_run_dir(spark, "track_shard")
    responses = read_table(spark, root, "search_responses")
    _, retry = route_failures(responses, "tracks")
    write_stage(retry.select("response_id", "query", "shard", "fetched_at", "error"), f"{out}/retry")
    return write_stage(collect_hits(responses, artist_labels(spark, root)), f"{out}/tracks")


def flatten_search_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per hit of every successful search answer, nested fields as columns."""
    flat = successful_items(read_table(spark, root, "search_responses"))
    credits = F.col("item.artists")
    return flat.select(
        "response_id",
        "query",
        "item_pos",
        F.col("item.id").alias("SongID"),
        F.col("item.popularity").alias("popularity"),
        F.col("item.album.release_date").alias("release_date"),
        F.when(credits.isNotNull(), F.size(credits)).cast("int").alias("n_credits"),
        F.get(credits, 0)["name"].alias("first_credit"),
    )


def first_hits_per_name(spark: SparkSession, root: str, limit: int = 10, offset: int = 0) -> DataFrame:
    """A page of hits per answer, before any credit check."""
    flat = successful_items(read_table(spark, root, "search_responses"), limit=limit, offset=offset)
    return flat.select("response_id", "query", "item_pos", F.col("item.id").alias("SongID"))


def match_credits(spark: SparkSession, root: str) -> DataFrame:
    """Hits whose credits contain the query as a literal substring, once each."""
    flat = successful_items(read_table(spark, root, "search_responses"))
    return flat.where(tf.any_credit_contains("item.artists", "query")).select(
        "response_id",
        "item_pos",
        F.col("item.id").alias("SongID"),
        tf.any_credit_equals("item.artists", "query").alias("exact"),
    )


def loose_credit_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits accepted only because a longer credit contains the query."""
    flat = successful_items(read_table(spark, root, "search_responses"))
    credits = F.col("item.artists")
    loose = tf.any_credit_contains(credits, "query") & ~tf.any_credit_equals(credits, "query")
    return flat.where(loose).select(
        "response_id",
        "item_pos",
        "query",
        F.col("item.id").alias("SongID"),
        tf.first_credit_containing(credits, "query").alias("credit"),
    )


def release_years(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct release date of the hits with its year text and year."""
    flat = successful_items(read_table(spark, root, "search_responses"))
    dates = flat.select(F.col("item.album.release_date").alias("release_date")).where(F.col("release_date").isNotNull())
    per_date = dates.groupBy("release_date").agg(F.count(F.lit(1)).alias("hits"))
    year_text = tf.release_year("release_date")
    return per_date.select("release_date", year_text.alias("year_text"), tf.whole_number(year_text).alias("year"), "hits")


def hits_per_name(spark: SparkSession, root: str) -> DataFrame:
    """How many answers returned each number of hits; a pile at the page size
    shows names cut off by paging."""
    ok, _ = route_failures(read_table(spark, root, "search_responses"), "tracks")
    hits = F.coalesce(F.when(F.col("tracks.items").isNotNull(), F.size("tracks.items")), F.lit(0)).cast("int")
    return ok.select("query", hits.alias("hits")).groupBy("hits").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("query").alias("names")
    )


def search_state(responses: DataFrame) -> DataFrame:
    """Per query: calls, failed calls, whether any call was answered, and the
    latest answer (by fetched_at, then response_id) with its hit count."""
    answered = is_answered()
    latest = F.max_by(
        F.struct("response_id", F.when(F.col("tracks.items").isNotNull(), F.size("tracks.items")).alias("hits")),
        F.when(answered, F.struct("fetched_at", "response_id")),
    )
    return responses.groupBy("query").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("error").isNotNull()).alias("error_calls"),
        F.count_if(answered).alias("answered_calls"),
        latest.alias("_latest"),
    )


def lookup_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled name with the state of its search: answered, failed or missing."""
    state = search_state(read_table(spark, root, "search_responses"))
    labels = artist_labels(spark, root)
    joined = labels.join(state, labels["name"] == state["query"], "left")
    status = (
        F.when(F.col("answered_calls") > 0, F.lit("answered"))
        .when(F.col("calls") > 0, F.lit("failed"))
        .otherwise(F.lit("missing"))
    )
    answered = F.col("answered_calls") > 0
    return joined.select(
        "name",
        F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
        status.alias("status"),
        F.when(answered, F.col("_latest.response_id")).alias("response_id"),
        F.when(answered, F.col("_latest.hits")).cast("int").alias("hits"),
    )


def resume_pending_searches(spark: SparkSession, root: str) -> DataFrame:
    """Labelled names still without a successful answer, with their failed calls."""
    state = search_state(read_table(spark, root, "search_responses"))
    labels = artist_labels(spark, root)
    joined = labels.join(state, labels["name"] == state["query"], "left")
    return joined.where(F.coalesce(F.col("answered_calls"), F.lit(0)) == 0).select(
        "name", "gender", F.coalesce(F.col("error_calls"), F.lit(0)).cast("long").alias("failed_calls")
    )


def retry_failed_searches(spark: SparkSession, root: str) -> DataFrame:
    """Queries whose every call failed, with the latest call's error and time."""
    responses = read_table(spark, root, "search_responses")
    per_query = responses.groupBy("query").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_if(is_answered()).alias("_ok"),
        F.max_by(F.struct("error", "fetched_at"), F.struct("fetched_at", "response_id")).alias("_last"),
    )
    return per_query.where(F.col("_ok") == 0).select(
        "query", "failures", F.col("_last.error").alias("last_error"), F.col("_last.fetched_at").alias("last_failed_at")
    )


def response_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Calls per source, round and error message (NULL for success) in both
    response tables, with the first and last fetch time."""
    search = read_table(spark, root, "search_responses").select(
        F.lit("search").alias("source"), F.col("shard").cast("string").alias("shard"), "error", "fetched_at"
    )
    features = read_table(spark, root, "feature_responses").select(
        F.lit("features").alias("source"), "shard", "error", "fetched_at"
    )
    return search.unionByName(features).groupBy("source", "shard", "error").agg(
        F.count(F.lit(1)).alias("calls"), F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")
    )
