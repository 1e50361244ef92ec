"""Document quality: counted rules, then likeness to trusted text.

Likeness is the log-likelihood ratio of a document's hashed uni- and bigrams
under two multinomials, one counted over trusted documents and one over the
whole corpus, divided by the number of n-grams so that length does not matter.
Every document whose ratio reaches a fixed threshold stays, so a decision never
depends on chance or on the other documents in its task.

Everything is built from SQL functions. ``_let`` binds an array to a lambda
variable, which makes Spark compute it once per row however often it is used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), body)[0]


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def word_list(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that occurs twice or more, the first included."""

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        again = _let(placed, lambda p: F.filter(p, lambda x, i: (F.get(p, i - 1)["run"] == x["run"]) | (F.get(p, i + 1)["run"] == x["run"])))
        places = F.array_sort(F.transform(again, lambda x: x["at"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        step = lambda s, at: F.struct(at.alias("last"), (s["total"] + F.least(at - s["last"], F.lit(WINDOW))).alias("total"))
        return F.aggregate(places, start, step, lambda s: s["total"])

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = _let(hashes, lambda h: F.transform(F.slice(h, WINDOW, F.greatest(F.size(h), F.lit(1))), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(WINDOW - 1)))))
    return F.coalesce(_let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0)), F.lit(0)).cast("long")


def base_signals(text: Column) -> dict[str, Column]:
    """Counts of a non-NULL text: words, code points in words, symbols, repeated lines and repeated words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    words = word_list(text)
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(_without(text, BLANKS)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(words),
    }


def token_hashes(text: Column) -> Column:
    """Hashes of a text's lower-cased runs of letters and digits and runs of other visible characters."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))


def _pairs(hashes: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` of each token and its successor, NULL after the last."""
    return F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), body)


def _bucket(hashed: Column, buckets: int) -> Column:
    return F.pmod(hashed, F.lit(buckets)).cast("int")


def ngram_weights(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", buckets: int = 10_000, most_trusted: int = 20_000) -> list[float]:
    """log(share among trusted n-grams / share among all n-grams) per hash bucket.

    The corpus side counts all documents. The trusted side counts those in
    ``trusted`` (a table of ids), or ``most_trusted`` of them chosen by a hash of
    the id, a bound that lets the ids be broadcast. One count is added to every bucket.
    """
    ids = trusted.select(F.col(doc_id).alias("_id")).where("_id IS NOT NULL").distinct().orderBy(F.xxhash64("_id"), "_id").limit(most_trusted)
    marked = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(ids.withColumn("_trusted", F.lit(1))), "_id", "left")
    grams = _let(token_hashes(F.col("_text")), lambda h: F.concat(F.transform(h, lambda x: _bucket(x, buckets)), _pairs(h, lambda a, b: _bucket(F.xxhash64(a, b), buckets))))
    counts = marked.select("_trusted", F.explode(grams).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("all"), F.count("_trusted").alias("good")).collect()
    total, good = sum(r["all"] for r in counts) + buckets, sum(r["good"] for r in counts) + buckets
    weights = [math.log(total / good)] * buckets
    for r in counts:
        weights[r["bucket"]] = math.log((r["good"] + 1) / good * total / (r["all"] + 1))
    return weights


def likeness(text: Column, weights: list[float]) -> Column:
    """The mean weight of a text's n-grams; 0 for a text without any."""
    table = F.split(F.lit(",".join(f"{w:.3f}" for w in weights)), ",").cast("array<double>")  # folded into one literal
    at = lambda hashed: F.get(table, _bucket(hashed, len(weights)))
    sums = lambda h: F.aggregate(_pairs(h, lambda a, b: at(a) + at(F.xxhash64(a, b))), F.lit(0.0), lambda s, x: s + x)
    return _let(token_hashes(text), lambda h: F.when(F.size(h) > 0, sums(h) / (2 * F.size(h))).otherwise(0.0))


def _failed(words: Column, repeated: Column, fewest_words: int, most_repeated: int) -> Column:
    return (words < fewest_words) | (100 * repeated > most_repeated * words)


def good_text(text: Column, weights: list[float], least: float = -0.25, fewest_words: int = 10, most_repeated: int = 20) -> Column:
    """Whether ``judge_quality`` keeps a text; false for NULL."""
    words = word_list(text)
    failed = _let(words, lambda w: _failed(F.size(w), repeated_window_words(w), fewest_words, most_repeated))
    return F.coalesce(~failed & (likeness(text, weights) >= least), F.lit(False))


def judge_quality(docs: DataFrame, weights: list[float], doc_id: str = "doc_id", text: str = "text", least: float = -0.25, fewest_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """One row per row of ``docs``: id, the counts of ``base_signals``,
    ``base_failed``, ``kept`` and ``likeness``.

    ``base_failed`` marks fewer than ``fewest_words`` words, or more than
    ``most_repeated`` percent of them in repeated runs. Other documents are kept
    when their likeness is at least ``least``. NULL texts count as empty, so
    they fail; other columns are ignored.
    """
    content = F.coalesce("_text", F.lit(""))
    rows = docs.select(F.col(doc_id), F.col(text).cast("string").alias("_text"))
    judged = rows.select(doc_id, *(c.alias(name) for name, c in base_signals(content).items()), likeness(content, weights).alias("likeness"))
    failed = _failed(F.col("n_words"), F.col("n_repeat_words"), fewest_words, most_repeated)
    return judged.select(*(c for c in judged.columns if c != "likeness"), failed.alias("base_failed"), (~failed & (F.col("likeness") >= least)).alias("kept"), "likeness")
