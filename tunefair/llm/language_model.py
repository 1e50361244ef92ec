"""A hierarchical Pitman-Yor language model, fitted and applied in Spark.

Each word is a dish. The words that follow a given context, the previous word,
sit in that context's restaurant. All context restaurants share one parent,
which knows words regardless of context, and the parent falls back to equal
shares for all known words and one unknown. A context without training text has
an empty restaurant, so its words are as likely as in the parent.

The customers of every repeated (word, context) and the totals of every restaurant
are stored tables, so the model grows with the corpus and no worker or driver holds
all of it. A Gibbs sweep joins both and seats the customers of each (word,
context) anew, given the tables of the sweep before, in groups that double in
size. A single customer always has one table, so only words that follow a context
repeatedly take part. Predictive probabilities are averaged over the last sweeps.

Pairs of neighbouring words far outnumber words and take more space than the texts
they come from. They are never stored: each pass over the texts hashes them anew and
deals them into buckets, which numpy counts or scores as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefair.llm.tables import Stages
from tunefair.llm.words import mix, slices, word_hashes

END = np.uint64(1)  # stands for the end of a text among the word hashes
DISCOUNT, STRENGTH = 0.7, 5.0
BUCKET_BYTES = 8 << 20  # of text, whose pairs of words one bucket holds on average
PASSES = 3  # over the texts to score them; each shuffles its share of the buckets


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """One hash for each pair of word hashes. Buckets are ranges of it."""
    return mix(words + mix(contexts))


def bucketed_pairs(docs: DataFrame, buckets: int, share: int = 0, shares: int = 1) -> DataFrame:
    """The pairs of neighbouring words in ``docs`` (id, train, text), one row for each
    bucket and slice of the texts. Of all buckets, only every ``shares``-th is made.

    ``words`` and ``contexts`` hold the hashes of the distinct pairs, ``sizes`` how
    often each occurs and ``learned`` how often in texts to learn from. ``places``
    tells for each occurrence, pair after pair, which of ``ids`` it is in.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in slices(batches, "text", BUCKET_BYTES):
            for batch in (large.slice(at, 1 << 16) for at in range(0, large.num_rows, 1 << 16)):
                words, bounds = word_hashes(batch["text"])
                rows = np.repeat(np.arange(batch.num_rows, dtype=np.uint16), np.diff(bounds) + 1)
                words = np.insert(words, bounds[1:], END)
                contexts = np.append(END, words[:-1])  # a text begins after the end of another
                keys = pair_keys(words, contexts)
                owner = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                if shares > 1:
                    own = np.flatnonzero(owner % shares == share)
                    words, contexts, rows, keys, owner = words[own], contexts[own], rows[own], keys[own], owner[own]
                order = np.argsort(keys)
                keys, rows, owner = keys[order], rows[order], owner[order]
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
                words, contexts = words[order[first]], contexts[order[first]]
                sizes = np.diff(np.append(first, len(keys))).astype(np.int32)
                train = np.asarray(batch["train"].cast(pa.int32()))[rows]
                learned = np.add.reduceat(train, first).astype(np.int32) if len(first) else sizes
                begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
                for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(owner)]):
                    i, j = np.searchsorted(first, (a, b))
                    held, places = np.unique(rows[a:b], return_inverse=True)
                    ids = batch["id"].take(pa.array(held))
                    columns = [x.tobytes() for x in (words[i:j], contexts[i:j], sizes[i:j], learned[i:j], places.astype(np.uint16))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([owner[a]], pa.int32()), *(pa.array([c], pa.binary()) for c in columns), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)],
                        ["bucket", "words", "contexts", "sizes", "learned", "places", "ids"],
                    )

    return docs.mapInArrow(pack, "bucket int, words binary, contexts binary, sizes binary, learned binary, places binary, ids array<long>")


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all binary values of a column."""
    return np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in column])


def count_bucket(table: pa.Table) -> pa.Table:
    """(bucket, word, context, n): how often each repeated pair of a bucket was learned
    and, where the context is NULL, how often each of its words was, after any context."""
    words, contexts, learned = joined(table["words"], np.uint64), joined(table["contexts"], np.uint64), joined(table["learned"], np.int32)
    tokens = np.unique(np.concatenate([words, contexts]))
    counts = np.bincount(np.searchsorted(tokens, words), learned, len(tokens)).astype(np.int64)
    keys = pair_keys(words, contexts)
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    n = np.add.reduceat(learned[order].astype(np.int64), first)
    pairs = order[first[n > 1]]
    size = len(tokens) + len(pairs)
    return pa.table({
        "bucket": pa.array(np.full(size, table["bucket"][0].as_py(), np.int32)),
        "word": pa.array(np.concatenate([tokens, words[pairs]]).view(np.int64)),
        "context": pa.array(np.concatenate([tokens, contexts[pairs]]).view(np.int64), mask=np.arange(size) < len(tokens)),
        "n": pa.array(np.concatenate([counts, n[n > 1]])),
    })


def bucket_scorer(samples: list[str], tokens: int, known: int):
    """A function that scores the pairs of a bucket, given its part of the model: rows
    of words, whose context is NULL, and of repeated pairs."""

    def score(events: pa.Table, model: pa.Table) -> pa.Table:
        of_word = model["context"].is_null()
        stats, repeated = model.filter(of_word).sort_by("word"), model.filter(pc.invert(of_word))
        words, contexts = joined(events["words"], np.uint64), joined(events["contexts"], np.uint64)
        sizes, learned = joined(events["sizes"], np.int32), joined(events["learned"], np.int32)
        distinct, pair = np.unique(pair_keys(words, contexts), return_inverse=True)
        n = np.bincount(pair, learned, len(distinct))
        one = np.empty(len(distinct), np.int64)
        one[pair] = np.arange(len(pair))  # any place of each pair
        known_words = np.asarray(stats["word"])
        word, context = (np.searchsorted(known_words, x[one].view(np.int64)) for x in (words, contexts))
        count = np.asarray(stats["n"])
        at = np.searchsorted(distinct, pair_keys(*(np.asarray(repeated[c]).view(np.uint64) for c in ("word", "context"))))
        chance = np.zeros(len(distinct))
        for t in samples:
            tables = np.minimum(n, 1)
            tables[at] = np.asarray(repeated[t])
            chance += n - DISCOUNT * tables + (STRENGTH + DISCOUNT * np.asarray(stats[t])[context]) * np.asarray(stats[f"parent_{t}"])[word]
        chance /= len(samples) * (STRENGTH + count[context])
        base = np.log10((count[word] + 1) / (tokens + known + 1))
        held = np.array([len(ids) for ids in events["ids"]])
        places = joined(events["places"], np.uint16) + np.repeat(np.cumsum(held) - held, [len(p.as_buffer()) // 2 for p in events["places"]])
        pair = np.repeat(pair, sizes)
        total = lambda x: np.bincount(places, x[pair], held.sum())
        return pa.table({
            "id": pc.list_flatten(events["ids"]), "n_tokens": np.bincount(places, minlength=held.sum()), "n_known": total(count[word] > 0).astype(np.int64),
            "base_score": total(base), "score": total(np.log10(chance)),
        })

    return score


def binomial(trials: np.ndarray, chance: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A binomial number for each element, which depends on nothing but the
    arguments. ``keys`` are 64-bit integers that stand for the random source. A
    normal distribution replaces the binomial where over 30 successes are expected."""
    first, second = (((mix(keys + np.uint64(i)) >> np.uint64(11)) + 0.5) / 2.0**53 for i in (1, 2))
    chance = np.minimum(chance, 1 - 1e-9)
    mean = trials * chance
    normal = np.sqrt(-2 * np.log(first)) * np.cos(2 * np.pi * second)
    drawn = np.rint(mean + np.sqrt(mean * (1 - chance)) * normal).clip(0, trials).astype(np.int64)
    left = np.flatnonzero(mean <= 30)
    drawn[left] = 0
    mass = (1 - chance[left]) ** trials[left]
    below = mass.copy()
    while len(left):
        more = (first[left] > below) & (drawn[left] < trials[left])
        left, mass, below = left[more], mass[more], below[more]
        drawn[left] += 1
        mass = mass * (trials[left] - drawn[left] + 1) / drawn[left] * chance[left] / (1 - chance[left])
        below = below + mass
    return drawn


def seat(customers: np.ndarray, weight: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Tables after seating each dish's customers, where a new table weighs ``weight``."""
    seated = np.minimum(customers, 1)
    tables = seated.copy()
    open_ = np.flatnonzero(seated < customers)
    while len(open_):
        keys = mix(keys)
        group = np.minimum(seated[open_], customers[open_] - seated[open_])
        chance = weight[open_] / (weight[open_] + seated[open_] - DISCOUNT * tables[open_])
        tables[open_] += binomial(group, chance, keys[open_])
        seated[open_] += group
        open_ = open_[seated[open_] < customers[open_]]
    return tables


def seated(rows: DataFrame, customers: str, tables: str, seed: int) -> DataFrame:
    """``rows`` (word, ..., weight) with the tables drawn for their ``customers``,
    where a new table weighs ``weight``, in the column ``tables`` in place of the
    weight. A draw depends on word, context and ``seed``, not on the order of rows."""
    names = [c for c in ("word", "context") if c in rows.columns]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.full(batch.num_rows, seed + 1, np.uint64)
            for name in names:
                keys = mix(keys) + np.asarray(batch[name]).view(np.uint64)
            drawn = seat(np.asarray(batch[customers]), np.asarray(batch["weight"]), mix(keys))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(drawn)], [*batch.schema.names[:-1], tables])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(draw, f"{kinds}, {tables} long")


def hashed(rows: DataFrame) -> DataFrame:
    """``rows``, one per key, for joins that look them up in a hash table. This saves
    sorting the other side, which repeats the keys and is many times larger."""
    return rows.hint("shuffle_hash")


def table_totals(restaurants: DataFrame, repeated: DataFrame, key: str, tables: list[str]) -> DataFrame:
    """``restaurants`` (``key``, customers, single) with the sums of the columns
    ``tables`` of ``repeated`` and of the tables of single customers."""
    sums = repeated.groupBy(key).agg(*(F.sum(t).alias(f"_{t}") for t in tables))
    return restaurants.join(hashed(sums), key, "left").select(key, "customers", *((F.col("single") + F.coalesce(f"_{t}", F.lit(0))).alias(f"all_{t}") for t in tables))


def seat_customers(stages: Stages, repeated: DataFrame, contexts: DataFrame, words: DataFrame, known: int, sweeps: int, samples: int) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """``repeated`` (word, context, n, ...) with its tables in each of the last ``samples``
    sweeps, each context's customers and all its tables, and by the name of each of
    these sweeps the probabilities of words regardless of context.

    ``contexts`` (context, customers) and ``words`` (word, customers) count all that is
    learned, ``repeated`` the pairs learned more than once.
    """

    def restaurants(totals: DataFrame, key: str) -> DataFrame:
        more = repeated.groupBy(key).agg(F.sum("n").alias("more"))
        single = F.col("customers") - F.coalesce("more", F.lit(0))
        return stages.store(totals.join(hashed(more), key, "left").select(key, "customers", single.alias("single")), f"{key}-customers")

    contexts, words = restaurants(contexts, "context"), restaurants(words, "word")
    last = [f"t{i}" for i in range(sweeps - samples + 1, sweeps + 1)]
    names = repeated.columns
    repeated, parents, parent_tables = repeated.withColumn("t0", F.lit(1).cast("long")), {}, known
    for sweep in range(sweeps + 1):
        now, new = f"t{sweep}", f"t{sweep + 1}"
        base = F.lit((STRENGTH + DISCOUNT * parent_tables) / (known + 1))
        sent = table_totals(words, repeated, "word", [now]).select("word", F.col(f"all_{now}").alias("sent"), base.alias("weight"))
        parent = stages.store(seated(sent, "sent", "own", sweep), "parent-tables")
        customers, parent_tables = parent.agg(F.coalesce(F.sum("sent"), F.lit(0)), F.coalesce(F.sum("own"), F.lit(0))).first()
        base = F.lit((STRENGTH + DISCOUNT * parent_tables) / (known + 1))
        chances = parent.select("word", ((F.col("sent") - DISCOUNT * F.col("own") + base) / (STRENGTH + customers)).alias(f"parent_{now}"))
        if now in last:
            parents[now] = chances
        if sweep < sweeps:
            given = repeated.join(hashed(table_totals(contexts, repeated, "context", [now])), "context").join(hashed(chances), "word")
            weight = (STRENGTH + DISCOUNT * F.col(f"all_{now}")) * F.col(f"parent_{now}")
            kept = [t for t in repeated.columns if t in last]
            before, repeated = repeated, stages.store(seated(given.select(*names, *kept, weight.alias("weight")), "n", new, sweep), "repeated-words")
            if sweep:
                stages.drop(before)
            if now not in last:
                stages.drop(parent)
    return repeated, table_totals(contexts, repeated, "context", last), parents


def predictions(pairs: DataFrame, sweeps: int = 4, samples: int = 2) -> DataFrame:
    """(word, context, count, chance) for each of ``pairs`` (word, context, n):
    how often the word was learned in all contexts, and its probability after this one.

    ``n`` counts what is learned; pairs of 0 are only predicted. The probabilities
    of all learned words and of one unknown word after a context add up to 1.
    """
    contexts, words = (pairs.groupBy(key).agg(F.sum("n").alias("customers")) for key in ("context", "word"))
    repeated, contexts, parents = seat_customers(Stages(pairs.sparkSession), pairs.where("n > 1"), contexts, words, words.where("customers > 0").count(), sweeps, samples)
    rows = pairs.where("n <= 1").select("word", "context", "n", *(F.col("n").alias(t) for t in parents)).unionByName(repeated)
    rows = rows.join(contexts, "context")
    model = words.select("word", F.col("customers").alias("count"))
    for parent in parents.values():
        model = model.join(parent, "word")
    chances = [(F.col("n") - DISCOUNT * F.col(t) + (STRENGTH + DISCOUNT * F.col(f"all_{t}")) * F.col(f"parent_{t}")) / (STRENGTH + F.col("customers")) for t in parents]
    return rows.join(model, "word").select("word", "context", "count", (sum(chances) / samples).alias("chance"))


def score_texts(docs: DataFrame, train: str, doc_id: str = "doc_id", text: str = "text", sweeps: int = 4, samples: int = 2) -> DataFrame:
    """One row per id of ``docs``: the id, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``, a text's log10 probability.

    ``train`` is a boolean column of ``docs`` that marks the texts to learn from.
    Tokens are words, A-Z lower-cased, and one end per text; NULL counts as an
    empty text. ``base_score`` comes from word counts with one added. Unknown
    words share one probability in both scores. Rows that repeat an id are
    scored as one text. Without training text every token is unknown.
    """
    stages = Stages(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(train), F.lit(False)).alias("train"), F.col(text).cast("string").alias("text"))
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    pairs = bucketed_pairs(docs, buckets).select("bucket", "words", "contexts", "learned")
    counts = stages.store(pairs.groupBy("bucket").applyInArrow(count_bucket, "bucket int, word long, context long, n long"), "word-counts")
    held = counts.where("context IS NULL").select("bucket", "word")
    words = stages.store(counts.where("context IS NULL").groupBy("word").agg(F.sum("n").alias("customers")), "words")
    tokens, known = words.agg(F.coalesce(F.sum("customers"), F.lit(0)), F.count_if(F.col("customers") > 0)).first()

    # Every word but the last is the context of the next one, and every end that of a beginning.
    contexts = words.withColumnRenamed("word", "context")
    repeated, contexts, parents = seat_customers(stages, counts.where("context IS NOT NULL"), contexts, words, known, sweeps, samples)
    model = contexts.select(F.col("context").alias("word"), F.col("customers").alias("n"), *(F.col(f"all_{t}").alias(t) for t in parents))
    for parent in parents.values():
        model = model.join(hashed(parent), "word")
    model = stages.store(model, "word-model")
    stages.keep(counts, repeated, model)
    parts = []
    for share in range(PASSES):
        own = F.col("bucket") % PASSES == share
        given = held.where(own).join(hashed(model), "word").unionByName(repeated.where(own), allowMissingColumns=True)
        found = bucketed_pairs(docs, buckets, share, PASSES).groupBy("bucket").cogroup(given.groupBy("bucket")).applyInArrow(
            bucket_scorer(list(parents), tokens, known), "id long, n_tokens long, n_known long, base_score double, score double"
        )
        parts.append(stages.store(sums_by_id(found), "scores"))
    stages.keep(*parts)
    scored = sums_by_id(reduce(DataFrame.unionByName, parts))
    return scored.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def sums_by_id(scores: DataFrame) -> DataFrame:
    return scores.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
