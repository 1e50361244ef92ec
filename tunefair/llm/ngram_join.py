"""Exact similarity join of documents on their word n-grams.

Documents link when the Jaccard similarity of their sets of hashed n-grams
reaches a threshold. Documents with equal sets are joined first, and one of them
stands for all. The others are compared by a sparse matrix product, documents by
n-grams times its transpose, whose blocks are chosen so that no pair that could
link is left out:

* N-grams with low hashes, a third of all, are sorted once to find those that
  several documents share. Pairs that share rare ones are counted. Two similar
  sets differ in so few n-grams that most of the smaller one's low n-grams must
  be among them; pairs with fewer are discarded.
* In a fixed order with the common n-grams last, similar sets share one of their
  first n-grams (about a fifth of each for a similarity of 0.8). Documents whose
  low n-grams are too few or too common to fill that fifth are compared again by
  all their n-grams, so a passage that many share connects none of them. Only
  documents made almost wholly of common n-grams are connected through these.
* Connected documents form a block. Blocks too large for a task are cut into
  parts, and every pair of parts is a block.
* Within a block the product accumulates the overlap of each pair, and pairs
  below the overlap that their sizes require are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefair.llm.components import connected_components, local_components
from tunefair.llm.tables import stored
from tunefair.llm.words import shingle_sets, slices

LOW, ALL = np.uint64(2**64 // 3), np.uint64(2**64 - 1)
COMMON_DOCS = 10  # an n-gram of so many documents is common
BLOCK_DOCS, BLOCK_NGRAMS = 3000, 4_000_000


def required_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap c of sets of sizes a and b with 100 c >= percent (a + b - c)."""
    return -(-percent * (a + b) // (100 + percent))


def overlap_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sets whose similarity reaches ``percent``, by a sparse matrix product."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(n), sizes)
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    rows, grams = rows[order], grams[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    holders = np.diff(np.append(starts, len(grams)))
    overlap = np.zeros((n, n), np.float32)
    for count in np.unique(holders[(holders > 1) & (holders <= 32)]):  # few holders: add 1 for each pair of them
        columns = starts[holders == count]
        first, second = np.triu_indices(count, 1)
        step = max(1, 2_000_000 // len(first))
        for at in range(0, len(columns), step):
            own = rows[columns[at : at + step, None] + np.arange(count)]
            np.add.at(overlap.reshape(-1), (own[:, first] * n + own[:, second]).ravel(), 1)
    wide = np.flatnonzero(holders > 32)
    for at in range(0, len(wide), 1024):  # many holders: a dense product of a block of columns
        columns = wide[at : at + 1024]
        block = np.zeros((n, len(columns)), np.float32)
        for i, c in enumerate(columns):
            block[rows[starts[c] : starts[c] + holders[c]], i] = 1
        overlap += block @ block.T
    a, b = np.nonzero(np.triu(overlap, 1))
    keep = overlap[a, b] >= required_overlap(sizes[a], sizes[b], percent)
    return a[keep], b[keep]


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links.

    A text's set holds its distinct runs of ``size`` words, A-Z lower-cased; a
    text with fewer words has one run, and a NULL text or one without words has
    none and links with nothing. Two texts link when 100 * intersection >=
    ``percent`` * union. Ids are long integers that identify documents; a row
    without an id links with nothing. Other columns are ignored.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch["text"], size))
            digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(s) for s in sets], pa.int64()), digests], ["id", "n", "digest"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sets = stored(rows.mapInArrow(described, "id long, n long, digest binary"), "ngram-sets")
    classes = stored(sets.where("id IS NOT NULL AND n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n")), "ngram-classes")

    usable = rows.where("id IS NOT NULL AND text IS NOT NULL")
    blocks = comparison_blocks(usable, classes, size, percent)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _by_block(batches):
            kept = list(shingle_sets(pa.array(texts, pa.string()), size))
            a, b = overlap_links(kept, percent)
            root = local_components(len(ids), a, b)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            ids = np.array(ids, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    members = blocks.join(usable, "id").select("block", "part", "id", "text")
    links = members.repartition("block", "part").sortWithinPartitions("block", "part", "id").mapInArrow(products, "a long, b long")
    found = connected_components(links)
    owners = classes.join(found, classes["id"] == found["node"], "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return sets.join(owners, "digest", "left").select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def _candidates(usable: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect any two similar documents, directly or through others."""
    pairs, _, unsure = _compared(usable, size, percent, LOW)
    again = stored(unsure.select("id").join(classes, "id", "left_semi"), "unsure-documents")
    more, common, unsure = _compared(usable.join(again, "id", "left_semi"), size, percent, ALL)

    placed = F.row_number().over(Window.partitionBy("id").orderBy("gram"))
    leading = common.join(unsure.select("id", "open"), "id").withColumn("place", placed).where(F.col("place") <= F.col("open"))
    by_gram = Window.partitionBy("gram").orderBy("n", "id")
    near = leading.select("id", "n", F.lag("id").over(by_gram).alias("b"), F.lag("n").over(by_gram).alias("m")).where(100 * F.col("m") >= percent * F.col("n"))
    return pairs.union(more).union(near.select("id", "b"))


def _compared(usable: DataFrame, size: int, percent: int, below: np.uint64) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the n-grams with hashes up to ``below`` tell: pairs of documents that
    share enough rare ones, the common n-grams, and the documents whose first
    n-grams include common ones (``open``: how many). Two similar documents are
    among the pairs unless both are of the last kind."""

    def low_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch["text"], size))
            sizes = np.array([len(s) for s in sets], np.int64)
            low = np.array([np.searchsorted(s, below, "right") for s in sets], np.int64)
            taken = np.where(sizes > 0, np.maximum(low, sizes + -percent * sizes // 100 + 1), 0)
            grams = np.concatenate([s[:t] for s, t in zip(sets, taken)])
            per_row = lambda x: pa.array(np.repeat(x, taken).astype(np.int32))
            ids = batch["id"].take(per_row(np.arange(len(sets))))
            yield pa.RecordBatch.from_arrays([pa.array((grams >> np.uint64(1)).view(np.int64)), ids, per_row(sizes), per_row(low)], ["gram", "id", "n", "low"])

    holders = F.count("*").over(Window.partitionBy("gram"))
    grams = usable.mapInArrow(low_ngrams, "gram long, id long, n int, low int")
    shared = stored(grams.withColumn("holders", holders).where("holders > 1"), "shared-ngrams")
    rare, common = shared.where(F.col("holders") < COMMON_DOCS), shared.where(F.col("holders") >= COMMON_DOCS)
    commons = common.groupBy("id").agg(F.count("*").alias("common"), F.first("n").alias("n"), F.first("low").alias("low"))

    one, other = (rare.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "low"))) for side in "ab")
    pairs = one.join(other, "gram").where("id_a < id_b").groupBy("id_a", "id_b").agg(F.count("*").alias("both"), *(F.first(c).alias(c) for c in ("n_a", "n_b", "low_a", "low_b")))
    overlap = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent) - 1e-6)
    missing = lambda side: F.col(f"low_{side}") - (F.col(f"n_{side}") - overlap)  # low n-grams of one side that the other must hold, rare or common
    pairs = pairs.where((overlap <= F.least("n_a", "n_b"))).select("id_a", "id_b", "both", missing("a").alias("must_a"), missing("b").alias("must_b"))
    for side in "ab":
        pairs = pairs.join(commons.select(F.col("id").alias(f"id_{side}"), F.col("common").alias(f"common_{side}")), f"id_{side}", "left")
        pairs = pairs.where(F.col("both") + F.coalesce(f"common_{side}", F.lit(0)) >= F.col(f"must_{side}"))

    first = F.col("n") - F.ceil(percent * F.col("n") / 100 - 1e-6) + 1
    rare_ones = F.greatest("low", first) - F.col("common")
    unsure = commons.withColumn("open", first - rare_ones).where("open > 0")
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), common, unsure


def comparison_blocks(usable: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, block, part) for the documents of ``classes`` (id, n), such that any two
    similar ones meet in a (block, part)."""
    members = connected_components(_candidates(usable, classes, size, percent)).join(classes.select(F.col("id").alias("node"), "n"), "node")
    totals = members.groupBy("component").agg(F.count("*").alias("docs"), F.sum("n").alias("ngrams")).where("docs > 1")
    parts = F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("ngrams") / BLOCK_NGRAMS))
    parts = F.when(parts > 1, 2 * parts).otherwise(1).cast("int")  # a block of two parts is as large as an uncut one
    dealt = members.join(totals.select("component", parts.alias("parts")), "component").withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return dealt.select(F.col("node").alias("id"), F.col("component").alias("block"), "parts", "own", other).select(
        "id", "block", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("part")
    )


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """The ids and texts of each run of rows with one (block, part)."""
    key, ids, texts = None, [], []
    for batch in batches:
        for block, part, row, text in zip(*(batch[c].to_pylist() for c in ("block", "part", "id", "text"))):
            if key != (block, part):
                if len(ids) > 1:
                    yield ids, texts
                key, ids, texts = (block, part), [], []
            if not ids or ids[-1] != row:
                ids.append(row)
                texts.append(text)
    if len(ids) > 1:
        yield ids, texts
