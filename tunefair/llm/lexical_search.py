"""Ranked lexical search with Block-Max MaxScore.

The index is a table with one row per shard, some thousand documents with postings
of their own. Postings of long lists are cut into compressed blocks, each with its
largest term frequency and its shortest document, which together bound the score
that the block can add.

Queries run in every shard. A query takes its lists by falling bounds. Once the
lists that remain cannot lift a document into the current best ones, they are no
longer essential: they bring no new candidates, and their block maxima reject most
of those at hand before a block is decompressed. The best documents of all shards
are merged at the end, so nothing but a few rows per query is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefair.llm.tables import stored
from tunefair.llm.words import slices, word_hashes

SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BLOCK = 128
SHARD_BYTES, SHARD_DOCS = 16 << 20, 1 << 16
TERMS_AT_ONCE = 1_000_000  # (query, term) pairs that are sent to the tasks together
# Little-endian arrays: ``terms`` and ``held`` (documents per term) of lists in one block, with their postings ``docs`` and ``tfs``;
# ``long_terms`` and ``long_held`` of the others, with their blocks' last documents, largest frequencies, shortest documents and contents.
ARRAYS = {"ids": "<i8", "lengths": "<i8", "terms": "<u8", "held": "<u1", "docs": "<u2", "tfs": "<u4", "long_terms": "<u8", "long_held": "<i4", "last_doc": "<u2", "most": "<u4", "shortest": "<i8"}
INDEX = "n_docs long, n_terms long, " + ", ".join(f"{name} binary" for name in ARRAYS) + ", blocks array<binary>"


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all rows of ``docs`` with an id, one row per shard.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII, A-Z lower-cased. ``n_docs`` and ``n_terms`` count documents with a term
    and terms with repeats.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            for at in range(0, batch.num_rows, SHARD_DOCS):
                yield _shard(batch.slice(at, SHARD_DOCS))

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id IS NOT NULL")
    return rows.mapInArrow(shards, INDEX)


def _shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, bounds = word_hashes(batch["text"], separators=SEPARATORS)
    lengths = np.diff(bounds)
    order = np.argsort(words, kind="stable")  # documents stay in order within a term
    words, owners = words[order], np.repeat(np.arange(batch.num_rows, dtype=np.int32), lengths)[order]
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owners[1:] != owners[:-1]))[: len(words)])
    term, doc, tf = words[first], owners[first], np.diff(np.append(first, len(words)))
    starts = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
    held = np.diff(np.append(starts, len(term)))
    long = held > BLOCK
    in_long = np.repeat(long, held)
    found = {"ids": np.asarray(batch["id"]), "lengths": lengths, "terms": term[starts[~long]], "held": held[~long], "docs": doc[~in_long], "tfs": tf[~in_long]}
    found |= {"long_terms": term[starts[long]], "long_held": held[long]}
    begin = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, a + n, BLOCK) for a, n in zip(starts[long], held[long]))]).astype(np.int64)
    end = np.minimum(begin + BLOCK, np.repeat(starts[long] + held[long], -(-held[long] // BLOCK)))
    blocks = []
    for a, b in zip(begin.tolist(), end.tolist()):
        blocks.append(zlib.compress(np.diff(doc[a:b], prepend=0).astype("<u2").tobytes() + tf[a:b].astype("<u4").tobytes(), 1))
    edges = np.stack([begin, end], axis=1).ravel()  # every second slice is a block
    reduced = lambda ufunc, x: ufunc.reduceat(np.append(x, x[-1]), edges)[::2] if len(begin) else x[:0]
    found |= {"last_doc": doc[end - 1], "most": reduced(np.maximum, tf), "shortest": reduced(np.minimum, lengths[doc])}
    columns = [pa.array([found[name].astype(kind).tobytes()], pa.binary()) for name, kind in ARRAYS.items()]
    counts = [pa.array([int(n)], pa.int64()) for n in (np.count_nonzero(lengths), lengths.sum())]
    return pa.RecordBatch.from_arrays([*counts, *columns, pa.array([blocks], pa.list_(pa.binary()))], ["n_docs", "n_terms", *ARRAYS, "blocks"])


def _arrays(row: dict, names: list[str]) -> list[np.ndarray]:
    return [np.frombuffer(row[name], ARRAYS[name]) for name in names]


def _places(sorted_terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted term stands, and which are there."""
    at = np.searchsorted(sorted_terms, wanted).clip(max=max(len(sorted_terms) - 1, 0))
    return at, sorted_terms[at] == wanted if len(sorted_terms) else np.zeros(len(wanted), bool)


def document_frequencies(index: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """In how many documents each of the ``wanted`` terms, sorted hashes, occurs."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                terms, counts, long_terms, long_counts = _arrays(row, ["terms", "held", "long_terms", "long_held"])
                for own, n in ((terms, counts), (long_terms, long_counts)):
                    at, there = _places(own, wanted)
                    total[there] += n[at[there]]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    rows = index.select("terms", "held", "long_terms", "long_held").mapInArrow(held, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {int(wanted[r["term"]]): r["n"] for r in rows.collect()}


class _Shard:
    """One shard's lists of the wanted terms, scored for given weights and corpus counts."""

    def __init__(self, row: dict, terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        self.ids, lengths, short, held, docs, tfs, long, long_held, self.last_doc, most, shortest = _arrays(row, list(ARRAYS))
        self.blocks, self.weights = row["blocks"], weights
        relative = lambda n: 8 * (10 + 90 * n * n_docs // max(n_terms, 1))
        self.norms = relative(lengths)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # decoded: documents and scores
        self.bounds = np.zeros(len(terms), np.int64)
        at, there = _places(short, terms)
        ends = np.cumsum(held, dtype=np.int64)
        for t in np.flatnonzero(there).tolist():
            own = slice(int(ends[at[t]] - held[at[t]]), int(ends[at[t]]))
            self.lists[t] = docs[own], self._scores(t, docs[own], tfs[own])
            self.bounds[t] = self.lists[t][1].max()
        at, there = _places(long, terms)
        ends = np.cumsum(-(-long_held.astype(np.int64) // BLOCK))
        limits = 1_000_000_000 * most.astype(np.int64) // (1000 * most.astype(np.int64) + relative(shortest))
        self.own_blocks: dict[int, tuple[int, int]] = {}
        self.limits: dict[int, np.ndarray] = {}  # the most that each block of a list can add
        for t in np.flatnonzero(there).tolist():
            a, b = self.own_blocks[t] = int(ends[at[t] - 1]) if at[t] else 0, int(ends[at[t]])
            self.limits[t] = weights[t] * limits[a:b]
            self.bounds[t] = self.limits[t].max()

    def _scores(self, term: int, docs: np.ndarray, tfs: np.ndarray) -> np.ndarray:
        tfs = tfs.astype(np.int64)
        return self.weights[term] * (1_000_000_000 * tfs // (1000 * tfs + self.norms[docs]))

    def _decoded(self, term: int, blocks: list[int]) -> tuple[np.ndarray, np.ndarray]:
        docs, tfs = [], []
        for block in blocks:
            raw = zlib.decompress(self.blocks[block])
            n = len(raw) // 6
            docs.append(np.cumsum(np.frombuffer(raw, "<u2", n), dtype=np.int64))
            tfs.append(np.frombuffer(raw, "<u4", n, 2 * n))
        docs = np.concatenate(docs)
        return docs, self._scores(term, docs, np.concatenate(tfs))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents of a list and what it adds to their scores."""
        if term not in self.lists:
            self.lists[term] = self._decoded(term, range(*self.own_blocks[term]))
        return self.lists[term]

    def limit_at(self, term: int, docs: np.ndarray) -> np.ndarray:
        """The most that a list can add to each of ``docs``, by its block maxima."""
        if term not in self.own_blocks:
            return np.full(len(docs), self.bounds[term])
        block = np.searchsorted(self.last_doc[slice(*self.own_blocks[term])], docs)
        return np.append(self.limits[term], 0)[block]

    def scores_at(self, term: int, docs: np.ndarray) -> np.ndarray:
        """What a list adds to each of ``docs``, sorted; only their blocks are decompressed."""
        if term in self.lists:
            own, scores = self.lists[term]
        else:
            first, end = self.own_blocks[term]
            wanted = np.unique(np.searchsorted(self.last_doc[first:end], docs)) + first
            if not len(wanted := wanted[wanted < end]):
                return np.zeros(len(docs), np.int64)
            own, scores = self._decoded(term, wanted.tolist())
        at = np.searchsorted(own, docs).clip(max=len(own) - 1)
        return np.where(own[at] == docs, scores[at], 0)

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the ``k`` best, given that ``least`` is needed."""
        terms = terms[self.bounds[terms] > 0]
        terms = terms[np.argsort(-self.bounds[terms], kind="stable")].tolist()
        left = int(self.bounds[terms].sum())
        scores, taken = np.zeros(len(self.ids), np.int64), 0
        while taken < len(terms) and left >= least:
            docs, added = self.postings(terms[taken])
            scores[docs] += added
            left -= int(self.bounds[terms[taken]])
            taken += 1
            if len(scores) >= k and left < scores.max():
                least = max(least, int(np.partition(scores, -k)[-k]))
        docs = np.flatnonzero((scores > 0) & (scores + left >= least))
        scores, rest = scores[docs], terms[taken:]
        open_ = sum((self.limit_at(t, docs) for t in rest), np.zeros(len(docs), np.int64))
        for term in rest:
            keep = scores + open_ >= least
            docs, scores, open_ = docs[keep], scores[keep], open_[keep]
            open_ = open_ - self.limit_at(term, docs)
            scores = scores + self.scores_at(term, docs)
        return self.ids[docs], scores


def _merged(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search(index: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: its id,
    ``rank`` from 1, the document's id and ``score``. Equal scores rank by ascending id.

    A term's weight falls with the number of documents that hold it, and its
    frequency counts less the longer the document is. ``index`` should be a stored
    table, as it is read three times. Rows of ``queries`` with one id are one query
    of all their terms; a query without terms, or without any that a document
    holds, has no rows. Documents that repeat an id are ranked each on its own.
    Queries run in groups of at most about ``TERMS_AT_ONCE`` terms.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, bounds = word_hashes(batch["text"], separators=SEPARATORS)
            owner = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(bounds)))
            yield pa.RecordBatch.from_arrays([batch["query"].take(owner), pa.array(words.view(np.int64))], ["query", "term"])

    asked = queries.select(F.col(query_id).alias("query"), F.col(text).cast("string").alias("text"))
    kind = asked.schema["query"].dataType.simpleString()
    wanted = stored(asked.mapInArrow(terms, f"query {kind}, term long").distinct(), "query-terms")
    groups = max(1, -(-wanted.count() // TERMS_AT_ONCE))
    counts = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found = None
    for group in range(groups):
        own = wanted.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).toArrow().combine_chunks()
        best = index.mapInArrow(_searcher(index, own, tuple(counts), k), f"query {kind}, doc long, score long")
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")


def _searcher(index: DataFrame, asked: pa.Table, counts: tuple[int, int], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that yields the best documents of a task's shards for ``asked`` (query, term)."""
    n_docs, n_terms = counts
    coded = asked["query"].combine_chunks().dictionary_encode(null_encoding="encode") if len(asked) else pa.array([], asked.schema.field("query").type).dictionary_encode()
    query = np.asarray(coded.indices)
    terms, term = np.unique(np.asarray(asked["term"]).view(np.uint64), return_inverse=True)
    frequency = document_frequencies(index, terms)
    weights = np.array([int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency.get(t, 0) + 1)))) for t in terms.tolist()], np.int64)
    order = np.argsort(query, kind="stable")
    own = np.split(term[order], np.flatnonzero(np.diff(query[order])) + 1)  # terms by query
    names = coded.dictionary

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(names)
        for batch in batches:
            for i in range(batch.num_rows):
                shard = _Shard(batch.slice(i, 1).to_pylist()[0], terms, weights, n_docs, n_terms)
                for q, (ids, scores) in enumerate(best):
                    new = shard.best(own[q], k, int(scores[-1]) if len(scores) == k else 1)
                    best[q] = _merged(np.append(ids, new[0]), np.append(scores, new[1]), k)
        rows = pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]))
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in range(2))
        yield pa.RecordBatch.from_arrays([names.take(rows), pa.array(ids), pa.array(scores)], ["query", "doc", "score"])

    return searched
