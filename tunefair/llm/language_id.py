"""Language identification by cross-parsing.

For each language a suffix automaton holds labelled text. A text is parsed into
phrases, each the longest match found in that language's text; a language that
resembles the text needs fewer phrases. As longer training text gives longer
matches by chance, a phrase costs log2(training length) bits, which also makes
phrases * cost / characters an estimate of the cross-entropy.

Texts are normalised first: lower-cased, with every run of characters other than
letters as one space. They are cut into segments that numpy walks through the
automata side by side; a phrase ends with its segment in every language alike.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefair.llm.words import slices

SEGMENT = 256
SLICE = 1 << 20  # bytes of text parsed at a time, which take about 60 MB


@cache
def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    points = np.full(sys.maxunicode + 1, 32, np.uint32)
    for i in range(sys.maxunicode + 1):
        if (c := chr(i)).isalpha():
            points[i] = ord(low) if len(low := c.lower()) == 1 else i
    return points


def normalised(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The normalised code points of all texts, and each text's length among them."""
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    points = _letter_table()[np.frombuffer(joined, np.uint32)]
    sizes = np.array([len(t) for t in texts], np.int64)
    owners = np.repeat(np.arange(len(texts)), sizes)
    keep = points != 32
    keep[1:] |= (points[:-1] != 32) & (owners[1:] == owners[:-1])
    return points[keep], np.bincount(owners[keep], minlength=len(texts))


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``codes``."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if longest[q] == longest[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Counts the phrases that texts need in each of several training texts."""

    def __init__(self, training: dict[str, str]) -> None:
        self.names = sorted(training)
        points = [normalised([training[name]])[0] for name in self.names]
        self.alphabet = np.unique(np.concatenate(points)) if points else np.zeros(0, np.uint32)
        self.width = len(self.alphabet) + 1  # the last column is for characters that no training text has
        self.cost = np.log2(np.array([max(len(p), 2) for p in points]))
        tables, self.roots, base = [], [], 0
        for p in points:
            tables.append(self._table(suffix_automaton(np.searchsorted(self.alphabet, p).tolist())))
            tables[-1] += 2 * base
            self.roots.append(base)
            base += len(tables[-1])
        # A cell holds the next row's first cell, doubled, plus 1 if a phrase ended before this character.
        self.cells = np.concatenate(tables)

    def _table(self, moves: list[dict[int, int]]) -> np.ndarray:
        root = np.zeros(self.width, np.int32)
        for c, state in moves[0].items():
            root[c] = state
        table = np.tile(2 * self.width * root + 1, (len(moves), 1))
        table[0] -= root > 0
        for i, row in enumerate(moves):
            for c, state in row.items():
                table[i, c] = 2 * self.width * state
        return table.ravel()

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and each text's normalised length."""
        points, sizes = normalised(texts)
        codes = np.searchsorted(self.alphabet, points).clip(max=self.width - 2)
        codes = np.where(self.alphabet[codes] == points, codes, self.width - 1).astype(np.int32)
        pieces = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = (np.cumsum(sizes) - sizes)[owner] + number * SEGMENT
        length = np.minimum(sizes[owner] - number * SEGMENT, SEGMENT)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        counts = np.ones((len(self.names), len(owner)), np.int32)  # the phrase that the segment's end closes
        at = np.repeat(np.array(self.roots, np.int32)[:, None], len(owner), axis=1)
        active = np.searchsorted(-length, -np.arange(SEGMENT), "left")
        for step in range(SEGMENT):
            n = active[step]
            if not n:
                break
            cell = self.cells[at[:, :n] + codes[start[:n] + step]]
            counts[:, :n] += cell & 1
            at[:, :n] = cell >> 1
        totals = np.stack([np.bincount(owner, row, len(texts)) for row in counts])
        return totals, sizes


@lru_cache(maxsize=1)
def _parser(learned: tuple[tuple[str, str], ...]) -> CrossParser:
    """The automata, built once in each Python worker, which keeps only the latest."""
    return CrossParser(dict(learned))


def training_text(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", chars: int = 30_000, documents: int = 60) -> dict[str, str]:
    """A bounded sample of whole texts per language: of about ``documents`` texts
    chosen by a hash of their id among all labelled ones, the shortest, until they
    hold ``chars`` characters. The driver receives these texts alone."""
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    counts = {r["lang"]: r["count"] for r in labelled.select(F.col(lang).alias("lang")).where("lang IS NOT NULL").groupBy("lang").count().collect()}
    chance = F.pmod(F.xxhash64(F.col("id")), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for name, count in counts.items():
        wanted = wanted | ((F.col("lang") == name) & (chance <= 1.2 * documents / count))
    picked = rows.where(wanted).select("lang", F.length("text").alias("size"), F.xxhash64("id", "text").alias("key"))
    keys, taken = set(), dict.fromkeys(counts, 0)
    for row in sorted(picked.collect(), key=lambda r: (r["size"], r["key"])):
        if taken[row["lang"]] < chars and row["key"] not in keys:
            taken[row["lang"]] += row["size"]
            keys.add(row["key"])
    texts: dict[str, set[str]] = {}
    for row in rows.where(wanted & F.xxhash64("id", "text").isin(list(keys))).select("lang", "text").collect():
        texts.setdefault(row["lang"], set()).add(row["text"])
    return {name: " ".join(sorted(parts)) for name, parts in texts.items()}


def identify_language(docs: DataFrame, training: dict[str, str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred``, ``score`` and ``phrase_chars``.

    ``lang_pred`` is the language of ``training`` (name -> text) with the
    cheapest parse, ties going to the first name; ``und`` for a NULL text, one
    without letters, or without any training text. ``score`` is the winner's
    posterior probability if each parse's bits are taken as a code length, 0 for
    ``und``. ``phrase_chars`` is the mean length of the winner's phrases: near 1
    or 2 for text that resembles no trained language. Whole texts are parsed.
    """
    learned = tuple(sorted(training.items()))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            yield pa.RecordBatch.from_arrays([batch["id"], *_predict(batch["text"], learned)], ["id", "lang_pred", "score", "phrase_chars"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predicted, f"id {kind}, lang_pred string, score double, phrase_chars double").withColumnRenamed("id", doc_id)


def keep_identified(docs: DataFrame, training: dict[str, str], least_phrase: float = 2.0, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text resembles a trained language: it has
    letters, and its phrases are ``least_phrase`` characters long on average.
    All columns stay as they are. Without any training text every row with
    letters stays."""
    if not training:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    learned = tuple(sorted(training.items()))

    @F.arrow_udf("double")
    def phrase_chars(column: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([column], ["text"])], "text", SLICE)
        return pa.concat_arrays([pa.array([], pa.float64()), *(_predict(part["text"], learned)[2] for part in parts)])

    return docs.where(phrase_chars(text) >= least_phrase)


def _predict(column: pa.Array, learned: tuple[tuple[str, str], ...]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Language, score and mean phrase length of each text."""
    texts, names = [t or "" for t in column.to_pylist()], [name for name, _ in learned]
    best, score, mean = np.full(len(texts), len(names)), np.zeros(len(texts)), np.zeros(len(texts))
    if names:
        parser = _parser(learned)
        phrases, sizes = parser.phrases(texts)
        bits = phrases * parser.cost[:, None]
        winner = bits.argmin(axis=0)
        best = np.where(sizes > 0, winner, len(names))
        score = np.where(sizes > 0, 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0), 0)
        mean = sizes / np.maximum(phrases[winner, np.arange(len(texts))], 1)
    return pa.array([*names, "und"]).take(pa.array(best)), pa.array(score), pa.array(mean)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves the remainder ``part``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
