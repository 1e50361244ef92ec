"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces. Full pieces are sequences
already. The others are dealt evenly into groups of some thousand pieces by a
hash, and each group is packed in its own task: each piece goes into the fullest
sequence that has room, as it comes, then a local search moves and exchanges
pieces until sequences are empty.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunefair.llm.tables import stored
from tunefair.llm.words import SEPARATORS, slices, text_bytes

KNOWN_WORDS = 300_000  # about 10 MB while a task runs
MARKS = [c for c in string.punctuation if c != "'"]  # an apostrophe can belong to the letters behind it
KIND = np.zeros(256, np.uint8)
KIND[[ord(c) for c in string.ascii_letters]] = 1
KIND[[ord(c) for c in MARKS]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids. It suits
    tokenizers that drop white space, as no token then spans two words.

    If the tokenizer lower-cases letters and separates them from punctuation,
    both are done first, which leaves fewer distinct words, and words of Latin
    letters go straight to the merges."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self._forget()
        parts = {c: self._parts(c) for c in map(chr, range(0x180)) if c.isalpha()}
        letters = {c: found[0] for c, found in parts.items() if len(found) == 1}  # what the merges read for each
        whole = self._parts("".join(letters)) == ["".join(letters.values())]
        self.apart = whole and all(letters.get(c) == c.lower() for c in string.ascii_letters) and all(self._parts(f"a{m}a") == ["a", m, "a"] for m in MARKS)
        self.letters = str.maketrans(letters)
        self.latin = re.compile(f"[{''.join(letters)}]+" if self.apart else "(?!)")

    def _parts(self, text: str) -> list[str]:
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return [part for part, _ in cut.pre_tokenize_str(normal.normalize_str(text))] if normal and cut else []

    def _forget(self) -> None:
        self.known, self.codes, self.ends = pa.array([], pa.large_string()), np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words in a row, and the bounds of each text's words among them."""
        raw, bounds = text_bytes(texts)
        inside = ~SEPARATORS[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        if self.apart:
            kind, raw = KIND[raw], LOWER[raw]
            begins[1:] |= kind[1:] * kind[:-1] == 2
        cuts = bounds[bounds < len(raw)]
        begins[cuts] = inside[cuts]
        starts = np.flatnonzero(begins)
        letters = raw[inside]
        offsets = np.append((np.cumsum(inside) - 1)[starts], len(letters))
        return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)), np.searchsorted(starts, bounds)

    def _learn(self, words: pa.Array) -> None:
        merge, found, others = self.tokenizer.model.tokenize, [], []
        for at, word in enumerate(words.to_pylist()):
            if self.latin.fullmatch(word):
                found.append([t.id for t in merge(word.translate(self.letters))])
            else:
                found.append([])
                others.append((at, word))
        for (at, _), encoded in zip(others, self.tokenizer.encode_batch_fast([word for _, word in others], add_special_tokens=False)):
            found[at] = encoded.ids
        self.known = pa.concat_arrays([self.known, words])
        self.codes = np.append(self.codes, np.fromiter(chain.from_iterable(found), "<u4"))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([*map(len, found)], dtype=np.int64))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text's ids among them."""
        words, bounds = self._words(texts)
        coded = words.dictionary_encode()
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = pc.index_in(coded.dictionary, value_set=self.known)
        new, at = np.asarray(at.is_null()), np.array(at.fill_null(0))
        at[new] = len(self.known) + np.arange(np.count_nonzero(new))
        self._learn(coded.dictionary.filter(pa.array(new)))
        place = at[np.asarray(coded.indices)]
        sizes = np.diff(self.ends)[place]
        stops = np.append(0, np.cumsum(sizes))
        return self.codes[np.repeat(self.ends[place] - stops[:-1], sizes) + np.arange(stops[-1])], stops[bounds]


@lru_cache(maxsize=1)
def _tokenizer(model: str) -> Tokenizer:
    # Each task has one core; more threads would only take more memory and time from the others.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_pieces(docs: DataFrame, model: str, length: int = 2048, end: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's token ids followed by the
    id ``end``, cut every ``length`` ids. ``ids`` holds little-endian unsigned
    32-bit integers. ``model`` is the content of a tokenizer file whose tokens
    never hold white space. A NULL or empty text is the single id ``end``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.array([end], "<u4").tobytes()
        encoder = WordEncoder(_tokenizer(model))  # its words go when the task ends
        for batch in slices(batches, "text", 1 << 20):
            rows, places, parts = [], [], []
            found, bounds = encoder.ids(batch["text"])
            for row, (first, stop) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                ids = found[first:stop].tobytes() + last
                for at in range(0, len(ids), 4 * length):
                    rows.append(row)
                    places.append(at // 4)
                    parts.append(ids[at : at + 4 * length])
            start = np.array(places, np.int64)
            sizes = np.array([len(p) // 4 for p in parts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array((start // length).astype(np.int32)), pa.array(start), pa.array(sizes), pa.array(parts, pa.binary())],
                ["id", "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(pieces, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", doc_id)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each item as it comes: the fullest bin that has room, or a new one."""
    bins = np.zeros(len(sizes), np.int64)
    with_room: dict[int, list[int]] = {}
    rooms, count = 0, 0  # bit r of rooms: some bin has r left
    for item, size in enumerate(sizes.tolist()):
        fitting = rooms >> size << size
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, count = capacity, count, count + 1
        if room > size:
            with_room.setdefault(room - size, []).append(at)
            rooms |= 1 << (room - size)
        bins[item] = at
    return bins


def empty_bins(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search from a given packing.

    A bin gives to one that is at least as full: one item moves, or one or two are
    exchanged for one that is smaller than these together. Each step raises the
    sum of squared fills, so the search ends. The least filled bin gives first,
    until it is empty or no step is left to it. The search stops when no bin can
    give or when the items could not fit into fewer bins.
    """
    bins = bins.copy()
    fill = np.bincount(bins, sizes).astype(np.int64)
    fewest = -(-int(sizes.sum()) // capacity)
    given = True
    while given:
        given = False
        for giver in np.argsort(fill, kind="stable").tolist():
            if np.count_nonzero(fill) <= fewest:
                return bins
            while 0 < fill[giver] < capacity and _give(sizes, bins, fill, giver, capacity):
                given = True
    return bins


def _give(sizes: np.ndarray, bins: np.ndarray, fill: np.ndarray, giver: int, capacity: int) -> bool:
    """One step that moves weight out of the bin ``giver``, if there is one."""
    room = np.where(fill >= fill[giver], capacity - fill, 0)
    room[giver] = 0
    own = np.flatnonzero(bins == giver)
    fitting = own[sizes[own] <= room.max()]
    if len(fitting):
        item = fitting[sizes[fitting].argmax()]
        fits = np.flatnonzero(room >= sizes[item])
        _put(sizes, bins, fill, [item], int(fits[room[fits].argmin()]))
        return True
    others = np.flatnonzero(room[bins])
    smaller, spare = sizes[others], room[bins[others]]
    # An item of size b in a bin with room r can be exchanged for any weight from b + 1 to b + r.
    wanted = np.cumsum(np.bincount(smaller + 1, minlength=2 * capacity + 2) - np.bincount(smaller + spare + 1, minlength=2 * capacity + 2)) > 0
    own = own[np.argsort(sizes[own], kind="stable")]
    if (single := own[wanted[sizes[own]]]).size:
        items = [single[-1]]
    else:
        rank = np.arange(len(own)) - np.searchsorted(sizes[own], sizes[own])
        own = own[rank < 2]  # two of each size make all sums
        one, two = np.triu_indices(len(own), 1)
        sums = np.where(wanted[sizes[own[one]] + sizes[own[two]]], sizes[own[one]] + sizes[own[two]], 0)
        if not sums.any():
            return False
        best = int(sums.argmax())
        items = [own[one[best]], own[two[best]]]
    gain = int(sizes[items].sum()) - smaller
    other = others[np.where(gain <= spare, gain, 0).argmax()]
    target = int(bins[other])
    _put(sizes, bins, fill, [other], giver)
    _put(sizes, bins, fill, items, target)
    return True


def _put(sizes: np.ndarray, bins: np.ndarray, fill: np.ndarray, items: list[int], target: int) -> None:
    for item in items:
        fill[bins[item]] -= sizes[item]
        fill[target] += sizes[item]
        bins[item] = target


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence and where in it
    the piece begins. Pieces (a ``length`` of 1 to ``capacity`` each) fill a
    sequence from 0 without gaps. All other columns are kept; any columns named
    ``sequence_id`` or ``offset`` are replaced.

    ``group`` is the mean number of pieces packed together.
    """
    pieces = pieces.drop("sequence_id", "offset")
    short = pieces.where(F.col("length") < capacity)
    groups = max(1, round(short.count() / group))
    names = short.columns
    dealt = short.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].to_numpy(np.int64)
        bins = empty_bins(sizes, best_fit(sizes, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        starts = ends - sizes[order]
        first = np.append(True, np.diff(bins[order]) != 0)
        offset = np.empty(len(sizes), np.int64)
        offset[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
        number = rows["_group"].to_numpy(np.int64) + groups * (bins + 1)
        return rows.drop(columns="_group").assign(sequence_id=-number, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in short.schema)
    packed = dealt.groupBy("_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")
    full = pieces.where(F.col("length") >= capacity).withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return packed.unionByName(full)


def packed_documents(docs: DataFrame, model: str, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each tokenised document stands, with the CRC-32 of its ids."""
    pieces = token_pieces(docs, model, length, doc_id=doc_id, text=text)
    return pack_pieces(stored(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), "pieces"), length)
