"""Byte-level BPE encoding and decoding.

Texts are cut by the tokenizer's split pattern. Documents are taken in blocks as
they lie, and each distinct word of a block is encoded once: in all words at the same
time, the neighbours with the lowest rank are joined, the leftmost first, until no
neighbours have a rank. The words' ids are then copied to the places where the words
stand. A block stays in its task, so nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefair.llm.words import text_bytes

# The split pattern that belongs to the rank files; (?U) gives \\s its Unicode meaning.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = 1 << 30
BLOCK_WORDS = 1_000_000


def read_ranks(content: str) -> dict[bytes, int]:
    """Byte string -> rank, from lines of base64 text and rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(str.split, content.splitlines())}


def pair_ranks(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every two pieces that make up a third, as one sorted number each, and the third's rank."""
    pairs = {}
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            a, b = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if a is not None and b is not None:
                pairs[a << 32 | b] = rank
    keys = np.array(sorted(pairs), np.int64)
    return np.append(keys, -1), np.array([*map(pairs.__getitem__, keys.tolist()), NO_RANK], np.int64)


def merged_ids(ids: np.ndarray, word: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What BPE leaves of words given as the ids of their bytes: ids and the ascending
    number of the ``word`` that each belongs to. A piece's id is its rank."""
    keys, values = pairs

    def rank(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a << 32 | b
        at = np.searchsorted(keys[:-1], pair)
        return np.where(keys[at] == pair, values[at], NO_RANK)

    ranks = np.full(len(ids), NO_RANK)  # of each piece with the next one of its word
    inside = np.flatnonzero(word[1:] == word[:-1])
    ranks[inside] = rank(ids[inside], ids[inside + 1])
    done = []
    while len(ids):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
        going = lowest >> 32 < NO_RANK
        at = lowest[going] & 0xFFFFFFFF
        ids[at] = ranks[at]
        last = np.append(word[1:] != word[:-1], True)
        kept = np.ones(len(ids), bool)
        kept[at + 1] = False
        ranks[at] = NO_RANK
        more = at[~last[at + 1]]
        ranks[more] = rank(ids[more], ids[more + 2])
        before = at[(at > 0) & (word[at - 1] == word[at])]
        ranks[before - 1] = rank(ids[before - 1], ids[before])
        if not going.all():
            open_ = np.repeat(going, np.diff(np.append(starts, len(ids))))
            done.append((ids[~open_], word[~open_]))
            kept &= open_
        ids, word, ranks = ids[kept], word[kept], ranks[kept]
    if not done:
        return ids, word
    ids, word = map(np.concatenate, zip(*done))
    order = np.argsort(word, kind="stable")
    return ids[order], word[order]


def encode_words(words: pa.Array, ranks: dict[bytes, int], pairs: tuple[np.ndarray, np.ndarray], byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each word has. A word that is a piece itself is its one id."""
    raw, bounds = text_bytes(words)
    whole = np.array([ranks.get(word, -1) for word in words.cast(pa.binary()).to_pylist()], np.int64)
    sizes = np.where(whole < 0, np.diff(bounds), 1)
    ids, kept = byte_ids[raw], np.repeat(whole < 0, np.diff(bounds))
    known = np.flatnonzero(whole >= 0)
    ids[bounds[known]], kept[bounds[known]] = whole[known], True
    ids, word = merged_ids(ids[kept], np.repeat(np.arange(len(words)), sizes), pairs)
    return ids, np.bincount(word, minlength=len(words))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``ids`` (token ids as little-endian
    unsigned 32-bit integers) and ``bytes``, the ids decoded again. ``ranks`` holds
    every single byte. NULL and empty texts have no ids; other columns are ignored.
    Encoding a word takes time in proportion to its squared length."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    pairs = pair_ranks(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(np.asarray(pc.list_value_length(batch["words"])), dtype=np.int64)
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_WORDS, "right")))
                part = batch.slice(at, end - at)
                coded = part["words"].flatten().dictionary_encode()
                codes, sizes = encode_words(coded.dictionary, ranks, pairs, byte_ids)
                place = np.asarray(coded.indices)
                lengths = sizes[place]
                stops = np.append(0, np.cumsum(lengths))
                ids = codes.astype("<u4")[np.repeat((np.cumsum(sizes) - sizes)[place] - stops[:-1], lengths) + np.arange(stops[-1])]
                bounds = stops[np.append(0, np.cumsum(np.asarray(pc.list_value_length(part["words"]), np.int64)))].tolist()
                texts = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
                decoded = [b"".join(map(pieces.__getitem__, t.tolist())) for t in texts]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array([t.tobytes() for t in texts], pa.binary()), pa.array(decoded, pa.binary())], ["id", "ids", "bytes"])
                at = end

    words = F.regexp_extract_all(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(PATTERN), F.lit(0))
    rows = docs.select(F.col(doc_id).alias("id"), words.alias("words"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {kind}, ids binary, bytes binary").withColumnRenamed("id", doc_id)
