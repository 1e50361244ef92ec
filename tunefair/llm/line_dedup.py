"""Removing lines that many documents share.

Each line is reduced to a 128-bit hash of its key with its document and
position. The hashes are partitioned by range and sorted by (hash, document,
position), so one pass over a partition sees the first occurrence of a line in
each document and counts documents without holding more than a run's counter.
A line so common that it spans several partitions gets one partial count from
each. The result is one compressed bitmap of kept lines per document; texts are
never shuffled to find common lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefair.llm.tables import stored
from tunefair.llm.words import slices

BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """A line without blanks at its ends, A-Z lower-cased."""
    return line.strip(BLANKS).lower()


def line_occurrences(docs: DataFrame, doc_id: str, text: str, min_length: int) -> DataFrame:
    """(hash, check, doc, line) for every line whose key has at least ``min_length`` code points."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            digests, owners, places = [], [], []
            for row, content in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist()):
                for place, line in enumerate(content.split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_length and (len(key) >= 4 * min_length or len(key.decode()) >= min_length):
                        digests.append(xxhash.xxh3_128_digest(key))
                        owners.append(row)
                        places.append(place)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(owners, pa.int64()), pa.array(places, pa.int32())], ["hash", "check", "doc", "line"]
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).where("text IS NOT NULL AND doc IS NOT NULL")
    return rows.mapInArrow(hashed, "hash long, check long, doc long, line int")


def common_lines(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """The hashes found in at least ``min_docs`` documents, and the smallest id of these (``first``)."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(hash, check, documents, first) per run; a run cut by a batch gives two rows that add up."""
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([np.asarray(batch[c]) for c in ("hash", "check", "doc")])
            before = rows[:, :1] - 1 if last is None else last
            last = rows[:, -1:]
            new_doc = (np.diff(np.hstack([before, rows])) != 0).any(axis=0)
            starts = np.flatnonzero(np.append(True, (np.diff(rows[:2]) != 0).any(axis=0)))
            documents = np.add.reduceat(new_doc.astype(np.int64), starts)
            yield pa.RecordBatch.from_arrays([*(pa.array(r) for r in rows[:2, starts]), pa.array(documents), pa.array(rows[2, starts])], ["hash", "check", "documents", "first"])

    ordered = occurrences.select("hash", "check", "doc", "line").repartitionByRange("hash", "check", "doc").sortWithinPartitions("hash", "check", "doc", "line")
    runs = ordered.mapInArrow(count_documents, "hash long, check long, documents long, first long")
    return runs.groupBy("hash", "check").agg(F.sum("documents").alias("documents"), F.min("first").alias("first")).where(F.col("documents") >= min_docs)


@F.udf(T.BinaryType(), useArrow=True)
def keep_bitmap(dropped: list[int]) -> bytes:
    """Compressed bits, one per line, in whole bytes up to the last dropped one: 1 keeps the line, 0 drops it."""
    bits = np.ones(8 * (max(dropped) // 8 + 1), bool)
    bits[dropped] = False
    return zlib.compress(np.packbits(bits).tobytes())


def line_bitmaps(docs: DataFrame, min_docs: int = 10, min_length: int = 1, doc_id: str = "doc_id", text: str = "text", keep_first: bool = False) -> DataFrame:
    """(doc_id, keep, n_dropped) for each document that loses a line.

    A line goes when its key (see ``line_key``) has at least ``min_length`` code
    points and occurs in at least ``min_docs`` documents; all its copies go,
    everywhere, or with ``keep_first`` everywhere but in the document with the
    smallest id among those that hold it. Lines past the end of a bitmap stay. Documents with NULL text or
    id lose nothing; rows with the same id count as one document.
    """
    occurrences = stored(line_occurrences(docs, doc_id, text, min_length), "lines")
    dropped = occurrences.join(common_lines(occurrences, min_docs).select("hash", "check", "first"), ["hash", "check"])
    if keep_first:
        dropped = dropped.where("doc <> first")
    per_doc = dropped.groupBy("doc").agg(F.collect_set("line").alias("lines"))
    return per_doc.select(F.col("doc").alias(doc_id), keep_bitmap("lines").alias("keep"), F.size("lines").cast("long").alias("n_dropped"))


@F.udf(T.StringType(), useArrow=True)
def _kept_lines(text: str | None, keep: bytes | None) -> str | None:
    if text is None or keep is None:
        return text
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return "\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i])


def kept_text(text: Column, keep: Column) -> Column:
    """``text`` with only the lines that ``keep`` marks; unchanged where ``keep`` is NULL."""
    return F.when(keep.isNull(), text).otherwise(_kept_lines(F.when(keep.isNotNull(), text), keep))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1, doc_id: str = "doc_id", text: str = "text", keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that ``line_bitmaps`` drops, plus ``n_dropped``
    (0 where nothing goes). NULL texts stay NULL, all other columns stay as they
    are, and a text that loses every line becomes empty."""
    found = line_bitmaps(docs, min_docs, min_length, doc_id, text, keep_first).select(F.col(doc_id).alias("_doc"), F.col("keep").alias("_keep"), F.col("n_dropped").alias("_n"))
    joined = docs.drop("n_dropped").join(found, F.col(doc_id) == F.col("_doc"), "left")
    return joined.withColumns({text: kept_text(F.col(text), F.col("_keep")), "n_dropped": F.coalesce("_n", F.lit(0).cast("long"))}).drop("_doc", "_keep", "_n")
