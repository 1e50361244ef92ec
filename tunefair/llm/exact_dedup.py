"""Exact deduplication with radix tries of whole texts.

1. Each task inserts the texts of a batch into a trie. Texts that are equal
   meet in one terminal node, which keeps the id that stays: their owner.
   Only the owner carries its text on, so a text that fills a third of the
   table shrinks to one row per batch before anything is shuffled.
2. The owners are partitioned and sorted by length and content hash. Each
   (length, hash) is a subtree of one large trie: it is built, answered and
   dropped before the next begins, while Spark's sort spills the subtrees that
   wait. Texts are compared byte by byte, never by hash alone.
3. Every row looks up what its owner's terminal node holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefair.llm.tables import stored
from tunefair.llm.words import slices


class RadixTrie:
    """A compressed trie of byte strings; ``node(text)`` is the text's terminal
    node, a dict the caller may fill."""

    def __init__(self) -> None:
        self.root: dict = {}

    def node(self, text: bytes) -> dict:
        children, at = self.root, 0
        while True:
            edge = children.get(text[at : at + 1])
            if edge is None:
                children[text[at : at + 1]] = [text[at:], {}, values := {}]
                return values
            label = edge[0]
            if not text.startswith(label, at):
                shared = _shared_prefix(label, text, at)
                rest = [label[shared:], edge[1], edge[2]]
                edge[:] = [label[:shared], {rest[0][:1]: rest}, {}]
            at += len(edge[0])
            if at == len(text):
                return edge[2]
            children = edge[1]


def _shared_prefix(label: bytes, text: bytes, at: int) -> int:
    """How many first bytes of ``label`` stand in ``text`` at ``at``, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def exact_owners(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id that stays among
    all equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are; NULL counts as empty. ``keep`` names
    which id stays, ``smallest`` or ``largest``. Ids are long integers; a NULL id
    stays only when all equal texts have none. If a row is repeated with the
    same id, each copy counts and is marked kept. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is smallest or largest")
    better = min if keep == "smallest" else max

    def add(values: dict, row: int | None, count: int) -> None:
        values["size"] = values.get("size", 0) + count
        known = values.get("id")
        values["id"] = row if known is None else known if row is None else better(known, row)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            trie, owners = RadixTrie(), []
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for row, content in zip(batch["id"].to_pylist(), texts):
                add(values := trie.node(content), row, 1)
                owners.append(values)
            first = [not values.get("seen") and not values.update(seen=True) for values in owners]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"],
                    "sha": batch["sha"],
                    "owner": pa.array([values["id"] for values in owners], pa.int64()),
                    "copies": pa.array([values["size"] if new else None for values, new in zip(owners, first)], pa.int64()),
                    "text": pa.array([content if new else None for content, new in zip(texts, first)], pa.binary()),
                }
            )

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, trie, waiting = None, RadixTrie(), []
        for batch in batches:
            for length, sha, owner, copies, content in zip(*(batch[c].to_pylist() for c in ("length", "sha", "owner", "copies", "text"))):
                if key != (length, sha):
                    if len(waiting) > 5000:
                        yield answers(waiting)
                        waiting = []
                    key, trie = (length, sha), RadixTrie()
                add(values := trie.node(content), owner, copies)
                waiting.append((sha, owner, values))
        if waiting:
            yield answers(waiting)

    def answers(waiting: list) -> pa.RecordBatch:
        rows = {(sha, owner): (values["id"], values["size"]) for sha, owner, values in waiting}
        columns = [[k[0] for k in rows], [k[1] for k in rows], [v[0] for v in rows.values()], [v[1] for v in rows.values()]]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["owner_sha", "owner_id", "keep_id", "group_size"])

    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), content.alias("text"), F.sha2(content, 256).alias("sha"))
    rows = stored(rows.mapInArrow(local, "id long, sha string, owner long, copies long, text binary"), "exact-owners")
    kept = (
        rows.where(F.col("text").isNotNull())
        .select(F.length("text").alias("length"), "sha", "owner", "copies", "text")
        .repartition("length", "sha")
        .sortWithinPartitions("length", "sha")
        .mapInArrow(subtrees, "owner_sha string, owner_id long, keep_id long, group_size long")
        .distinct()
    )
    found = rows.drop("text").join(kept, F.col("owner").eqNullSafe(F.col("owner_id")) & (F.col("sha") == F.col("owner_sha")), "left")
    return found.select(
        F.col("id").alias(doc_id), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"),
    )
