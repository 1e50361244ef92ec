"""A prefix trie over conversations, built as burst tries.

A turn's id is a digest of its role and text, with the text's length; a conversation
is the path of its turn ids, so no text is shuffled. The trie starts as one container
of all paths. A container that is too large bursts: its paths are dealt to new
containers by their next turn id, below the turns that all of them share. What is
left are containers small enough for a task, each under one head of the trie. They
are sorted by Spark and swept once into nodes, with only the nodes on the current
path in memory.

A container may hold at least one path in ``MOST_BURSTS``, so at most so many burst
at a time, and what is known of their heads fits the driver and a broadcast.
Conversations that are equal in every turn are gathered into blocks of ids first,
however many there are.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefair.llm.tables import stored

TURN = 20  # bytes of a turn id: a 16-byte digest and the text's length
IDS_PER_BLOCK = 50_000
CONTAINER_PATHS, MOST_BURSTS = 1000, 10_000
BLOCK = pa.schema({"path": pa.binary(), "first": pa.int64(), "n": pa.int64(), "ids": pa.string()})
SWEPT = pa.schema(
    dict.fromkeys(("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), pa.int64()) | {"ends_sha256": pa.string(), "burst": pa.int64(), "top": pa.bool_()}
)
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"


def turn_path(turns: Column) -> Column:
    """The ids of an array of (role, text) in one byte string; NULL roles and texts are empty."""

    def turn_id(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c].cast("string"), F.lit("")) for c in ("role", "text"))
        return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))

    return F.unhex(F.array_join(F.coalesce(F.transform(turns, turn_id), F.array().cast("array<string>")), ""))


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    return len(os.path.commonprefix([a, b])) // TURN


def _length(path: bytes, depth: int) -> int:
    """The bytes of the text at ``depth``, from 1; the root has none."""
    return int.from_bytes(path[TURN * depth - 4 : TURN * depth], "big") if depth else 0


def _id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (path, conv_id), sorted, as blocks of ids that have one path: (path, first, n, ids)."""
    path, ids, rows = None, [], []

    def block() -> None:
        if ids:
            rows.append((path, ids[0], len(ids), ",".join(map(str, ids))))

    for batch in batches:
        for p, i in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist()):
            if p != path or len(ids) == IDS_PER_BLOCK:
                block()
                path, ids = p, []
            ids.append(i)
        if len(rows) > 5000:
            yield _record(rows, BLOCK)
            rows = []
    block()
    yield _record(rows, BLOCK)


def _record(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, schema.types)], schema=schema)


class _Node:
    """A node on the path that a sweep is at."""

    def __init__(self, depth: int) -> None:
        self.depth, self.conv, self.convs, self.children, self.leaves, self.saved, self.ends = depth, None, 0, 0, 0, 0, hashlib.sha256()
        self.ended, self.below = False, []

    def end(self, ids: str) -> None:
        self.ends.update(("," + ids if self.ended else ids).encode())
        self.ended = True


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container, whose blocks of ids arrive sorted by path and id.

    ``top`` marks a container's head, and ``burst`` the burst head above it. A
    path that ends at a burst head gives no node but a row without ``conv_id``.
    """
    out: list[tuple] = []
    stack: list[_Node] = []
    head, path, burst, above, start = None, b"", None, None, 0

    def close(depth: int) -> None:
        """Finishes the nodes deeper than ``depth``. Their children wait for their parent's smallest member."""
        while stack and stack[-1].depth > depth:
            node = stack.pop()
            if node.depth < start:  # conversations that end at the burst head itself
                out.append((None, node.depth, above, node.convs, 0, 0, 0, node.ends.hexdigest(), burst, True))
                continue
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * _length(path, node.depth)
            out.extend((*row[:2], node.conv, *row[3:], burst, False) for row in node.below)
            row = (node.conv, node.depth, above, node.convs, node.children, node.leaves, node.saved, node.ends.hexdigest())
            if node.depth == start:
                out.append((*row, burst, True))
                continue
            parent = stack[-1]
            parent.conv = node.conv if parent.conv is None else min(parent.conv, node.conv)
            parent.convs, parent.children = parent.convs + node.convs, parent.children + 1
            parent.leaves, parent.saved = parent.leaves + node.leaves, parent.saved + node.saved
            parent.below.append(row)

    for batch in batches:
        for h, p, first, n, ids, number, parent, depth in zip(*(batch[c].to_pylist() for c in ("head", "path", "first", "n", "ids", "burst", "parent_conv", "depth"))):
            if h != head:
                close(-1)
                head, path, burst, above, start = h, p, number, parent, depth
            elif p != path:
                close(_shared_turns(path, p))
                path = p
            turns = len(p) // TURN
            for level in range(stack[-1].depth + 1 if stack else min(start, turns), turns + 1):
                stack.append(_Node(level))
            last = stack[-1]
            last.conv = first if last.conv is None else min(last.conv, first)
            last.convs += n
            last.end(ids)
        if len(out) > 5000:
            yield _record(out, SWEPT)
            out.clear()
    close(-1)
    yield _record(out, SWEPT)


def conversation_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns", container_paths: int = CONTAINER_PATHS) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns on.

    ``conversations`` has an id and an array of (role, text) per row. A node's
    members are the conversations that start with its ``depth`` turns. Its row
    holds ``conv_id``, the smallest member; ``parent_conv_id``, that of the
    sequence without the last turn (NULL for the root); ``n_convs`` members;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree, itself
    included; ``saved_bytes``, what storing each text once saves in the subtree; and
    ``ends_sha256``, the digest of the ids of the members that end here, ascending,
    as decimal numbers joined by commas.

    NULL roles and texts are empty, and a NULL array has no turns. Rows without an
    id are left out, a repeated row is one more member, and an empty table gives no
    rows. Other columns are ignored. A container of more than ``container_paths``
    distinct conversations bursts.
    """
    spark = conversations.sparkSession
    rows = conversations.select(F.col(conv_id).cast("long").alias("conv_id"), turn_path(F.col(turns)).alias("path")).where("conv_id IS NOT NULL")
    rows = stored(rows, "conversation-paths").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    blocks = stored(rows.mapInArrow(_id_blocks, "path binary, first long, n long, ids string"), "conversation-blocks")
    largest = max(container_paths, blocks.count() // MOST_BURSTS)

    head = F.md5(F.substring("path", F.lit(1), F.col("depth") * TURN))
    paths = blocks.withColumns({"depth": F.lit(0), "burst": F.lit(-1).cast("long"), "parent_conv": F.lit(None).cast("long")}).withColumn("head", head)
    bursts: list[dict] = []
    newest = -1
    while True:
        # Only containers of the last round can burst; paths that end above their container's depth cannot be dealt further.
        open_ = paths.where((F.col("burst") >= newest) & (F.length("path") >= F.col("depth") * TURN))
        sizes = open_.groupBy("head", "depth", "burst", "parent_conv").agg(F.count("*").alias("paths"), F.sum("n").alias("convs"), F.min("first").alias("conv"), F.min("path").alias("low"), F.max("path").alias("high"))
        found = [r.asDict() for r in sizes.where((F.col("paths") > largest) | (F.col("depth") == 0)).collect()]
        if not found:
            break
        newest = len(bursts)
        for number, burst in enumerate(found, newest):
            burst.update(number=number, shared=_shared_turns(burst["low"], burst["high"]))
        bursts += found
        heads = spark.createDataFrame([(b["head"], b["shared"] + 1, b["number"], b["conv"]) for b in found], "head string, _depth int, _burst long, _conv long")
        paths = paths.join(F.broadcast(heads), "head", "left").select(
            *blocks.columns, F.coalesce("_depth", "depth").alias("depth"), F.coalesce("_burst", "burst").alias("burst"), F.coalesce("_conv", "parent_conv").alias("parent_conv")
        ).withColumn("head", head)

    swept = paths.repartition("head").sortWithinPartitions("head", "path", "first").mapInArrow(_sweep, NODE + ", burst long, top boolean")
    nodes = stored(swept, "conversation-nodes")
    tops = nodes.where("top").groupBy("burst").agg(
        F.count("conv_id").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_bytes").alias("saved"), F.max(F.when(F.col("conv_id").isNull(), F.col("ends_sha256"))).alias("ends")
    )
    upper = _burst_nodes(bursts, {r["burst"]: r for r in tops.collect()})
    return nodes.where("conv_id IS NOT NULL").drop("burst", "top").unionByName(spark.createDataFrame(upper, NODE))


def _burst_nodes(bursts: list[dict], below: dict) -> list[tuple]:
    """The nodes above all containers, from what hangs ``below`` each burst head."""
    empty, rows = hashlib.sha256().hexdigest(), []
    totals = [[below[b["number"]][c] if b["number"] in below else 0 for c in ("children", "leaves", "saved")] for b in bursts]
    for burst in reversed(bursts):  # a head comes after the one that it hangs under
        (children, leaves, saved), number = totals[burst["number"]], burst["number"]
        leaves, ends = leaves or 1, below[number]["ends"] if number in below else None
        for depth in range(burst["shared"], burst["depth"] - 1, -1):
            saved += (burst["convs"] - 1) * _length(burst["low"], depth)
            parent = burst["conv"] if depth > burst["depth"] else burst["parent_conv"]
            rows.append((burst["conv"], depth, parent, burst["convs"], children, leaves, saved, ends or empty))
            children, ends = 1, None
        if burst["burst"] >= 0:
            for i, value in enumerate((1, leaves, saved)):
                totals[burst["burst"]][i] += value
    return rows
