"""The prefix trie of conversations: every distinct beginning is a node with totals of its subtree.

Totals travel by time-forward processing. Conversations are dealt to shards, sorted by Spark
from the deepest turns to the first ones; a node takes the messages addressed to it from a priority
queue, adds its own values and sends the sum on to its parent. Shards share the upper part of the
trie, so the totals of a node are added up across them at the end.
"""

from __future__ import annotations

import heapq
import tempfile
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrofeed.llm.numbering import numbered
from hydrofeed.llm.text import written

#: A node is known by its depth and a 128-bit hash of its turns.
NODE = ["depth", "a", "b"]
QUEUED = 1 << 17
PIECE_IDS = 1 << 16


class Messages:
    """A priority queue of tuples of five 64-bit numbers; beyond ``limit``, the later half goes to a file of the task.

    The file has no name and vanishes with the task, as the spills of Spark's own sorts do.
    """

    def __init__(self, limit: int = QUEUED):
        self.limit, self.near, self.runs, self.number = limit, [], [], count()

    def push(self, message: tuple[int, ...]) -> None:
        heapq.heappush(self.near, message)
        if len(self.near) > self.limit:
            self.near.sort()
            half = len(self.near) // 2
            file = tempfile.TemporaryFile()
            np.array(self.near[half:], np.int64).tofile(file)
            file.seek(0)
            del self.near[half:]
            self._advance(self._read(file))

    def _read(self, file) -> Iterator[tuple[int, ...]]:
        with file:
            while len(block := np.fromfile(file, np.int64, 5 << 12)):
                yield from map(tuple, block.reshape(-1, 5).tolist())

    def _advance(self, run: Iterator[tuple[int, ...]]) -> None:
        message = next(run, None)
        if message is not None:
            heapq.heappush(self.runs, (message, next(self.number), run))

    def pop(self, until: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        """Messages up to those that begin with ``until``, in order."""
        while self.near or self.runs:
            spilled = bool(self.runs) and (not self.near or self.runs[0][0] < self.near[0])
            message = self.runs[0][0] if spilled else self.near[0]
            if message[:len(until)] > until:
                return
            if spilled:
                self._advance(heapq.heappop(self.runs)[2])
            else:
                heapq.heappop(self.near)
            yield message


def subtree_totals(rows: Iterable[tuple[int, ...]], limit: int = QUEUED) -> Iterator[tuple[int, ...]]:
    """(depth, a, b, leaves, saved) for each node of one shard, summed over its subtree.

    Rows are (depth, a, b, up_a, up_b, leaves, saved), deepest first and equal nodes together; the last
    two are a row's own values. What reaches depth 0 is the shard's part of the root.
    """
    queue, node, parent, leaves, saved = Messages(limit), None, None, 0, 0

    def close() -> tuple[int, ...]:
        total = [leaves, saved]
        for message in queue.pop(node):
            if message[:3] == node:  # others were sent to a parent that lies in another shard
                total = [total[0] + message[3], total[1] + message[4]]
        queue.push((1 + node[0], *parent, *total))
        return (-node[0], *node[1:], *total)

    for depth, a, b, up_a, up_b, more_leaves, more_saved in rows:
        if (-depth, a, b) != node:
            if node:
                yield close()
            node, parent, leaves, saved = (-depth, a, b), (up_a, up_b), 0, 0
        leaves, saved = leaves + more_leaves, saved + more_saved
    if node:
        yield close()
        root = [m[3:] for m in queue.pop((0,)) if m[0] == 0]
        if root:
            yield (0, 0, 0, sum(m[0] for m in root), sum(m[1] for m in root))


def _batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType], size: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block, strict=True), kinds, strict=True)], names)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block, strict=True), kinds, strict=True)], names)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of every shard of a sorted partition; the first two columns name the shard."""
    rows = _rows(batches)
    row = next(rows, None)

    def shard(key) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[:2] == key:
            yield row[2:]
            row = next(rows, None)

    def totals() -> Iterator[tuple]:
        while row is not None:
            yield from subtree_totals(shard(row[:2]))

    yield from _batches(totals(), [*NODE, "leaves", "saved"], [pa.int64()] * 5)


def _ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The conversations of each node, sorted, as pieces of text of bounded length."""
    def pieces() -> Iterator[tuple]:
        node, ids = None, []
        for *key, conversation in _rows(batches):
            if ids and (key != node or len(ids) == PIECE_IDS):
                yield (*node, ids[0], ",".join(map(str, ids)))
                ids = []
            node = key
            ids.append(conversation)
        if ids:
            yield (*node, ids[0], ",".join(map(str, ids)))

    yield from _batches(pieces(), [*NODE, "begin", "ids"], [pa.int64()] * 4 + [pa.string()], 16)


def _hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces joined by commas, one piece in memory at a time."""
    def hashes() -> Iterator[tuple]:
        node, digest = None, None
        for *key, _, ids in _rows(batches):
            if key != node:
                if node:
                    yield (*node, digest.hexdigest())
                node, digest = key, sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if node:
            yield (*node, digest.hexdigest())

    yield from _batches(hashes(), [*NODE, "ends"], [pa.int64()] * 3 + [pa.string()])


def _hashed(name: str, seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns).alias(name)


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row for each turn with the node it reaches and that node's parent.

    A node's hash joins those of its turns, each mixed with its depth, by exclusive or. So the parts of
    a long conversation are hashed apart, and what came before a part is added afterwards.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "role"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    rows = rows.select("conv_id", "turn", _hashed("turn_a", 1, "role", "text"), _hashed("turn_b", 2, "role", "text"), F.octet_length("text").cast("long").alias("bytes"))
    rows = numbered(rows, "conv_id", ["turn", "turn_a", "turn_b"])
    rows = rows.select("conv_id", "part", "width", "bytes", (F.col("place") + 1).alias("depth"), _hashed("own_a", 1, "turn_a", "place"), _hashed("own_b", 2, "turn_b", "place"))
    run = Window.partitionBy("conv_id", "part")
    so_far = run.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"in_a": F.bit_xor("own_a").over(so_far), "in_b": F.bit_xor("own_b").over(so_far), "run": F.count("*").over(run), "last": F.max("depth").over(run)})
    # All but the first part of a conversation, so one row for each part at most.
    split = rows.where((F.col("depth") == F.col("last")) & (F.col("run") < F.col("width")))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = split.select("conv_id", "part", F.bit_xor("in_a").over(before).alias("a0"), F.bit_xor("in_b").over(before).alias("b0")).where("a0 is not null")
    rows = rows.join(F.broadcast(earlier), ["conv_id", "part"], "left")
    a, b = (F.col(f"in_{x}").bitwiseXOR(F.coalesce(f"{x}0", F.lit(0))) for x in "ab")
    return rows.select("conv_id", "part", "depth", "bytes", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("own_a")).alias("up_a"), b.bitwiseXOR(F.col("own_b")).alias("up_b"),
                       (F.col("depth") == F.col("width")).alias("ends"), (F.col("depth") == F.col("last")).alias("run_ends"), (F.col("run") < F.col("width")).alias("split"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name (by conv_id) further ones without turns.
    Turns are taken in order, null first and equal numbers in an order that depends on role and text
    only; a null role or text is empty; turns without a conv_id are left out. A node is named by
    conv_id, the smallest conversation that begins with it, and depth, its number of turns.

    Returns also parent_conv_id, n_convs (conversations that begin with it), n_children, n_leaves and
    saved_tokens of its subtree (bytes of text that needn't be read again: those of each node's last turn, for all but one
    of its conversations), and ends_sha256, the hash of the ids of the conversations that end there, ascending and
    joined by commas. Without any conversation there is no node.
    """
    steps = written(_prefixes(turns), "steps")
    ids = steps.select("conv_id") if conversations is None else steps.select("conv_id").union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = written(ids.distinct().join(steps.where("ends").select("conv_id", *NODE), "conv_id", "left").fillna(0), "ends")
    nodes = steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"), F.max("bytes").alias("bytes"),
        F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(F.col("depth") == 0).alias("n_ends")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    nodes = written(nodes.union(root.select(zero, zero, zero, "conv_id", "n_convs", "n_ends", zero, zero, zero)), "nodes")

    # Each node's own values lie with its smallest conversation, so they count in one shard only.
    own = nodes.select("conv_id", "depth", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    charged = steps.join(own, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    # A conversation that goes on in later parts takes their sum along: one row for each part at most.
    later = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    rest = charged.where("split").groupBy("conv_id", "part").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    rest = rest.select("conv_id", "part", F.lit(True).alias("run_ends"), F.sum("leaves").over(later).alias("more_leaves"), F.sum("saved").over(later).alias("more_saved"))
    charged = charged.join(F.broadcast(rest), ["conv_id", "part", "run_ends"], "left").fillna(0, ["more_leaves", "more_saved"])
    shard = [F.col("part").cast("long").alias("part"), F.when(F.col("split"), F.col("conv_id")).otherwise(F.lit(-(2**63))).alias("alone")]
    charged = charged.select(*shard, *NODE, "up_a", "up_b", (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved"))
    sent = charged.repartition("part", "alone").sortWithinPartitions("part", "alone", F.desc("depth"), "a", "b").mapInArrow(_shards, "depth long, a long, b long, leaves long, saved long")
    totals = sent.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ending = ids.select(*NODE, "conv_id")
    pieces = ending.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(_ids, "depth long, a long, b long, begin long, ids string")
    ends = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "begin").mapInArrow(_hashes, "depth long, a long, b long, ends string")
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    found = nodes.join(totals, NODE, "left").join(below, NODE, "left").join(ends, NODE, "left").withColumn("above", F.col("depth") - 1)
    parents = nodes.select(F.col("depth").alias("above"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    return found.join(parents, ["above", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), F.coalesce("n_leaves", leaf).alias("n_leaves"),
        F.coalesce("saved_tokens", zero).alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
