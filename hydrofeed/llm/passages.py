"""Removal of word passages that an earlier document already has."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.llm.text import SLICE_BYTES, from_bytes, text_bytes, windows, word_hashes, word_places

RANGE_BYTES = 8 << 20
PARTS_PER_RANGE = 4


def remove_repeated_passages(documents: DataFrame, window: int = 13, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Cut out every word covered by a window that also starts in a document with a smaller id.

    ``documents`` needs ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Returns doc_id, n_words, n_removed, removed (the merged word intervals, end
    exclusive) and text (the words kept, joined by single spaces).

    Documents are dealt into ranges of ids of about ``range_bytes`` of text. Each range
    sends its distinct window hashes once, packed; what comes back for each is one bit:
    whether a range of smaller ids has it too. A passage in a third of all documents
    therefore costs one entry per range. Hashes have 64 bits: among n windows, a window
    is taken for a repeated one by mistake with a chance of n / 2**64.

    A null text has no words. Rows without an id come after all others, and neither they
    nor rows with the same id count as earlier than one another.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / range_bytes))
    bounds = sorted({float(x) for x in rows.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n)})
    deal = Bucketizer(splits=[-math.inf, *(bounds or [0.0]), math.inf], inputCol="place", outputCol="range", handleInvalid="keep")
    ranged = (deal.transform(rows.withColumn("place", F.col("doc_id").cast("double")))
              .select("doc_id", "text", F.col("range").cast("int").alias("range")).repartition(n, "range"))
    parts = n * PARTS_PER_RANGE

    def send(table: pa.Table) -> pa.Table:
        hashes = np.unique(_Range(table, window).hashes)
        part = _part(hashes, parts)
        cuts = np.searchsorted(part, np.unique(part))
        pieces = np.split(hashes, cuts[1:]) if len(hashes) else []
        return pa.table({"part": pa.array(part[cuts], pa.int32()), "range": pa.array([table["range"][0].as_py()] * len(pieces), pa.int32()),
                         "hashes": pa.array([x.tobytes() for x in pieces], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("range")
        pieces = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
        everything = np.concatenate(pieces)
        earlier = np.ones(len(everything), bool)
        earlier[np.unique(everything, return_index=True)[1]] = False  # the first is that of the smallest range
        flags = np.split(earlier, np.cumsum([len(x) for x in pieces])[:-1])
        return pa.table({"range": table["range"], "part": table["part"], "earlier": pa.array([np.packbits(x).tobytes() for x in flags], pa.binary())})

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        return _Range(table, window).cut(replies.sort_by("part"), parts)

    replies = (ranged.groupBy("range").applyInArrow(send, "part int, range int, hashes binary")
               .groupBy("part").applyInArrow(compare, "range int, part int, earlier binary"))
    return ranged.groupBy("range").cogroup(replies.groupBy("range")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, text string")


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash: equal slices of the hash range, so that sorted hashes have sorted parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


class _Range:
    """The documents of one range of ids, by id, with the hashes of their windows."""

    def __init__(self, table: pa.Table, window: int):
        self.table, self.window = table.sort_by("doc_id"), window
        self.data, self.offsets = text_bytes(self.table["text"])
        found, at = [], 0
        while at < len(self.offsets) - 1:  # by groups of documents, for the memory that hashing takes
            end = max(at + 1, int(np.searchsorted(self.offsets, self.offsets[at] + SLICE_BYTES, "right")) - 1)
            data, offsets = self.data[self.offsets[at]:self.offsets[end]], self.offsets[at:end + 1] - self.offsets[at]
            starts, ends, first = word_places(data, offsets)
            place, owner, hashes = windows(word_hashes(data, starts, ends), first, window)
            found.append((starts + self.offsets[at], ends + self.offsets[at], np.diff(first), place, owner + at, hashes))
            at = end
        words = np.cumsum([0, *(len(x[0]) for x in found)])
        self.starts, self.ends, counts = (np.concatenate([x[i] for x in found]) for i in range(3))
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.place = np.concatenate([x[3] + w for x, w in zip(found, words, strict=False)])
        self.owner, self.hashes = (np.concatenate([x[i] for x in found]) for i in (4, 5))

    def cut(self, replies: pa.Table, parts: int) -> pa.Table:
        ids = self.table["doc_id"].to_numpy() if not self.table["doc_id"].null_count else self.table["doc_id"].fill_null(2**63 - 1).to_numpy()
        distinct, first, which = np.unique(self.hashes, return_index=True, return_inverse=True)
        sizes = np.bincount(_part(distinct, parts), minlength=parts) if len(distinct) else np.zeros(parts, int)
        earlier = np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(x["earlier"], np.uint8), count=sizes[x["part"]]).astype(bool) for x in replies.to_pylist())])
        repeated = self.place[earlier[which] | (ids[self.owner[first]][which] < ids[self.owner])]
        cover = np.zeros(len(self.starts) + 1, np.int64)
        cover[repeated] += 1
        cover[repeated + self.window] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        owner = np.repeat(np.arange(len(ids)), np.diff(self.first))

        before, after = np.concatenate([[False], gone[:-1]]), np.concatenate([gone[1:], [False]])
        before[self.first[:-1][np.diff(self.first) > 0]] = False
        after[self.first[1:][np.diff(self.first) > 0] - 1] = False
        begin, end = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
        spans = pa.StructArray.from_arrays([pa.array(begin - self.first[owner[begin]]), pa.array(end - self.first[owner[begin]])], ["start", "end"])

        stays = np.flatnonzero(~gone)
        edge = np.zeros(len(self.data) + 1, np.int8)
        edge[self.starts[stays]] += 1
        edge[self.ends[stays]] -= 1
        keep = np.cumsum(edge[:-1], dtype=np.int8) > 0
        gap = self.ends[stays[:-1][owner[stays[:-1]] == owner[stays[1:]]]]
        data = self.data.copy()
        data[gap] = 32
        keep[gap] = True
        total = np.concatenate([[0], np.cumsum(keep)])
        return pa.table({
            "doc_id": self.table["doc_id"], "n_words": pa.array(np.diff(self.first)),
            "n_removed": pa.array(np.bincount(owner[gone], minlength=len(ids)).astype(np.int64)),
            "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, self.first), pa.int32()), spans),
            "text": from_bytes(data[keep], total[self.offsets]).cast(pa.string())})
