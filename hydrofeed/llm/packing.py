"""Packing of tokenised documents into sequences of one length, with little padding.

Shortest-pack-first over the histogram of piece lengths: lengths are placed longest
first, each into the emptiest packs begun so far, by updating how many packs follow
each pattern. Only the histogram, with one entry for a length, reaches the driver.
Pieces then find their place by their rank among the pieces of the same length.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrofeed.llm.text import slices, text_bytes, written
from hydrofeed.llm.tokens import CACHED_UNITS, byte_units, distinct, worker_copy

SEQUENCE_LENGTH = 1024
#: A unit without white space but for one space before it.
WORD = re.compile(r" ?\S+")
WORDS_AT_ONCE = 512


class Slots(NamedTuple):
    """For pieces of one length: from rank ``first`` on, they open sequence ``sequence`` and those after it, at ``offset``."""

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_packs(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> dict[int, Slots]:
    """Where the pieces of each length go. The work depends on the number of lengths, not of pieces.

    A pattern is a list of piece lengths and the number of packs that follow it. Packs of
    one pattern that differ in what is added next split into two patterns.
    """
    open_packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # by room left: packs, their pieces as (length, before)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in open_packs.items() if packs and r >= length), default=0)
            if room:
                packs, pieces = open_packs[room].pop()
            else:
                room, packs, pieces = capacity, left, None
            used = min(packs, left)
            if used < packs:
                open_packs[room].append((packs - used, pieces))
            open_packs[room - length].append((used, (length, pieces)))
            left -= used
    found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for packs, pieces in (x for packs in open_packs.values() for x in packs):
        lengths = []
        while pieces:
            length, pieces = pieces
            lengths.append(length)
        offset = 0
        for length in reversed(lengths):
            found[length].append((ranks[length], sequence, offset))
            ranks[length] += packs
            offset += length
        sequence += packs
    return {length: Slots(*np.array(rows, np.int64).T) for length, rows in found.items()}


class UnitEncoder:
    """Token ids of many texts, from a table of the units that this worker has met."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use all cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        a, line, b, all_three = self.encode(["a", "\n", " b", "a\n b"])
        self.line_break = line[0] if len(line) == 1 and all_three == a + line + b else None
        self.known: dict[str, int] = {}
        self.ids = pa.array([], pa.large_binary())

    def keep(self, units: list[str]) -> None:
        """Forget all units but these."""
        units = [u for u in units if u in self.known]
        self.ids = self.ids.take(pa.array([self.known[u] for u in units], pa.int64()))
        self.known = dict(zip(units, range(len(units)), strict=True))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any texts, and where each text's end."""
        found = [ids for at in range(0, len(texts), 4096) for ids in self.encode(texts[at:at + 4096])]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))

    def joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, and where each word's end. The library is asked once for many words, a line for each.

        A line break between words is a token of its own, which no word contains. Should a special token take it in,
        the words are encoded one by one.
        """
        lines = [np.array(x, np.uint32) for x in self.encode(["\n".join([*words[at:at + WORDS_AT_ONCE], ""]) for at in range(0, len(words), WORDS_AT_ONCE)])]
        ids = np.concatenate([np.zeros(0, np.uint32), *lines])
        breaks = np.flatnonzero(ids == self.line_break)
        if len(breaks) != len(words):
            return self.apart(words)
        return np.delete(ids, breaks), breaks - np.arange(len(breaks))

    def add(self, units: list[str]) -> None:
        """Encode units that aren't known yet."""
        words, others = [], []
        for u in units:
            (words if self.line_break is not None and WORD.fullmatch(u) else others).append(u)
        added = [binary(ids, ends).cast(pa.large_binary()) for ids, ends in (self.joined(words), self.apart(others))]
        self.known.update(zip(chain(words, others), range(len(self.known), len(self.known) + len(units)), strict=True))
        self.ids = pa.concat_arrays([self.ids, *added])

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids end to end, and where each text's begin (one more entry at the end)."""
        units, first = byte_units(*text_bytes(column))
        names, which = distinct(units)
        if len(self.known) > CACHED_UNITS:
            self.keep(names)
        self.add([u for u in names if u not in self.known])
        unit = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[which]
        found = self.ids.take(pa.array(unit))
        _, places, data = found.buffers()
        before = np.frombuffer(places, np.int64)[found.offset:found.offset + len(unit) + 1] // 4
        return np.frombuffer(data or b"", np.uint32)[before[0]:before[-1]], (before - before[0])[first]


def binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of ids, each from the end of the one before it, as one binary value for each run."""
    places = np.append(0, ends) * ids.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Deal every document's tokens, ``end_id`` last, into sequences of at most ``capacity`` tokens.

    Returns a row for each piece of a document: doc_id, start (tokens of the document before
    it), length, doc_tokens, sequence_id, offset (in the sequence) and ids (unsigned 32-bit
    little-endian). Longer documents fill whole sequences and leave one shorter piece. A null
    text is empty: its document holds ``end_id`` alone. Repeated rows are packed each; columns
    other than doc_id and text are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    narrow = "<u2" if max(UnitEncoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"  # between the steps
    shared, key = documents.sparkSession.sparkContext.broadcast(tokenizer), uuid.uuid4().hex

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = worker_copy(key, lambda: UnitEncoder(shared.value)), TaskContext.get().partitionId()
        ranks = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            ids, first = encoder.texts(batch.column("text"))
            ids, first = np.insert(ids, first[1:], end_id), first + np.arange(len(first))
            counts = np.diff(first)
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(counts[row] - start, capacity)
            order = np.argsort(length, kind="stable")
            same = np.searchsorted(length[order], length[order])  # where its length begins in the order
            rank = np.empty(len(row), np.int64)
            rank[order] = np.arange(len(row)) - same + ranks[length[order]]
            ranks += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)), "start": start, "length": length, "doc_tokens": counts[row], "task": np.full(len(row), task), "rank": rank,
                "ids": binary(ids.astype(narrow), np.cumsum(length))})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = written(rows.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, task long, rank long, ids binary"), "pieces")
    of_tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    slots = plan_packs({r["length"]: r["n"] for r in of_tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = of_tasks.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            ids = np.frombuffer(b"".join(batch.column("ids").to_numpy(zero_copy_only=False)), narrow).astype("<u4")
            for n in np.unique(length):
                own = length == n
                at = np.searchsorted(slots[n].first, rank[own], "right") - 1
                sequence[own] = slots[n].sequence[at] + rank[own] - slots[n].first[at]
                offset[own] = slots[n].offset[at]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "length", "doc_tokens")), pa.array(sequence), pa.array(offset), binary(ids, np.cumsum(length))],
                                             ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return (pieces.join(ranked, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
            .mapInArrow(place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
