"""Search for benchmark passages in documents, exact or slightly edited.

By the q-gram lemma, a passage of m characters that differs from its source by at most e
edits shares at least m + 1 - q * (e + 1) of the source's q-grams with it, and all of them
lie within e diagonals of each other. Shared q-grams are counted in overlapping bands of
diagonals; only regions that reach the bound are verified, by banded alignment.

Long items are looked for as overlapping segments, so a document that quotes half of one is
found too. Items of fewer than 16 characters match word for word.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.llm.text import LOWER, SPACE, from_bytes, mix, run_hashes, slices, text_bytes, windows, word_hashes, word_places
from hydrofeed.llm.tokens import worker_copy

Q = 8
EDIT_SHARE = 0.1
SEGMENT_BYTES = (80, 240)
BLOCK_BYTES = 4 << 20
FILTER_BITS = 22
#: Case and kind of white space don't matter to a match; lengths stay as they are.
FOLDED = np.where(SPACE, 32, LOWER).astype(np.uint8)


class Hits(NamedTuple):
    """Passages found: row of the document, row of the item, first and last byte (exclusive) and edits."""

    row: np.ndarray
    item: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray


def _qgrams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    codes = np.zeros(max(len(data) - Q + 1, 0), np.uint64)
    for k in range(Q):
        codes |= data[k:k + len(codes)].astype(np.uint64) << np.uint64(8 * k)
    return codes


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``count`` numbers from each ``first`` on, and the place of the ``first`` that each belongs to."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum()), np.repeat(np.arange(len(first)), count)


def segments(text: bytes) -> list[bytes]:
    """A long item as overlapping pieces of a third of its length, each begun half a piece after the last one."""
    least, most = SEGMENT_BYTES
    size = min(max(len(text) // 3, least), most)
    if len(text) < 3 * least:
        return [text]
    starts = [*range(0, len(text) - size, size // 2), len(text) - size]
    return [text[at:at + size] for at in starts]


class Phrases:
    """Short items, found as the same words in a row."""

    def __init__(self, texts: list[np.ndarray], item: np.ndarray):
        offsets = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
        starts, ends, first = word_places(data := np.concatenate([np.zeros(0, np.uint8), *texts]), offsets)
        words = np.diff(first)
        codes = run_hashes(word_hashes(data, starts, ends), first[:-1], first[1:])
        self.of_length = {}
        for n in np.unique(words[words > 0]):
            chosen = np.flatnonzero(words == n)
            chosen = chosen[np.argsort(codes[chosen])]
            self.of_length[int(n)] = codes[chosen], item[chosen]

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Hits:
        found = [np.zeros((5, 0), np.int64)]
        if self.of_length:
            starts, ends, first = word_places(data, offsets)
            hashes = word_hashes(data, starts, ends)
        for n, (codes, item) in self.of_length.items():
            at, row, run = windows(hashes, first, n)
            low, high = (np.searchsorted(codes, run, side) for side in ("left", "right"))
            which, pick = _spread(low, high - low)
            at = at[pick]
            found.append(np.stack([row[pick], item[which], starts[at], ends[at + n - 1], np.zeros_like(at)]))
        return Hits(*np.concatenate(found, axis=1))


class Items:
    """A block of benchmark items, or segments of them, with the places of their q-grams."""

    def __init__(self, texts: list[bytes], edit_share: float):
        self.texts = [FOLDED[np.frombuffer(t, np.uint8)] for t in texts]
        short = np.array([len(t) < 2 * Q for t in texts], bool)
        self.phrases = Phrases([self.texts[i] for i in np.flatnonzero(short)], np.flatnonzero(short))
        self.length = np.array([len(t) for t in self.texts], np.int64)
        # Short items allow fewer edits, so that one shared q-gram is always left.
        self.edits = np.minimum((self.length * edit_share).astype(np.int64), (self.length - Q) // Q)
        self.need = self.length + 1 - Q * (self.edits + 1)
        codes = [_qgrams(t[:0] if x else t) for t, x in zip(self.texts, short, strict=True)]
        every = np.concatenate(codes)
        order = np.argsort(every, kind="stable")
        item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        at = np.concatenate([np.arange(len(c)) for c in codes])[order]
        # Places in a row with one q-gram, as in a line of dashes, are one entry.
        new = (np.diff(every[order]) != 0) | (np.diff(item) != 0) | (np.diff(at) != 1)
        first = np.flatnonzero(np.append(True, new)[:len(order)])
        self.codes, self.item, self.at = every[order][first], item[first], at[first]
        self.run = np.diff(np.append(first, len(order)))
        self.listed = np.zeros(1 << FILTER_BITS, bool)
        self.listed[(mix(every) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Hits:
        data = FOLDED[data]
        codes = _qgrams(data)
        place = np.flatnonzero(self.listed[(mix(codes) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        row = np.searchsorted(offsets, place, "right") - 1
        place = place[place + Q <= offsets[row + 1]]
        codes = codes[place]
        first = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(codes) != 0))[:len(place)])
        run, place, codes = np.diff(np.append(first, len(place))), place[first], codes[first]
        low, high = (np.searchsorted(self.codes, codes, side) for side in ("left", "right"))
        which, pick = _spread(low, high - low)
        place, run, item = place[pick], run[pick], self.item[which]
        row = np.searchsorted(offsets, place, "right") - 1
        _, pair = np.unique(row * len(self.texts) + item, return_inverse=True)
        many = np.bincount(pair, self.run[which])[pair] >= self.need[item]
        place, run, row, item, which = (x[many] for x in (place, run, row, item, which))
        begin, end, width = self.at[which], self.at[which] + self.run[which], self.edits[item] + 1
        found = []
        for shift in (0, 1):  # bands of two widths, begun at every width
            low, high = ((diagonal // width + shift) // 2 for diagonal in (place - end + 1, place + run - 1 - begin))
            band, pick = _spread(low, high - low + 1)
            base = (2 * band - shift) * width[pick]
            # The item's q-grams that the text has on this band.
            least = np.maximum(begin[pick], place[pick] - base - 2 * width[pick] + 1)
            past = np.minimum(end[pick], (place + run)[pick] - base)
            order = np.lexsort((least, base, item[pick], row[pick]))
            key, least, past = np.stack([row[pick], item[pick], base])[:, order], least[order], past[order]
            new = np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))[:len(order)]
            begins = np.flatnonzero(new)
            # Each q-gram of the item counts once, however often the text repeats it.
            apart = (np.cumsum(new) - 1) * int(self.length.max())
            reach = np.maximum.accumulate(past + apart)
            once = np.maximum(reach - np.maximum(np.append(0, reach[:-1])[:len(order)], least + apart), 0)
            enough = np.diff(np.append(0, np.cumsum(once))[np.append(begins, len(order))]) >= self.need[key[1, begins]]
            found.append(key[:, begins][:, enough])
        edited = self.verify(data, offsets, np.unique(np.concatenate(found, axis=1), axis=1))
        return Hits(*map(np.concatenate, zip(edited, self.phrases.search(data, offsets), strict=True)))

    def verify(self, data: np.ndarray, offsets: np.ndarray, regions: np.ndarray) -> Hits:
        """Align each item with the band of diagonals that begins at ``base``, all regions at once."""
        row, item, base = regions
        low, high, reach = offsets[row], offsets[row + 1], 3 * int(self.edits.max()) + 2
        hits, rest, alike, texts = [np.zeros((5, 0), np.int64)], [], [], {}
        for i in range(len(row)):
            begin = max(base[i], low[i])
            at = data[begin:min(base[i] + 2 * self.edits[item[i]] + 2 + self.length[item[i]], high[i])].tobytes().find(self.texts[item[i]].tobytes())
            if at >= 0:  # word for word, no need to align
                hits.append(np.array([[row[i]], [item[i]], [begin + at], [begin + at + self.length[item[i]]], [0]]))
                continue
            # Regions of the same text, as in a long line of dashes, are aligned once.
            begin, end = max(base[i] - self.edits[item[i]], low[i]), min(base[i] + self.length[item[i]] + reach, high[i])
            rest.append(i)
            alike.append(texts.setdefault((item[i], begin - base[i], end - base[i], data[begin:end].tobytes()), i))
        once, which = np.unique(np.array(alike, np.int64), return_inverse=True)
        aligned = [self._align(data, offsets, row[x], item[x], base[x]) for x in np.split(once, range(512, len(once), 512)) if len(x)]
        if aligned:
            start, end, edits = np.concatenate(aligned, axis=1)[:, which]
            moved = base[rest] - base[once][which]
            hits.append(np.stack([row[rest], item[rest], start + moved, end + moved, edits])[:, edits <= self.edits[item[rest]]])
        best = np.concatenate(hits, axis=1)
        best = best[:, np.lexsort((best[4], best[2], best[1], best[0]))]
        # Bands overlap, so a passage may be found twice: the one with fewer edits stays.
        keep: list[int] = []
        for i in range(best.shape[1]):
            if keep and (best[:2, i] == best[:2, keep[-1]]).all() and best[2, i] < best[3, keep[-1]]:
                if best[4, i] < best[4, keep[-1]]:
                    keep[-1] = i
            else:
                keep.append(i)
        return Hits(*best[:, keep])

    def _align(self, data, offsets, row, item, base) -> np.ndarray:
        """Start, end and edits of the passage on each band that is nearest to the whole item, by dynamic programming over the item."""
        length, edits = self.length[item], self.edits[item]
        span = int(2 * edits.max()) + 2 + 2 * int(edits.max())  # two widths, and edits to either side
        first = base - edits
        texts = np.zeros((len(row), int(length.max())), np.int16)
        for i, k in enumerate(item):
            texts[i, :length[i]] = self.texts[k]
        columns = np.arange(span + 1)
        far = np.int32(1 << 20)
        low, high = offsets[row][:, None], offsets[row + 1][:, None]
        at = first[:, None] + columns  # the place before which an alignment stands
        cost = np.where((at >= low) & (at <= high), 0, far).astype(np.int32)
        start = at.copy()
        end_cost, end_start = cost.copy(), start.copy()
        for j in range(texts.shape[1]):
            place = at + j
            inside = (place >= low) & (place < high)
            same = data[np.clip(place, 0, len(data) - 1)] == texts[:, j:j + 1]
            step = np.where(inside, cost + ~same, far)  # the item's character j against the text's at ``place``
            skipped, skipped_start = np.full_like(cost, far), start.copy()
            skipped[:, :-1], skipped_start[:, :-1] = cost[:, 1:] + 1, start[:, 1:]  # the text lacks character j
            less = skipped < step
            cost, start = np.where(less, skipped, step), np.where(less, skipped_start, start)
            # The text has more characters here: one edit for each step to the right.
            slope = cost - columns.astype(np.int32)
            from_left = np.minimum.accumulate(slope, axis=1)
            source = np.maximum.accumulate(np.where(slope == from_left, columns, 0), axis=1)
            cost, start = from_left + columns.astype(np.int32), np.take_along_axis(start, source, axis=1)
            over = (length == j + 1)[:, None]
            end_cost, end_start = np.where(over, cost, end_cost), np.where(over, start, end_start)
        end = at + length[:, None]
        end_cost = np.where(end <= high, end_cost, far)
        best = end_cost.argmin(axis=1)
        pick = np.arange(len(row))
        return np.stack([end_start[pick, best], end[pick, best], end_cost[pick, best]])


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's items, long ones as their segments, in blocks of bounded size; an item lies in one block."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    block, size = [], 0
    for row in items.toLocalIterator():
        parts = segments(row["text"].encode())
        if block and size + sum(map(len, parts)) > block_bytes:
            yield block
            block, size = [], 0
        block += [(row["item_id"], part) for part in parts]
        size += sum(map(len, parts))
    if block:
        yield block


def _joined(hits: Hits, ids: np.ndarray) -> Hits:
    """Hits of one item that overlap or meet in a document as one, with the most edits of any; ``item`` becomes its id."""
    order = np.lexsort((hits.end, hits.start, ids[hits.item], hits.row))
    row, item, start, end, edits = (x[order] for x in (hits.row, ids[hits.item], hits.start, hits.end, hits.edits))
    if not len(order):
        return Hits(row, item, start, end, edits)
    other = np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]))
    # Ends so far within the same item and document, kept apart by an offset for each of those.
    apart = (np.cumsum(other) - 1) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + apart) - apart
    new = np.flatnonzero(other | np.append(True, start[1:] >= reach[:-1]))
    return Hits(row[new], item[new], start[new], np.maximum.reduceat(end, new), np.maximum.reduceat(edits, new))


def _search(documents: DataFrame, block: list[tuple[int, bytes]], edit_share: float, each: Callable, schema) -> DataFrame:
    """``each(batch, hits, item ids)`` for all documents, with the hits of one block of items."""
    shared, key = documents.sparkSession.sparkContext.broadcast(block), uuid.uuid4().hex

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = worker_copy(key, lambda: Items([t for _, t in shared.value], edit_share))
        ids = np.array([i if i is not None else -1 for i, _ in shared.value])
        for batch in slices(batches):
            yield each(batch, items.search(*text_bytes(batch.column("text"))), ids)

    return documents.mapInArrow(search, schema)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """A row for each passage of a document that matches a benchmark item, or a good part of a long one.

    Returns doc_id, item_id, start and end (characters, end exclusive), edits, and passage (the text
    found). A match has at most ``edit_share`` edits for each byte of the item, apart from case and kind
    of white space. Items of 240 bytes or more are found by :func:`segments`, each with its own budget; their overlapping
    matches are one row with the most edits of any. Items under 16 bytes match as whole words in a row. The
    benchmark is sent to the executors in blocks of bounded size; each block is one pass over the documents. A
    null text and one without a word match nothing; an item without an id is reported as -1; repeated
    documents are reported each, repeated items once.
    """
    schema = "doc_id long, item_id long, start long, end long, edits long, passage string"

    def report(batch, hits, ids):
        data, offsets = text_bytes(batch.column("text"))
        hits = _joined(hits, ids)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        begin, end = _whole_characters(data, hits)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").take(pa.array(hits.row)), "item_id": hits.item,
            "start": characters[begin] - characters[offsets[hits.row]], "end": characters[end] - characters[offsets[hits.row]], "edits": hits.edits,
            "passage": pa.array([data[a:b].tobytes().decode() for a, b in zip(begin, end, strict=True)], pa.string())})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = rows.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        found = found.union(_search(rows, block, edit_share, report, schema))
    return found


def _whole_characters(data: np.ndarray, hits: Hits) -> tuple[np.ndarray, np.ndarray]:
    """The hits' ends, moved outwards to where a character begins."""
    begin, end = hits.start.copy(), hits.end.copy()
    follows = np.append((data & 0xC0) == 0x80, False)
    while follows[begin].any() or follows[end].any():
        begin -= follows[begin]
        end += follows[end]
    return begin, end


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents, all columns kept, with every matching passage cut out of ``text``.

    A document of which only white space is left is dropped.
    """
    place, schema = documents.columns.index("text"), documents.schema

    def cut(batch, hits, _):
        data, offsets = text_bytes(batch.column("text"))
        begin, end = _whole_characters(data, hits)
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, begin, 1)
        np.add.at(edge, end, -1)
        keep = np.cumsum(edge[:-1]) == 0
        left = np.concatenate([[0], np.cumsum(keep)])[offsets]
        words = np.concatenate([[0], np.cumsum(keep & ~SPACE[data])])[offsets]
        texts = from_bytes(data[keep], left).cast(batch.column("text").type)
        touched = np.isin(np.arange(batch.num_rows), hits.row)
        texts = pc.if_else(pa.array(touched), texts, batch.column("text"))
        return batch.set_column(place, batch.schema.field(place), texts).filter(pa.array(~touched | (np.diff(words) > 0)))

    for block in item_blocks(benchmark):
        documents = _search(documents, block, edit_share, cut, schema)
    return documents
