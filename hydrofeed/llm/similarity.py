"""Documents with similar shingle sets, joined by segments of the shingles' universe.

Shingles are hashed into segments whose number depends on the band of sizes a set lies in. Two
similar sets differ in so few shingles that in one of the segments that a set probes they agree, or
differ by one shingle. Sets post what they hold of every segment, and for a few segments also what
is left without each one of its shingles. Of these, a set probes the cheapest: a segment that many sets
share is left out for the one-deletion neighbourhood of a rare one. Of the sets that meet
under a key, those go on whose outlines, shingle counts of a few buckets, are close enough. They
are verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrofeed.llm.near import components, connected, link_members, linked_exactly, set_marks, shingle_sets
from hydrofeed.llm.text import mix, slices, written
from hydrofeed.llm.tokens import release_copies

#: One segment in so many also has its one-deletion neighbourhood.
FLEXIBLE = 32
COST_BITS = 18
_SEGMENT = np.uint64(0xD1B54A32D192ED03)


def most_apart(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The most shingles that a set of this size and a similar one, at least as large, do not share."""
    return (size + size * 100 // percent) * (100 - percent) // (100 + percent)


def band_starts(percent: int) -> np.ndarray:
    """Smallest size of each band. A similar set lies in the same band or the next one."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] * 10000 // percent**2, starts[-1] * 5 // 4) + 1)
    return np.array(starts)


class Posted(NamedTuple):
    """What sets hold of their segments, under the numbering of one band.

    ``set``, ``whole`` and ``part`` are given for each segment; a segment's key is ``whole`` to sets that
    hold the same, and ``part`` to those that hold one shingle more. The rest is given for each shingle of a flexible
    segment: its segment and the keys of what is left without it.
    """

    set: np.ndarray
    whole: np.ndarray
    part: np.ndarray
    flexible: np.ndarray
    without_whole: np.ndarray
    without_part: np.ndarray


def post(hashes: np.ndarray, sizes: np.ndarray, band: np.ndarray, chosen: np.ndarray, starts: np.ndarray, percent: int) -> Posted:
    """Segments of the ``chosen`` sets, whose shingles lie end to end in ``hashes``, as ``band`` numbers them."""
    sets = np.flatnonzero(chosen)
    hashes, owner = hashes[np.repeat(chosen, sizes)], np.repeat(np.arange(len(sets)), sizes[sets])
    segments = most_apart(starts[band[sets] + 1] - 1, percent) + 1
    first = np.cumsum(segments) - segments
    segment = ((mix(hashes ^ _SEGMENT) >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    cell, cells = first[owner] + segment, int(segments.sum())
    # Sums of 64-bit hashes modulo 2**64; each half of them fits a double.
    low, high = (np.bincount(cell, half.astype(np.float64), cells).astype(np.uint64) for half in (hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)))
    total = low + (high << np.uint64(32))
    owner_of_cell = np.repeat(np.arange(len(sets)), segments)
    number = (band[sets][owner_of_cell] << 40) + np.arange(cells) - first[owner_of_cell]
    whole, part = (mix(number.astype(np.uint64) * np.uint64(2) + np.uint64(kind)) for kind in (0, 1))
    flexible = segment < -(-segments // FLEXIBLE)[owner]
    cell, rest = cell[flexible], total[cell[flexible]] - hashes[flexible]
    return Posted(sets[owner_of_cell], mix(total + whole), mix(total + part), cell, mix(rest + whole[cell]), mix(rest + part[cell]))


def probes(posted: Posted, needed: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which segments a set probes as they are, and for which of them it also allows one shingle of difference.

    Each choice of either kind rules out one more difference, so a set makes ``needed`` of them, the cheapest
    by how often the keys looked up are posted.
    """
    def cost(keys: np.ndarray) -> np.ndarray:
        return costs[(keys >> np.uint64(64 - COST_BITS)).astype(np.int64)]

    whole = cost(posted.whole)
    cells = np.unique(posted.flexible)
    more = cost(posted.part)[cells] + np.bincount(posted.flexible, cost(posted.without_whole), len(whole))[cells]
    kind = np.repeat([0, 1], [len(whole), len(cells)])
    owner = np.append(posted.set, posted.set[cells])
    # A segment is probed as it is before a difference is allowed there.
    order = np.lexsort((kind, np.append(whole, np.maximum(more, whole[cells])), owner))
    rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    taken = order[rank < needed[owner[order]]]
    exact, near = np.zeros(len(whole), bool), np.zeros(len(whole), bool)
    exact[taken[taken < len(whole)]] = True
    near[cells[taken[taken >= len(whole)] - len(whole)]] = True
    return exact, near


def signatures(hashes: np.ndarray, first: np.ndarray, percent: int, costs: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Set and key of all that the sets post. With ``costs``, the last bit of a key says whether the set probes it."""
    sizes, starts = np.diff(first), band_starts(percent)
    band = np.searchsorted(starts, sizes, "right") - 1
    own = post(hashes, sizes, band, sizes > 0, starts, percent)
    # A set at the lower end of its band may be similar to smaller ones of the band below.
    reaches = (band > 0) & (sizes <= (starts[np.maximum(band, 0)] - 1) * 100 // percent)
    below = post(hashes, sizes, band - 1, reaches, starts, percent)
    owners = [own.set, own.set[own.flexible], below.set, below.set[below.flexible]]
    keys = [own.whole, own.without_part, below.whole, below.without_part]
    if costs is not None:
        exact, near = probes(own, most_apart(sizes, percent) + 1, costs)
        asked = near[own.flexible]
        keys = [k & ~np.uint64(1) for k in keys]
        keys[0] |= exact.astype(np.uint64)
        owners += [own.set[near], own.set[own.flexible[asked]]]
        keys += [own.part[near] | np.uint64(1), own.without_whole[asked] | np.uint64(1)]
    return np.concatenate(owners), np.concatenate(keys)


def outlines(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each set, how many shingles fall into each of a power of two of buckets, about one for every six shingles."""
    sizes = np.diff(first)
    buckets = np.exp2(np.floor(np.log2(np.maximum(sizes, 64)))).astype(np.int64) // 4
    begin = np.append(0, np.cumsum(buckets))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    cell = begin[owner] + (hashes & (buckets[owner] - 1).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(cell, minlength=begin[-1]), 255).astype(np.uint8)
    return [counts[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]


def close_outlines(table: pa.Table, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether a set and others may be similar: the sum of their outlines' differences never exceeds that of the sets."""
    probing, sizes = table["probes"].to_numpy(), table["n_shingles"].to_numpy()
    flat = [np.frombuffer(x, np.uint8) for x in table["outline"].to_pylist()]
    buckets = min(map(len, flat))
    counts = np.stack([x.reshape(-1, buckets).sum(axis=0, dtype=np.int32) for x in flat])

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        found = (probing[one] | probing[others]) & (100 * np.minimum(sizes[one], sizes[others]) >= percent * np.maximum(sizes[one], sizes[others]))
        some = others[found]
        found[found] = np.abs(counts[some] - counts[one]).sum(axis=1) <= (sizes[some] + sizes[one]) * (100 - percent) // (100 + percent)
        return found

    return linked


def similar_groups(documents: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Each document with the group that links of similar documents join.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or
    more; none is missed. Returns doc_id, n_shingles (size of the set) and component_id, the smallest doc_id
    that links reach, the document's own included. Words are compared in lower case (A to Z). A text with fewer words
    has one shingle, all its words; a null text or one without words is linked with nothing.
    Equal texts are one group, whether or not their ids are null or repeated.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_copies()
        often = np.zeros(1 << COST_BITS, np.int64)
        for batch in slices(batches):
            keys = signatures(*shingle_sets(batch.column("text"), words), percent)[1]
            often += np.bincount((keys >> np.uint64(64 - COST_BITS)).astype(np.int64), minlength=len(often))
        bucket = np.flatnonzero(often)
        yield pa.RecordBatch.from_pydict({"bucket": bucket, "n": often[bucket]})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # A table of fixed size; keys that fall together only make the costs less sharp.
    counts = rows.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    costs = np.zeros(1 << COST_BITS, np.int64)
    costs[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(costs)

    def posting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column("text"), words)
            owner, keys = signatures(hashes, first, percent, shared.value)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(len(first)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": np.diff(first), "mark": pa.array(set_marks(hashes, first), pa.binary()),
                "outline": pa.array(outlines(hashes, first), pa.binary()),
                "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order].view(np.int64)))})

    posted = rows.mapInArrow(posting, "doc_id long, n_shingles long, mark binary, outline binary, keys array<long>")
    posted = written(posted.withColumn("row", F.monotonically_increasing_id()), "posted")
    # Equal sets are one node from here on, the first row that has them, so copies are never compared.
    nodes = posted.where("n_shingles > 0").groupBy("mark").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("node"))
    nodes = written(nodes, "nodes")
    sets = posted.withColumnRenamed("row", "node").join(nodes.select("node"), "node", "left_semi")
    entries = sets.select("node", F.explode("keys").alias("key")).select("node", F.shiftright("key", 1).alias("group"), (F.col("key") % 2 != 0).alias("probes"))
    # A set posts many keys and each of them once, so even the most common key has a small part of all rows.
    same_key = Window.partitionBy("group")
    met = entries.select("*", F.count("*").over(same_key).alias("n"), F.bool_or("probes").over(same_key).alias("probed")).where("n > 1 and probed")
    members = written(met.select("group", "node", "probes"), "met").join(posted.select(F.col("row").alias("node"), "n_shingles", "outline"), "node")
    near = connected(link_members(members, lambda t: close_outlines(t, percent)))
    same = linked_exactly(rows, nodes, near, words, percent)
    return components(posted.select("doc_id", "n_shingles", "mark"), nodes, same).drop("kept")
