"""Groups of near-duplicate documents by the similarity of their word shingles.

One hash function gives every document a bottom-k sketch: the k smallest hashes of its
shingles. Inverted lists of the retained values bring sketches together; the similarity
estimated from the union of two sketches decides which documents may belong together,
and the exact Jaccard similarity of their whole shingle sets decides which do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.llm.text import LOWER, free_name, run_hashes, slices, text_bytes, windows, word_hashes, word_places, written
from hydrofeed.llm.tokens import release_copies

SKETCH = 32
#: Of two sketches' 32 smallest hashes, documents of similarity 0.8 share fewer than 13 with a chance of 2e-7.
SHARED = 13
LIKELY = 0.4
BLOCK = 4096
#: Among more sets than this, an index of rare shingles costs less than comparing them all.
INDEXED = 32
FREQUENCY_BUCKETS = 1 << 18
END = np.uint64(2**64 - 1)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, end to end, and where each text's begin.

    A text with fewer words than a shingle has one shingle, all its words.
    """
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = word_places(data, offsets)
    hashes, counts = word_hashes(data, starts, ends), np.diff(first)
    _, owner, found = windows(hashes, first, words)
    short = np.flatnonzero((counts > 0) & (counts < words))
    owner, found = np.append(owner, short), np.append(found, run_hashes(hashes, first[short], first[short + 1]))
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1]))[:len(found)]
    return found[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def set_marks(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A 128-bit digest of each shingle set."""
    return [blake2b(hashes[a:b].tobytes(), digest_size=16).digest() for a, b in zip(first[:-1], first[1:], strict=True)]


def whole_groups(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows that come sorted by ``columns``, never cutting a group, and where each group begins (one more entry at the end)."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows + 1, bool)
        new[[0, -1]] = True
        for c in columns:
            values = table[c].to_numpy()
            new[1:-1] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if any(batch.column(c)[-1].as_py() != held[0].column(c)[0].as_py() for c in columns):
            table = pa.Table.from_batches(held).combine_chunks()
            edges = cut(table)
            yield table.slice(0, edges[-2]), edges[:-1]
            held = table.slice(edges[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, cut(table)


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the same members as all links of a group: each one reached is compared with those not yet reached."""
    left, links = np.arange(count), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            one = reached.pop()
            found = linked(one, left)
            links += [(one, int(x)) for x in left[found]]
            reached += left[found].tolist()
            left = left[~found]
    return links


def crossing_links(table: pa.Table, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links between the members that ask and the others, one for each two components that they join.

    ``known`` is the component that a member is known to be in. Of two members that are both
    ``apart``, each of which asks the other's block, the smaller one compares.
    """
    node, known, asks, apart = (table[c].to_numpy().copy() for c in ("node", "known", "asks", "apart"))
    asked, links = np.flatnonzero(~asks), []
    for one in np.flatnonzero(asks):
        others = asked[(known[asked] != known[one]) & (~apart[asked] | (node[asked] > node[one]))]
        found = others[linked(one, others)] if len(others) else others
        for root, at in zip(*np.unique(known[found], return_index=True), strict=True):
            links.append((int(one), int(found[at])))
            known[known == root] = known[one]
    return links


def likely(sketches: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether the part that both sketches cover of their union suggests similar documents."""
    sizes = np.array([len(s) for s in sketches])
    table = np.full((len(sketches), SKETCH), END)
    for i, s in enumerate(sketches):
        table[i, :len(s)] = s
    covered = np.where(sizes < SKETCH, END, table[:, -1])

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        own, rows = table[one, :sizes[one]], table[others]
        both = (own[np.minimum(np.searchsorted(own, rows), len(own) - 1)] == rows).sum(axis=1)
        union = np.searchsorted(own, covered[others], "right") + np.minimum((rows <= covered[one]).sum(axis=1), sizes[others]) - both
        return both >= LIKELY * union

    return linked


def sharing_rare(codes: np.ndarray, first: np.ndarray, percent: int) -> Callable[[int], np.ndarray]:
    """For one set, which sets share one of the shingles that are rarest among all of them.

    Sets of a similarity of ``percent`` have that part of their shingles in common, so each
    has a common one among the rest of its shingles and one more, taken in the same order.
    """
    often, rare = np.bincount(codes), []
    for start, end in zip(first[:-1], first[1:], strict=True):
        own = codes[start:end]
        most = len(own) + len(own) * -percent // 100 + 1
        rare.append(np.partition(often[own] << 32 | own, most - 1)[:most] & 0xFFFFFFFF)
    owner = np.repeat(np.arange(len(rare)), [len(r) for r in rare])
    lists = np.concatenate(rare)
    order = np.argsort(lists, kind="stable")
    lists, owner = lists[order], owner[order]

    def sharing(one: int) -> np.ndarray:
        found = np.zeros(len(rare), bool)
        begin, end = np.searchsorted(lists, rare[one]), np.searchsorted(lists, rare[one], "right")
        for a, b in zip(begin[end - begin > 1], end[end - begin > 1], strict=True):
            found[owner[a:b]] = True
        return found

    return sharing


def similar(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether whole sets have a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(sets) > 2 else np.concatenate(sets)
    first = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(codes.max()) + 1 if len(sets) > 2 else 0, bool)
    sharing = sharing_rare(codes, first, percent) if len(sets) > INDEXED else None

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        small, large = np.minimum(sizes[one], sizes[others]), np.maximum(sizes[one], sizes[others])
        close = 100 * small >= percent * large  # sizes alone rule out the rest
        close = np.flatnonzero(close if sharing is None else close & sharing(one)[others])
        found = np.zeros(len(others), bool)
        own = codes[first[one]:first[one + 1]]
        marked_own = len(marked) > 0
        if marked_own:
            marked[own] = True
        for at in range(0, len(close), 1024):
            some = others[close[at:at + 1024]]
            flat = np.concatenate([codes[first[o]:first[o + 1]] for o in some])
            shared = np.add.reduceat(marked[flat] if marked_own else np.isin(flat, own), np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
            found[close[at:at + 1024]] = 100 * shared >= percent * (sizes[one] + sizes[some] - shared)
        if marked_own:
            marked[own] = False
        return found

    return linked


def link_members(members: DataFrame, compare: Callable[[pa.Table], Callable], block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all members of each ``group`` that ``compare`` links, over any number of steps.

    ``members`` has group, node and what ``compare`` needs. No task holds more than about
    ``block`` members of a group at first: larger ones are dealt into blocks that share one member,
    the pivot. Members that end up apart from the pivot are dealt into blocks of their own, and
    each of these meets each of the first ones, so that a task holds two blocks at most.
    """
    def linking(find: Callable[[pa.Table], list[tuple[int, int]]]) -> Callable:
        def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            release_copies()
            for table, edges in whole_groups(batches, "group", "block"):
                nodes, a, b = table["node"].to_numpy(), [], []
                for start, end in zip(edges[:-1], edges[1:], strict=True):
                    if end - start > 1:
                        for x, y in find(table.slice(start, end - start)):
                            a.append(nodes[start + x])
                            b.append(nodes[start + y])
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

        return link

    def linked(dealt: DataFrame, find: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
        found = dealt.repartition("group", "block").sortWithinPartitions("group", "block").mapInArrow(linking(find), "a long, b long")
        return written(found.where("a != b"), "links")

    ids = written(members.select("group", "node"), "members")
    sizes = ids.groupBy("group").agg(F.count("*").alias("members"), F.min("node").alias("pivot")).where("members > 1")
    sizes = sizes.withColumn("blocks", F.ceil(F.col("members") / block))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = members.join(sizes, "group").withColumn("block", F.explode(F.when(F.col("node") == F.col("pivot"), every).otherwise(F.array(own))))
    links = linked(dealt.drop("members", "pivot", "blocks"), lambda t: spanning_links(t.num_rows, compare(t)))
    large = sizes.where("blocks > 1")
    if large.isEmpty():
        return links
    roots = connected(links)
    main = large.join(roots.withColumnRenamed("node", "pivot"), "pivot", "left").select("group", "blocks", F.coalesce("root", "pivot").alias("main"))
    places = written(ids.distinct().join(main, "group").join(roots, "node", "left").withColumn("known", F.coalesce("root", "node"))
                     .select("group", "node", "known", (F.col("known") != F.col("main")).alias("apart"), "blocks", own.alias("own")), "places")
    left = places.where("apart").groupBy("group").agg(F.ceil(F.count("*") / block).alias("parts"))
    part = F.pmod(F.xxhash64(F.lit("apart"), "node"), F.col("parts"))
    asking = F.when(F.col("apart"), F.transform(F.filter(every, lambda b: b != F.col("own")), lambda b: F.struct((part * F.col("blocks") + b).alias("block"), F.lit(True).alias("asks"))))
    asked = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct((p * F.col("blocks") + F.col("own")).alias("block"), F.lit(False).alias("asks")))
    meeting = F.explode(F.concat(asked, F.coalesce(asking, F.array().cast("array<struct<block:bigint,asks:boolean>>"))))
    again = members.join(places.join(left, "group"), ["group", "node"]).withColumn("meeting", meeting)
    again = again.select(*members.columns, "known", "apart", "meeting.block", "meeting.asks")
    return links.union(linked(again, lambda t: crossing_links(t, compare(t))))


def connected(links: DataFrame) -> DataFrame:
    """Each node of the links with the smallest node that it reaches, as ``root``.

    Links are moved to ever smaller nodes until every component is a star. Each round
    writes its links, so a lost executor costs one round at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")).select("link.*").where("a != b").distinct()
        links = written(links, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = now


def linked_exactly(rows: DataFrame, nodes: DataFrame, roots: DataFrame, words: int, percent: int, block: int = BLOCK) -> DataFrame:
    """Nodes and their ``root`` by links of a Jaccard similarity of ``percent`` or more, on whole shingle sets.

    ``roots`` (node, root) says which nodes may belong together; ``nodes`` has the node, mark and one
    doc_id of each distinct set, and ``rows`` the documents' doc_id and text.
    """
    # Nodes that may belong together, with the whole text of one of their documents.
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    wanted = nodes.join(roots, "node").select(key.alias("key"), "node", "mark", F.col("root").alias("group"))
    texts = rows.withColumn("key", key).join(wanted, "key").select("group", "node", "mark", "text")

    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column("text"), words)
            # Another document of the same id has another mark.
            own = pa.array([a == b for a, b in zip(set_marks(hashes, first), batch.column("mark").to_pylist(), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("node"), batch.column("text")], ["group", "node", "text"]).filter(own)

    def exactly(table: pa.Table):
        hashes, first = shingle_sets(table["text"], words)
        return similar(np.split(hashes, first[1:-1]), percent)

    return connected(link_members(texts.mapInArrow(shingled, "group long, node long, text string"), exactly, block))


def components(documents: DataFrame, nodes: DataFrame, same: DataFrame) -> DataFrame:
    """Each document (doc_id, n_shingles, mark) with the smallest doc_id of the nodes that links join."""
    groups = nodes.join(same, "node", "left").select("mark", "doc_id", F.coalesce("root", "node").alias("root"))
    least = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = groups.join(least, "root").select("mark", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return documents.join(found, "mark", "left").select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Each document with its group of near duplicates.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more; groups are what links join. Returns doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether that is the document's own). Words are compared in lower
    case (A to Z). A null text or one without words is linked with nothing. Rows without an id join
    groups, but are kept only in a group that has no id at all. ``percent`` must be 80 or more.
    """
    if percent < 80:
        raise ValueError("sketches are sized for a similarity of 80 percent or more")

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_copies()
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column("text"), words)
            counts = np.diff(first)
            retained = np.arange(len(hashes)) - np.repeat(first[:-1], counts) < SKETCH
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": counts.astype(np.int64), "mark": pa.array(set_marks(hashes, first), pa.binary()),
                "sketch": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.minimum(counts, SKETCH))), pa.int32()), pa.array(hashes[retained].view(np.int64)))})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = written(rows.mapInArrow(sketch, "doc_id long, n_shingles long, mark binary, sketch array<long>"), "sketches")
    # Equal sets are one node from here on, so copies are never compared.
    nodes = written(sketched.where("n_shingles > 0").groupBy("mark").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
                    .withColumn("node", F.monotonically_increasing_id()), "nodes")

    roots = connected(link_members(_lists(nodes), lambda t: likely([np.frombuffer(x, np.uint64) for x in t["sketch"].to_pylist()]), block))
    same = linked_exactly(rows, nodes, roots, words, percent, block)
    return components(sketched.drop("sketch"), nodes, same)


def _lists(nodes: DataFrame) -> DataFrame:
    """Inverted lists: the retained values that could be the rarest that two similar documents share.

    Two sketches with ``SHARED`` values in common have one of them among all but the ``SHARED`` - 1 most
    frequent of either. Frequencies come from a table of fixed size, counted over all documents; values
    that fall together there only make the order less sharp.
    """
    bucket = F.pmod("value", F.lit(FREQUENCY_BUCKETS))
    counts = nodes.select(F.explode("sketch").alias("value")).groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    frequency = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for row in counts.toLocalIterator():
        frequency[row["bucket"]] = row["n"]
    shared = nodes.sparkSession.sparkContext.broadcast(frequency)

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("sketch")
            values, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((values, shared.value[values % FREQUENCY_BUCKETS], owner))
            rank = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # Small sets are retained whole, and so are those similar to them.
            need = np.where(sizes * 5 <= SKETCH * 4, -(-sizes * 4 // 5), SHARED)
            chosen = order[rank <= (sizes - need)[owner]]
            yield pa.RecordBatch.from_arrays([pa.array(values[chosen]), batch.column("node").take(pa.array(owner[chosen]))], ["group", "node"])

    posted = nodes.select("node", "sketch").mapInArrow(post, "group long, node long")
    shared_values = posted.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    packed = nodes.mapInArrow(_pack, "node long, sketch binary")
    return posted.join(shared_values, "group").join(packed, "node")


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "sketch": pa.array([np.asarray(x).tobytes() for x in batch.column("sketch").to_numpy(zero_copy_only=False)], pa.binary())})


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the first in the table's order, with all its columns.

    Rows are told apart by their place in the table, so ids may be null or repeated.
    """
    row = free_name(documents, "row")
    numbered = written(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    kept = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), words, percent).where("kept")
    return numbered.join(kept.select(F.col("doc_id").alias(row)), row, "left_semi").select(documents.columns)
