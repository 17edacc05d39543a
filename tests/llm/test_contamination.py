import random

import numpy as np
from pyspark.sql import types as T

from hydrofeed.llm.contamination import find_benchmark_passages, item_blocks, remove_benchmark_passages, segments
from tests.llm.rows import ODD, documents, prose

ITEMS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())])


def edits(item, text):
    """Fewest edits between the item and any passage of the text."""
    text = np.frombuffer(text, np.uint8)
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, a in enumerate(item, 1):
        new = np.append(i, np.minimum(row[:-1] + (text != a), row[1:] + 1))
        row = np.minimum.accumulate(new - steps) + steps
    return row.min()


def fold(text):
    return "".join(" " if c in " \t\n\r\x0b\x0c" else c.lower() if c < "\x80" else c for c in text or "").encode()


def test_finds_every_passage_within_the_budget(spark):
    r = random.Random(5)
    items = [t for t in prose(14, seed=1, vocabulary=500) if len(t) > 60][:8]
    texts = prose(40, seed=2, vocabulary=500)
    for n, k in enumerate((0, 0, 2, 4, 8, 15, 30, 60)):
        for item in items[:4]:
            copy = list(item.upper() if n == 1 else item)
            for _ in range(k * len(item) // 200):
                at = r.randrange(len(copy))
                copy[at:at + 1] = r.choice([["x"], [], [copy[at], "é"]])
            texts.append(r.choice(texts) + "\n" + "".join(copy) + " " + r.choice(texts))
    texts += [*ODD, *items, items[0][:-3], items[0] * 3]
    df = documents(spark, texts, ["passage", "item"])
    rows = [(i, t) for i, t in enumerate(items)] + [(None, None), (99, ""), (98, "short")]
    benchmark = spark.createDataFrame(rows, ITEMS)
    assert len(list(item_blocks(benchmark, 200))) > 2
    found = find_benchmark_passages(df, benchmark).collect()
    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) for part in segments(fold(item))
                if edits(part, fold(t)) <= min(len(part) // 10, (len(part) - 8) // 8)}
    assert {(h.doc_id, h.item_id) for h in found} == expected and len(expected) > 20
    for h in found:
        assert texts[h.doc_id][h.start:h.end] == h.passage
        assert any(edits(part, fold(h.passage)) <= h.edits for part in segments(fold(items[h.item_id])))
    assert sum(h.doc_id == len(texts) - 1 and h.item_id == 0 for h in found) == 3

    left = {d.doc_id: d.text for d in remove_benchmark_passages(df, benchmark).collect()}
    hit = {d for d, _ in expected}
    assert {d: t for d, t in left.items() if d not in hit} == {d: t for d, t in enumerate(texts) if d not in hit}
    assert not any(edits(fold(item), fold(left.get(d))) <= len(item) // 12 for d in hit for item in items)
    assert len(texts) - 1 not in left and remove_benchmark_passages(df, benchmark).columns == df.columns
    assert find_benchmark_passages(df, benchmark.limit(0)).collect() == []


def test_short_items_and_halves_of_long_ones(spark):
    long = " ".join(prose(9, seed=8, vocabulary=900, longest=60))[:900].strip()
    items = spark.createDataFrame([(1, "Blue fox"), (2, "42"), (3, long), (4, " "), (5, "blue fox")], ITEMS)
    texts = ["the blue\tFOX ran", "blue foxes, 421", "x 42", "before " + long[:450] + " after", "before " + long[450:], long[:120], ""]
    found = {(h.doc_id, h.item_id, h.passage) for h in find_benchmark_passages(documents(spark, texts), items).collect()}
    assert {f for f in found if f[1] != 3} == {(0, 1, "blue\tFOX"), (0, 5, "blue\tFOX"), (2, 2, "42")}
    assert sorted(d for d, i, _ in found if i == 3) == [3, 4] and all(len(p) > 250 for _, i, p in found if i == 3)
    left = {d.doc_id: d.text for d in remove_benchmark_passages(documents(spark, texts), items).collect()}
    assert left[0] == "the  ran" and left[1] == texts[1] and left[2] == "x " and len(left[3]) < 220


def test_many_items_need_little_memory():
    import tracemalloc

    from hydrofeed.llm.contamination import Items

    r = np.random.default_rng(3)
    items = Items([bytes(x) for x in r.integers(97, 123, (50000, 60), np.uint8)], 0.1)
    data = r.integers(97, 123, 10000 * 50).astype(np.uint8)
    tracemalloc.start()
    items.search(data, np.arange(0, len(data) + 1, 50))
    assert tracemalloc.get_traced_memory()[1] < 200 << 20


def test_long_lines_of_one_character_need_little_memory():
    import tracemalloc

    from hydrofeed.llm.contamination import Items

    line = b"What does the sum of both columns come to?\n" + b"-" * 200 + b"\nGive the total in full."
    items = Items([line, b"=" * 90], 0.1)
    text = b"-" * 500_000 + line.replace(b"both", b"all") + b"-" * 500_000 + b"=" * 95
    tracemalloc.start()
    hits = items.search(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    assert [(i, e) for i, e in zip(hits.item, hits.edits, strict=True)] == [(0, 4), (1, 0)]
    assert text[hits.start[0]:hits.end[0]].startswith(b"What") and text[hits.start[0]:hits.end[0]].endswith(b"full.")
