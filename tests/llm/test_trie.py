import random
from hashlib import sha256

import pytest

from hydrofeed.llm import trie
from hydrofeed.llm.trie import Messages, prefix_trie, subtree_totals


def by_hand(turns, ids):
    """Nodes of the trie from whole conversations, held in memory."""
    talks = {c: [] for c in ids}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[c].append((role or "", text or ""))
    members = {}
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members.setdefault(tuple(talks[c][:d]), []).append(c)
    found = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in own if len(talks[c]) == len(node))
        found.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), leaves, saved, sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("partitions", [1, 8])
def test_trie_matches_one_built_in_memory(spark, partitions, monkeypatch):
    # Invented chat turns: copies, shared beginnings, one long talk, nulls and turns out of order.
    monkeypatch.setattr(trie, "PIECE_IDS", 3)
    r = random.Random(partitions)
    talks = [[(r.choice(["user", "bot", None]), r.choice(["hi", "né", "", None])) for _ in range(r.randint(1, 5))] for _ in range(40)]
    talks += [talks[0]] * 12 + [[("user", "hi")] * 150, [("user", "hi")] * 90 + [("bot", "no")] * 9]
    turns = [(3 * c, i if i else r.choice([None, 0]), *t) for c, talk in enumerate(talks) for i, t in enumerate(talk)]
    r.shuffle(turns)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false" if partitions > 1 else "true")
    try:
        schema = "conv_id long, turn long, role string, text string"
        df = spark.createDataFrame(turns + [(None, 1, "user", "nobody's")], schema).selectExpr("*", "'x' as part", "1 as depth")
        found = [tuple(n) for n in prefix_trie(df, spark.createDataFrame([(1,), (4,), (6,)], "conv_id long")).collect()]
        expected = by_hand(turns, {3 * c for c in range(len(talks))} | {1, 4})
        assert len(found) == len(expected) and set(found) == expected
        assert prefix_trie(df.limit(0)).collect() == []
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_queue_returns_spilled_messages_in_order():
    r, queue = random.Random(1), Messages(limit=10)
    sent = [tuple(r.randint(-5, 5) for _ in range(5)) for _ in range(500)]
    for message in sent:
        queue.push(message)
    assert len(queue.near) <= 10
    assert list(queue.pop((0,))) == sorted(m for m in sent if m[0] <= 0)
    assert list(queue.pop((9,))) == sorted(m for m in sent if m[0] > 0)


def test_totals_of_a_wide_level_go_through_the_files():
    rows = [(2, i, 0, i // 50, 1, 1, i) for i in range(1000)] + [(1, i, 1, 0, 0, 0, 7) for i in range(20)]
    found = list(subtree_totals(rows, limit=16))
    assert found[1000:] == [(1, i, 1, 50, 7 + sum(range(50 * i, 50 * i + 50))) for i in range(20)] + [(0, 0, 0, 1000, 140 + sum(range(1000)))]
