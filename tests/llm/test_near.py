import random
import re

import pytest

from hydrofeed.llm.near import link_members, near_duplicates
from tests.llm.rows import DOCUMENTS, ODD, documents, prose


def by_hand(texts, n, percent=80):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}


def near_copies(r, text, count, most):
    """Copies of a text with up to ``most`` words replaced, so that links form chains."""
    out = []
    for _ in range(count):
        words = text.split(" ")
        for _ in range(r.randint(0, most)):
            words[r.randrange(len(words))] = "".join(r.choices("abcdef", k=6))
        out.append(" ".join(words).upper() if r.random() < 0.1 else " ".join(words))
    return out


@pytest.mark.parametrize(("words", "block"), [(2, 4096), (2, 12), (5, 4096)])
def test_groups_match_comparing_all_pairs(spark, words, block):
    r = random.Random(words)
    base = prose(30, seed=3, vocabulary=300, longest=150)
    texts = base + ODD + near_copies(r, max(base, key=len), 60, 14) + near_copies(r, base[3], 20, 3) + ["common line of words " + t for t in base[:15]]
    texts += [texts[5]] * 6 + [" ".join(r.choices("abcd", k=k)) for k in (1, 2, 3, 3, 3, 4, 4, 5)]
    r.shuffle(texts)
    found = near_duplicates(documents(spark, texts, ["node", "mark", "group"]), words, block=block).collect()
    assert {d.doc_id: (d.n_shingles, d.component_id, d.kept) for d in found} == by_hand(texts, words)


def test_tasks_stay_small_when_few_members_are_linked(spark):
    def compare(table):
        assert table.num_rows <= 150, "a task holds more than two blocks"
        values = table["value"].to_numpy()
        return lambda one, others: values[others] == values[one]

    members = spark.range(1200).selectExpr("id % 2 as `group`", "id as node", "id % 600 as value")
    links = link_members(members, compare, block=50).collect()
    assert sorted((min(x), max(x)) for x in links) == [(i, i + 600) for i in range(600)]


def test_rows_without_id_and_shared_ids(spark):
    a, b = "one two three four five six", "other words that have nothing in common"
    df = spark.createDataFrame([(7, a), (None, a), (7, b), (2, b), (None, None), (None, "alone here")], DOCUMENTS)
    found = sorted(((str(d.doc_id), d.component_id, d.kept) for d in near_duplicates(df, 2).collect()), key=str)
    assert found == [("2", 2, True), ("7", 2, False), ("7", 7, True), ("None", 7, False), ("None", None, True), ("None", None, True)]
    assert near_duplicates(df.limit(0)).collect() == []
