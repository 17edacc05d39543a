import random

import numpy as np
import pytest

from hydrofeed.llm.similarity import COST_BITS, signatures, similar_groups
from tests.llm.rows import DOCUMENTS, ODD, documents, prose
from tests.llm.test_near import by_hand, near_copies


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (1, 80)])
def test_groups_match_comparing_all_pairs(spark, words, percent):
    r = random.Random(words)
    base = prose(30, seed=3, vocabulary=300, longest=150)
    texts = base + ODD + near_copies(r, max(base, key=len), 60, 5) + near_copies(r, base[3], 20, 3) + ["common line of words " + t for t in base[:15]]
    texts += [texts[5]] * 6 + [" ".join(r.choices("abcd", k=k)) for k in (1, 2, 3, 3, 3, 4, 4, 5)]
    r.shuffle(texts)
    found = similar_groups(documents(spark, texts, ["node", "mark", "key"]), words, percent).collect()
    assert {d.doc_id: (d.n_shingles, d.component_id) for d in found} == {i: x[:2] for i, x in by_hand(texts, words, percent).items()}


@pytest.mark.parametrize("percent", [60, 85, 95, 100])
def test_similar_sets_always_share_a_probed_key(percent):
    r = np.random.default_rng(percent)
    costs = r.integers(0, 1000, 1 << COST_BITS)
    sets = []
    for size in [*range(1, 60), *r.integers(60, 3000, 60)]:
        one = r.integers(0, 2**63, size, np.uint64)
        most = size * (101 - percent) // 100
        away = r.integers(0, most + 1)
        other = np.append(one[away:], r.integers(0, 2**63, r.integers(0, most - away + 1), np.uint64))
        sets += [np.unique(one), np.unique(other)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    owner, keys = signatures(np.concatenate(sets), first, percent, costs)
    similar = 0
    for i in range(0, len(sets), 2):
        one, other = (set((keys[owner == j]).tolist()) for j in (i, i + 1))
        if 100 * len(np.intersect1d(sets[i], sets[i + 1])) >= percent * len(np.union1d(sets[i], sets[i + 1])) > 0:
            similar += 1
            assert {k >> 1 for k in one} & {k >> 1 for k in other if k & 1} or {k >> 1 for k in other} & {k >> 1 for k in one if k & 1}
    assert similar > 5


def test_rows_without_id_and_no_rows(spark):
    a, b = "one two three four five six", "other words that have nothing in common"
    df = spark.createDataFrame([(7, a), (None, a), (7, b), (2, b), (None, None), (None, "alone here")], DOCUMENTS)
    found = sorted(((str(d.doc_id), d.component_id) for d in similar_groups(df).collect()), key=str)
    assert found == [("2", 2), ("7", 2), ("7", 7), ("None", 7), ("None", None), ("None", None)]
    assert similar_groups(df.limit(0)).collect() == []
