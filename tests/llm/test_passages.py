import re

from hydrofeed.llm.passages import remove_repeated_passages
from tests.llm.rows import DOCUMENTS, ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(texts, n):
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - n + 1):
            first.setdefault(tuple(w[k:k + n]), i)
    out = {}
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k:k + n])] < i for j in range(k, k + n)}
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def test_matches_a_plain_search(spark):
    texts = prose(120) + ODD + prose(20) + ["x " * 30, None]
    for n, size in ((13, 2000), (3, 1 << 20)):
        found = remove_repeated_passages(documents(spark, texts, ["range", "place", "part"]), n, range_bytes=size).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == by_hand(texts, n)
        for r in found:
            assert sum(s.end - s.start for s in r.removed) == r.n_removed
            assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:], strict=False))


def test_rows_without_an_id_come_last_and_empty_tables_stay_empty(spark):
    same = "one two three four five"
    df = spark.createDataFrame([(None, same), (3, same), (None, same), (9, same)], DOCUMENTS)
    assert sorted((r.doc_id or -1, r.n_removed) for r in remove_repeated_passages(df, 3).collect()) == [(-1, 5), (-1, 5), (3, 0), (9, 5)]
    assert remove_repeated_passages(df.limit(0), 3).collect() == []
