import re
from collections import Counter

from hydrofeed.llm.quality import RULES, judge_quality, keep_good_documents, order_rules
from tests.llm.rows import ODD, documents, prose

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
JUNK = ["same again and again " * 30, "a#b $$ | " * 40, "line one\nline one\n\n \nline two\r\nline one", "1 2 3 4 " * 50]


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    twice = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice)


def test_measures_match_a_plain_count(spark):
    texts = prose(60, vocabulary=12) + ODD + JUNK
    found = judge_quality(documents(spark, texts, ["kept", "n_words"]), MEASURES).collect()
    assert {r.doc_id: tuple(r[m] for m in MEASURES) for r in found} == {i: by_hand(t) for i, t in enumerate(texts)}


def test_verdict_does_not_depend_on_the_order_of_the_rules(spark):
    texts = prose(60, vocabulary=400) + ODD + JUNK
    df = documents(spark, texts, ["kept"])
    assert sorted(r.name for r in order_rules(df)) == sorted(r.name for r in RULES)
    kept = {r.doc_id for r in judge_quality(df).collect() if r.kept}
    assert kept == {r.doc_id for r in judge_quality(df, rules=RULES[::-1]).collect() if r.kept}
    good = keep_good_documents(df)
    assert good.columns == df.columns and {r.doc_id for r in good.collect()} == kept
    assert 0 < len(kept) < 60 and all(i < 60 for i in kept)
    assert keep_good_documents(df.limit(0)).collect() == []
