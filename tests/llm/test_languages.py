import random

import pytest

from hydrofeed.llm.languages import identify_languages
from tests.llm.rows import documents

# Made-up languages, each with letters of its own.
LETTERS = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst", "ee": "uvwxy"}


def test_all_languages_of_a_text_are_found_with_their_shares(spark):
    r = random.Random(3)

    def text(lang, count):
        return " ".join("".join(r.choices(LETTERS[lang], k=6)) for _ in range(count))

    labelled = spark.createDataFrame([(text(lang, 400), lang) for lang in LETTERS], "text string, lang string")
    mixes = [{"aa": 100}, {"bb": 70, "cc": 30}, {"dd": 40, "aa": 30, "ee": 20, "bb": 10}, {"ee": 30, "dd": 25, "cc": 20, "bb": 15, "aa": 10}, {}]
    texts = [" ".join(text(lang, n) for lang, n in m.items()) for m in mixes] + [None, "12 34", "€ 100 — …", "😀😀", "（１２）", "×÷ ४२"]
    found = {d.doc_id: d.languages for d in identify_languages(documents(spark, texts), labelled).collect()}
    for i, expected in enumerate([*mixes, {}, {}, {}, {}, {}, {}]):
        assert [x.lang for x in found[i]] == list(expected)
        assert [x.share for x in found[i]] == pytest.approx([n / 100 for n in expected.values()], abs=0.01)
    nothing = identify_languages(documents(spark, texts), labelled.limit(0)).collect()
    assert len(nothing) == len(texts) and not any(d.languages for d in nothing)
