import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hydrofeed.llm.likelihood import Lattice, score_documents
from tests.llm.rows import ODD, documents, prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def every_spelling(text, pieces, of_bytes):
    if not text:
        return 1.0
    total = math.exp(sum(of_bytes[b] for b in text[0].encode())) * every_spelling(text[1:], pieces, of_bytes)
    return total + sum(math.exp(p) * every_spelling(text[len(k):], pieces, of_bytes) for k, p in pieces.items() if text.startswith(k))


def test_recursion_adds_up_every_segmentation():
    pieces = {"▁": -2.0, "▁a": -1.5, "ab": -2.5, "a": -3.0, "b": -1.1, "abab": -4.0, "▁ab": -2.2}
    of_bytes = [-5.0 - b / 100 for b in range(256)]
    lattice = Lattice(pieces, of_bytes)
    for word in ("ababb", "é", "xaby", "b"):
        assert lattice.log10(word) == pytest.approx(math.log10(every_spelling("▁" + word, pieces, of_bytes)))
    assert -math.inf < lattice.log10("ab" * 20_000) < -1000


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_word_model_matches_a_plain_count(spark):
    texts = prose(60, vocabulary=90) + ODD + ["Unseen WORDS here"] * 2
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    df = documents(spark, texts, ["score", "hash", "learn"])
    lower = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in enumerate(texts)}
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t), None] for i, t in lower.items()}
    counts = Counter(w for i, x in words.items() if i % 3 for w in x)
    total, kinds = sum(counts.values()), len(counts)
    for frequent in (0, 20, 1000):
        rows = score_documents(df, F.col("doc_id") % 3 != 0, file, frequent).collect()
        assert len(rows) == len(texts)
        for r in rows:
            own = words[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own))
            assert r.score < 0
        scores = {r.doc_id: r.score for r in rows}
        assert scores == pytest.approx(before) if frequent else True
        before = scores
    assert score_documents(df.limit(0), F.lit(True), file).collect() == []
