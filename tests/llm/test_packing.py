import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hydrofeed.llm import packing
from hydrofeed.llm.packing import pack_documents, plan_packs
from tests.llm.rows import ODD, documents, prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_every_token_lies_in_one_place(spark):
    from tokenizers import Tokenizer

    texts = prose(150, longest=400) + ODD + ["word " * 3000]
    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = pack_documents(documents(spark, texts, ["rank", "length"]).repartition(5), file, capacity=256).collect()
    ids, tokenizer = defaultdict(dict), Tokenizer.from_file(file)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for i, t in enumerate(texts):
        whole = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert [x for _, part in sorted(ids[i].items()) for x in part] == whole
        assert all(r.doc_tokens == len(whole) for r in rows if r.doc_id == i)
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.9 * 256 * len(filled)
    assert pack_documents(documents(spark, []), file).collect() == []


def test_plan_gives_each_rank_one_place():
    r = random.Random(3)
    histogram = dict(Counter(r.randint(1, 100) for _ in range(5000)))
    places = Counter()
    for length, slots in plan_packs(histogram, 100).items():
        ends = [*slots.first[1:], histogram[length]]
        for first, end, sequence, offset in zip(slots.first, ends, slots.sequence, slots.offset, strict=True):
            places.update((sequence + k, offset + j) for k in range(end - first) for j in range(length))
    assert set(places.values()) == {1} and sum(places.values()) == sum(k * v for k, v in histogram.items())
    assert max(offset for _, offset in places) < 100


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_words_are_encoded_together_and_frequent_ones_kept(monkeypatch):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = packing.UnitEncoder(f.read())
    asked, encode = [], encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda texts: asked.extend(texts) or encode(texts))
    monkeypatch.setattr(packing, "CACHED_UNITS", 100)
    # Made up for the test: white space of several kinds, and the vocabulary's special token within a text.
    odd = ["", None, " ", "a\n\n b", "x<|endoftext|>y <|endoftext|>", "tab\there\r\n", "no break 　wide", "  two  spaces ", "don't (stop)!", "\x1cfile\x85next"]
    for i in range(3):
        texts = [*odd, "often " + " ".join(f"w{i}x{k}" for k in range(300))]
        ids, first = encoder.texts(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == encode([t or "" for t in texts])
    assert len(asked) < 100 and sum("often" in t for t in asked) == 1
