import os

import numpy as np
import pyarrow as pa
import pytest

from hydrofeed.llm.text import text_bytes
from hydrofeed.llm.tokens import byte_units, count_tokens
from tests.llm.rows import ODD, documents, prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
SPACES = ["a  b", " a", "a ", "a  ", "  ", " ", "   x   y   ", "a\n b\n\n c \n d", "a  b", "a   b", "tab\t x", "x <s> y </s>", "▁ a ▁b",
          "it's 12 34, don't!!  ok", "x <|endoftext|> y", "x  <|endoftext|>  y", "<|endoftext|>", "é été  你好 \U0001f600 ok", "a" * 3000]


def test_counts_are_those_of_whole_texts(spark):
    import sentencepiece

    texts = prose(80) + ODD + SPACES
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, texts, ["n_tokens", "unit"]), file).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    assert found == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}


def test_encoding_units_gives_the_ids_of_the_text():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = prose(80) + ODD + SPACES
    units, first = byte_units(*text_bytes(pa.array(texts)))
    ids = [x.ids for x in tokenizer.encode_batch(units.to_pylist(), add_special_tokens=False)]
    for i, t in enumerate(texts):
        assert [k for x in ids[first[i]:first[i + 1]] for k in x] == tokenizer.encode(t or "", add_special_tokens=False).ids, t
    assert np.all(np.diff(first) >= 0)
