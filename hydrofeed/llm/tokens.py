"""Tokenising whole tables: token counts and token ids by way of word-sized units.

A text is cut into units at spaces where no token of the vocabulary can reach across,
so that encoding the units one by one gives exactly the library's tokens for the whole
text. Words repeat, so most units are found in a table instead of being encoded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.llm.text import SPACE, from_bytes, slices, text_bytes, word_hashes

FREQUENT_UNITS = 50_000
SAMPLE_ROWS = 5_000
CACHED_UNITS = 400_000
#: First bytes after a space that may begin further white space (in any script) or a special token.
UNCERTAIN = np.isin(np.arange(256), [*np.flatnonzero(SPACE), 0x3C, 0xC2, 0xE1, 0xE2, 0xE3])
ASCII_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b'!"#$%&()*+,-./:;=>?@[]^_`{}~', np.uint8))
_kept: dict = {}


def worker_copy(key: str, make: Callable[[], object]):
    """What ``make`` returns, made once in each Python worker and kept for its later tasks."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def _text_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    found = np.zeros(len(data), bool)
    found[offsets[:-1][np.diff(offsets) > 0]] = True
    return found


def piece_units(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Units for a sentence-piece model: each run of spaces with the text after it, less one space.

    The model puts a space before every text it encodes, which makes up for the one left
    out. Its pieces have spaces in front only. Returns the units and each text's first one.
    """
    cut = (data == 32) & ~_text_starts(data, offsets)
    cut[1:] &= (data[:-1] != 32) | _text_starts(data, offsets)[1:]
    before = np.concatenate([[0], np.cumsum(cut)])
    begins = np.flatnonzero(cut | _text_starts(data, offsets))
    places = np.append(begins, len(data))
    units = from_bytes(data[~cut], places - before[places])
    return units, np.searchsorted(begins, offsets)


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Units for a byte-level tokenizer, which never joins letters, punctuation and white space.

    A text is cut before a space that a word follows, between a letter and punctuation, and
    around a lone line break.
    """
    before, after = np.full(len(data), 32, np.uint8), np.full(len(data), 32, np.uint8)
    before[1:], after[:-1] = data[:-1], data[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled], after[offsets[1:][np.diff(offsets) > 0] - 1] = 32, 32
    plain = ~UNCERTAIN[after]
    cut = (data == 32) & plain | PUNCTUATION[data] & ASCII_LETTERS[before] | (data == 10) & ~SPACE[before]
    cut[1:] |= ((data == 10) & ~SPACE[before] & plain)[:-1]
    cut[filled] = True
    begins = np.flatnonzero(cut)
    return from_bytes(data, np.append(begins, len(data))), np.searchsorted(begins, offsets)


def distinct(units: pa.Array) -> tuple[list[str], np.ndarray]:
    """The distinct units, told apart by 64-bit hashes, and for each unit its place among them."""
    data, offsets = text_bytes(units)
    coded = pa.array(word_hashes(data, offsets[:-1], offsets[1:])).dictionary_encode()
    which = coded.indices.to_numpy()
    sample = np.empty(len(coded.dictionary), np.int64)
    sample[which] = np.arange(len(which))
    return units.take(pa.array(sample)).to_numpy(zero_copy_only=False).tolist(), which


def release_copies() -> None:
    """Free what earlier jobs kept in this worker, before a step that needs the memory."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


class PieceCounter:
    """Token counts of units: a shared table of frequent ones, then this worker's own table."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        import sentencepiece

        self.model, self.frequent, self.cache = sentencepiece.SentencePieceProcessor(model_proto=model), frequent, {}

    def encode(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode(texts, num_threads=1)]

    def of_units(self, units: list[str]) -> np.ndarray:
        if len(self.cache) > CACHED_UNITS:
            self.cache.clear()
        unknown = [u for u in units if u not in self.frequent and u not in self.cache]
        # A space alone is one piece, but an empty text has none.
        self.cache.update(zip(unknown, self.encode(unknown), strict=True))
        self.cache[""] = 1
        return np.array([self.frequent.get(u) or self.cache[u] for u in units], np.int64)

    def of_texts(self, column: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(column)
        units, first = piece_units(data, offsets)
        names, which = distinct(units)
        counts = self.of_units(names)[which]
        total = np.diff(np.concatenate([[0], np.cumsum(counts)])[first])
        # The model's own sign for a space, written out in a text, could join with a space beside it.
        for i in np.flatnonzero(np.array([t is not None and "▁" in t for t in column.to_pylist()], bool)) if b"\xe2\x96\x81" in data.tobytes() else ():
            total[i] = self.encode([column[i].as_py()])[0]
        return total


def frequent_units(documents: DataFrame, model: bytes, most: int = FREQUENT_UNITS, sample_rows: int = SAMPLE_ROWS) -> dict[str, int]:
    """Token counts of the ``most`` frequent units among about ``sample_rows`` documents.

    The table only saves encoding; what it lacks is encoded where it is met.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = piece_units(*text_bytes(batch.column("text")))[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["unit", "n"])

    share = min(1.0, sample_rows / max(1, documents.count()))
    top = (documents.sample(share, seed=1).mapInArrow(count, "unit string, n long").where(F.octet_length("unit").between(1, 40))
           .groupBy("unit").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "unit").limit(most))
    units = [r["unit"] for r in top.collect()]
    return dict(zip(units, PieceCounter(model, {}).encode(units), strict=True))


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text, as the sentence-piece model gives them.

    No begin, end or added special tokens; a null text is empty. The driver reads
    ``model_file`` and sends its content, so that executors need no copy.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast((model, frequent_units(rows.select("text"), model)))

    key = uuid.uuid4().hex

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_copy(key, lambda: PieceCounter(*shared.value))
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": np.diff(text_bytes(batch.column("text"))[1]), "n_tokens": counter.of_texts(batch.column("text"))})

    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
