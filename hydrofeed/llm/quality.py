"""Quality rules for documents, run as a short-circuit cascade.

Each rule rejects documents by one measure of the whole text. What a rule costs and
how much it rejects is estimated on a sample; the rules then run in the order of
rejections per second, each only on the documents that the earlier ones left. The
order changes the time, never the verdict: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.llm.text import run_hashes, slices, text_bytes, windows, word_hashes, word_places

SAMPLE_ROWS = 2000
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: ASCII letters; bytes of other scripts' characters count as letters too.
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


class Texts:
    """Measures of many texts at once, each an array with one entry for a document."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        self.starts, self.ends, self.first = word_places(self.data, self.offsets)
        self.n_words = np.diff(self.first)

    def _bytes_in_words(self, chosen: np.ndarray) -> np.ndarray:
        """Of each word, how many of its bytes are ``chosen``."""
        total = np.concatenate([[0], np.cumsum(chosen)])
        return total[self.ends] - total[self.starts]

    def _per_document(self, of_words: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of_words)])[self.first])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Characters (code points) in words."""
        return self._per_document(self._bytes_in_words((self.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._per_document(self._bytes_in_words(SYMBOLS[self.data]))

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        return self._per_document(self._bytes_in_words(LETTERS[self.data]) > 0)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Lines that hold a word."""
        return self._lines[0]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines that hold a word and equal an earlier line of the document."""
        return self._lines[1]

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        breaks = np.flatnonzero(self.data == 10)
        starts = np.union1d(self.offsets[:-1], breaks + 1)
        starts = starts[starts < len(self.data)]
        ends = np.append(starts[1:], len(self.data))
        ends -= self.data[ends - 1] == 10
        held = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[held], ends[held]
        owner = np.searchsorted(self.offsets, starts, "right") - 1
        lines = run_hashes(self.data.astype(np.uint64) + np.uint64(1), starts, ends)
        count = np.bincount(owner, minlength=len(self.n_words))
        distinct = np.unique(np.stack([owner.astype(np.uint64), lines]), axis=1)[0].astype(np.int64)
        return count, count - np.bincount(distinct, minlength=len(self.n_words))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside three-word windows that the document holds twice or more."""
        place, owner, hashes = windows(word_hashes(self.data, self.starts, self.ends), self.first, 3)
        order = np.lexsort((hashes, owner))
        same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        at = place[order[np.append(False, same) | np.append(same, False)]] if len(order) else place
        covered = np.zeros(len(self.starts) + 3, bool)
        for k in range(3):
            covered[at + k] = True
        return self._per_document(covered[:len(self.starts)])


class Rule(NamedTuple):
    """``rejects`` takes :class:`Texts` and returns True for each document it rejects."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = (
    Rule("fewer than 50 words", lambda t: t.n_words < 50),
    Rule("over half of the words in repeated windows", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
    Rule("mean word length outside 3 to 10", lambda t: (t.word_chars < 3 * t.n_words) | (t.word_chars > 10 * t.n_words)),
    Rule("over one symbol in ten words", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("over half of the lines repeated", lambda t: 2 * t.n_dup_lines > t.n_lines),
    Rule("under four words in five with a letter", lambda t: 5 * t.n_letter_words < 4 * t.n_words),
)


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second, measured on about ``sample_rows`` documents of the whole table."""
    def trial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for i, rule in enumerate(rules):
                texts, began = Texts(batch.column("text")), time.perf_counter()
                rejected = int(rule.rejects(texts).sum())
                yield pa.RecordBatch.from_pydict({"rule": [i], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    rows = documents.select(F.col("text").cast("string"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    found = rows.sample(share, seed=1).mapInArrow(trial, "rule long, rejected long, seconds double")
    worth = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in found.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()}
    return tuple(rule for _, rule in sorted(enumerate(rules), key=lambda x: (-worth.get(x[0], 0), x[0])))


def kept_rows(column: pa.Array, rules: tuple[Rule, ...]) -> np.ndarray:
    """Which texts no rule rejects; each rule sees only what the ones before it left."""
    left = np.arange(len(column))
    for rule in rules:
        if len(left):
            left = left[~rule.rejects(Texts(column.take(pa.array(left))))]
    return np.isin(np.arange(len(column)), left)


def judge_quality(documents: DataFrame, measures: tuple[str, ...] = (), rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, the ``measures`` asked for (attributes of :class:`Texts`) and ``kept`` for every document.

    A null text has no words. Repeated rows are judged one by one; columns other than
    doc_id and text are ignored.
    """
    rules = order_rules(documents, rules)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text")) if measures else None
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **{m: pa.array(getattr(texts, m), pa.int64()) for m in measures},
                "kept": pa.array(kept_rows(batch.column("text"), rules))})

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(judge, ", ".join(["doc_id long", *(f"{m} long" for m in measures), "kept boolean"]))


def keep_good_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    rules = order_rules(documents, rules)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(kept_rows(batch.column("text"), rules)))

    return documents.mapInArrow(keep, documents.schema)
