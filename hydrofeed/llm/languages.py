"""Language identification of texts that may mix languages.

Character n-gram counts of labelled documents give each word its likelihood in every
language. Expectation maximisation then estimates the proportions of the languages in
a document, and a penalty on each further language selects the set that explains it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrofeed.llm.quality import LETTERS
from hydrofeed.llm.text import LOWER, SPACE, mix, slices, text_bytes

BUCKETS = 1 << 16
ROUNDS = 8
FURTHER_ROUNDS = 3
PENALTY = 1.0


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of many texts: the bucket of every n-gram of three bytes around letters, its word, and each text's first word.

    White space, digits and punctuation all count as one mark between words.
    """
    data, offsets = text_bytes(column)
    letter = LETTERS[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:-1], after[:-1] = letter[:-1], letter
    before[offsets] = False
    starts = np.flatnonzero(after & ~before)
    padded = np.concatenate([[0], np.where(letter, LOWER[data], 0), [0]]).astype(np.uint64)
    # A text that follows another without a gap must not lend it letters.
    left, right = padded[:-2].copy(), padded[2:].copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    left[inner], right[inner - 1] = 0, 0
    codes = mix(left << np.uint64(16) | padded[1:-1] << np.uint64(8) | right)[letter]
    at = np.flatnonzero(letter)
    return (codes % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, offsets)


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang`` and, for each, the log-likelihood of every n-gram bucket.

    Counts all rows with a ``lang``. What reaches the driver is a table of fixed width.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            codes, word, first = _grams(batch.column("text"))
            names = batch.column("lang").dictionary_encode()
            of_grams = names.indices.to_numpy()[np.searchsorted(first, word, "right") - 1]
            for i, name in enumerate(names.dictionary.to_pylist()):
                seen.setdefault(name, np.zeros(BUCKETS, np.int64))
                seen[name] += np.bincount(codes[of_grams == i], minlength=BUCKETS)
        for name, counts in seen.items():
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(held), pa.string()), "bucket": held, "n": counts[held]})

    rows = labelled.where("lang is not null and text is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    found = (rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
             .groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts")).orderBy("lang").collect())
    tables = np.full((len(found), BUCKETS), 0.5)
    for i, row in enumerate(found):
        tables[i, row["buckets"]] += row["counts"]
    return [row["lang"] for row in found], np.log(tables / tables.sum(axis=1, keepdims=True)) if found else tables


def proportions(likelihood: np.ndarray, first: np.ndarray, begin: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of documents by expectation maximisation, and their log-likelihood.

    ``likelihood``: of each word (relative to its best language) in every language;
    ``first``: each document's first word; ``begin``: the proportions to begin with, up to
    a factor. A language with none stays out.
    """
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    share = begin / begin.sum(axis=1, keepdims=True)
    filled = np.flatnonzero(counts)
    total = np.zeros(len(counts))
    for last in [False] * rounds + [True]:
        weighted = likelihood * share[owner]
        of_words = weighted.sum(axis=1) + np.float32(1e-30)
        if last:
            total[filled] = np.add.reduceat(np.log(of_words), first[filled]) if len(filled) else 0
        elif len(filled):
            share[filled] = np.add.reduceat(weighted / of_words[:, None], first[filled]) / counts[filled, None]
    return share, total


def identify(column: pa.Array, tables: np.ndarray) -> np.ndarray:
    """The proportion of every language in each text: 0 outside the selected set, and in a text without a letter."""
    codes, word, first = _grams(column)
    counts = np.diff(first)
    logs = np.zeros((first[-1], len(tables)))
    for i, table in enumerate(tables):
        logs[:, i] = np.bincount(word, weights=table[codes], minlength=first[-1])
    likelihood = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True, initial=-np.inf), -30)) if len(logs) else logs
    likelihood = likelihood.astype(np.float32)
    full, _ = proportions(likelihood, first, np.ones((len(counts), len(tables)), np.float32), ROUNDS)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1, kind="stable")
    best, value = np.zeros_like(full), np.where(counts > 0, -np.inf, np.inf)
    for size in range(1, len(tables) + 1):
        # No set has a log-likelihood above 0, so the penalty tells which texts a larger one may still suit.
        penalty = PENALTY * (size - 1) * np.log(np.maximum(counts, 2))
        left = np.flatnonzero(-penalty > value)
        if not len(left):
            break
        words = likelihood[np.repeat(-penalty > value, counts)]
        begin = np.where(rank[left] < size, full[left] + np.float32(1e-6), 0)
        share, total = proportions(words, np.append(0, np.cumsum(counts[left])), begin, FURTHER_ROUNDS if size > 1 else 0)
        total -= penalty[left]
        better = total > value[left]
        best[left[better]], value[left[better]] = share[better], total[better]
    return best


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id and ``languages`` of every document: lang and share of the text (0 to 1), the largest first.

    Learns from ``text`` and ``lang`` of ``labelled``; of ``documents``, only the text is
    looked at. A text that is null or has no letter, or any text if no row is labelled, has
    no languages.
    """
    names, tables = learn_languages(labelled)
    shared = documents.sparkSession.sparkContext.broadcast(tables)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 19):
            shares = identify(batch.column("text"), shared.value) if names else np.zeros((batch.num_rows, 0))
            order = np.argsort(-shares, axis=1, kind="stable")
            shares = np.take_along_axis(shares, order, axis=1)
            held = shares > 0
            found = pa.StructArray.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(order[held], pa.int64())), pa.array(np.minimum(shares[held], 1).astype(float))], ["lang", "share"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "languages": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(held.sum(axis=1))), pa.int32()), found)})

    text = F.col("text").cast("string")
    # Symbols, digits and emoji of any script are no letters.
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    return rows.mapInArrow(judge, "doc_id long, languages array<struct<lang:string,share:double>>")


def fold(doc_id: Column, folds: int) -> Column:
    """The part of a table that a document belongs to, by the checksum of its id; part 0 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))
