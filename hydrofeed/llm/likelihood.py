"""Document probabilities under a subword unigram model that counts every segmentation.

The pieces are those of an existing vocabulary, their scores learned from the corpus. A
word's probability is the sum over all ways to spell it in pieces, by forward recursion
in log space; a text is its words and one end mark. Recursion runs once for each distinct
word of the corpus, not for each occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrofeed.llm.text import LOWER, from_bytes, slices, text_bytes, word_hashes, word_places, written

FREQUENT_WORDS = 400_000
SPACE_MARK = "▁"


class Lattice:
    """Probabilities of words from the natural logs of the pieces' probabilities."""

    def __init__(self, pieces: dict[str, float], of_bytes: list[float]):
        self.of_bytes = of_bytes
        #: A piece's score; None for what only begins a longer piece.
        self.scores: dict[str, float | None] = {p[:k]: None for p in pieces for k in range(1, len(p))} | pieces
        for piece in pieces:
            if len(piece) == 1:
                self.scores[piece] = float(np.logaddexp(pieces[piece], self.spelled(piece)))

    def spelled(self, character: str) -> float:
        """The score of a character written in bytes, which every character can be."""
        return sum(self.of_bytes[b] for b in character.encode())

    def log10(self, word: str) -> float:
        text, get, exp, log1p = SPACE_MARK + word, self.scores.get, math.exp, math.log1p
        n, none = len(text), -math.inf
        reach = [none] * (n + 1)
        reach[0] = 0.0
        for i in range(n):
            here = reach[i]
            if get(text[i]) is None:
                self.scores[text[i]] = self.spelled(text[i])
            for j in range(i + 1, n + 1):
                score = get(text[i:j], 0)
                if score is None:
                    continue
                if score == 0:
                    break
                score += here
                old = reach[j]
                if old == none:
                    reach[j] = score
                elif old > score:
                    reach[j] = old + log1p(exp(score - old))
                else:
                    reach[j] = score + log1p(exp(old - score))
        return reach[n] / math.log(10)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's hash, each text's first word, and the lower-cased words."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = word_places(data, offsets)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    return word_hashes(data, starts, ends), first, from_bytes(data[np.cumsum(inside[:-1], dtype=np.int8) > 0], np.append(0, np.cumsum(ends - starts)))


def _count_words(documents: DataFrame) -> DataFrame:
    """Every distinct word of the corpus with the times that documents to learn from hold it."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=4 << 20):
            hashes, first, words = _words(batch.column("text"))
            coded = pa.array(hashes).dictionary_encode()
            which = coded.indices.to_numpy()
            sample = np.empty(len(coded.dictionary), np.int64)
            sample[which] = np.arange(len(which))
            learn = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
            yield pa.RecordBatch.from_pydict({
                "hash": coded.dictionary.to_numpy().view(np.int64), "word": words.take(pa.array(sample)).cast(pa.string()),
                "n": np.bincount(which[learn], minlength=len(sample)).astype(np.int64)})

    return documents.mapInArrow(count, "hash long, word string, n long").groupBy("hash", "word").agg(F.sum("n").alias("n"))


def learn_pieces(words: DataFrame, model: bytes, ends: int) -> tuple[dict[str, float], list[float], float]:
    """Log-probabilities of the model's pieces, of single bytes and of the end mark, from how it splits the words.

    Half a count is added to each. The result has the size of the vocabulary.
    """
    import sentencepiece

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        total = np.zeros(own.get_piece_size(), np.int64)
        for batch in batches:
            ids = own.encode(batch.column("word").to_numpy(zero_copy_only=False).tolist(), num_threads=1)
            np.add.at(total, np.fromiter((i for x in ids for i in x), np.int64), np.repeat(batch.column("n").to_numpy(), [len(x) for x in ids]))
        yield pa.RecordBatch.from_pydict({"piece": np.flatnonzero(total), "n": total[total > 0]})

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    counts = np.full(processor.get_piece_size() + 1, 0.5)
    for row in words.where("n > 0").select("word", "n").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row["piece"]] += row["n"]
    counts[-1] += ends
    logs = np.log(counts / counts.sum()).tolist()
    size = processor.get_piece_size()
    pieces = {processor.id_to_piece(i): logs[i] for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
    of_bytes = {int(processor.id_to_piece(i)[3:5], 16): logs[i] for i in range(size) if processor.is_byte(i)}
    return pieces, [of_bytes.get(b, logs[-1] - 20) for b in range(256)], logs[-1]


def score_documents(documents: DataFrame, learn: Column, model_file: str, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Log10 probability of every whole text, beside that of an add-half word model.

    ``learn`` says which documents the counts come from. Returns doc_id, learn, n_tokens
    (words and the end), n_known (seen in learning), train_tokens, base_score (word model)
    and score (subword model). Texts are lower-cased (A to Z); a null text is empty and
    has the end alone. Repeated rows are scored each.

    Words that make up at least one in ``frequent`` tokens, at most that many, are looked up
    where the text is read; only the rest are joined, so no word has more than its share of a
    shuffle.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    context = documents.sparkSession.sparkContext
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = written(_count_words(rows), "words")
    ends = rows.where("learn").count()
    totals = counted.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = totals[0] + ends, totals[1] + (ends > 0)
    pieces, of_bytes, end = learn_pieces(counted, model, ends)
    shared = context.broadcast((pieces, of_bytes))

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("hash"), batch.column("n"), pa.array(
                [lattice.log10(w) for w in batch.column("word").to_numpy(zero_copy_only=False)], pa.float64())], ["hash", "n", "spelled"])

    def base(n):
        return np.log10((n + 0.5) / (tokens + 0.5 * (kinds + 1)))

    words = written(counted.mapInArrow(spell, "hash long, n long, spelled double"), "spelled")
    top = np.array([(r["hash"], r["n"], r["spelled"]) for r in words.where(F.col("n") * frequent >= max(tokens, 1)).collect()],
                   [("hash", "i8"), ("n", "i8"), ("spelled", "f8")])
    table = context.broadcast(np.sort(top, order="hash"))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, row = table.value, TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            hashes, first, _ = _words(batch.column("text"))
            hashes, counts = hashes.view(np.int64), np.diff(first)
            at = np.minimum(np.searchsorted(top["hash"], hashes), max(len(top) - 1, 0))
            found = top["hash"][at] == hashes if len(top) else np.zeros(len(hashes), bool)
            owner = np.repeat(np.arange(len(counts)), counts)

            def total(values, found=found, owner=owner, counts=counts):
                return np.bincount(owner[found], weights=values, minlength=len(counts))

            seen = top["n"][at[found]]
            yield pa.RecordBatch.from_pydict({
                "row": row + np.arange(len(counts)), "doc_id": batch.column("doc_id"), "learn": batch.column("learn"), "n_tokens": counts + 1,
                "known": total(seen > 0).astype(np.int64) + (ends > 0), "base": total(base(seen)) + base(ends), "model": total(top["spelled"][at[found]]) + end / math.log(10),
                "rest": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~found)])[first], pa.int32()), pa.array(hashes[~found]))})
            row += len(counts)

    texts = written(rows.mapInArrow(look_up, "row long, doc_id long, learn boolean, n_tokens long, known long, base double, model double, rest array<long>"), "scored")
    rest = (texts.select("row", F.explode("rest").alias("hash")).join(words, "hash").groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("known_rest"),
        F.sum(F.log10((F.col("n") + 0.5) / (tokens + 0.5 * (kinds + 1)))).alias("base_rest"), F.sum("spelled").alias("model_rest")))
    return texts.join(rest, "row", "left").select(
        "doc_id", "learn", "n_tokens", (F.col("known") + F.coalesce("known_rest", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_rest", F.lit(0.0))).alias("base_score"), (F.col("model") + F.coalesce("model_rest", F.lit(0.0))).alias("score"))
