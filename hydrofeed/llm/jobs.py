"""Runnable text jobs over a folder of tables: ``documents``, ``pages`` and ``benchmark`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.llm import contamination, languages, likelihood, near, packing, passages, quality, secrets, similarity, tokens, urls
from hydrofeed.sources.tables import read_table

URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's url by host and path rules, else by the corpus's suspect hosts."""
    pages = read_table(spark, root, "pages")
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return urls.judge_urls(pages, rules, urls.suspect_hosts(pages))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to 80 percent or more."""
    return near.near_duplicates(read_table(spark, root, "documents"), words=2)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials: counts by kind, all spans, and a checksum of those of the three basic kinds."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    basic = ("assign", "access", "hex")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in basic),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbols and repetition of each document, and whether the quality rules keep it."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge_quality(read_table(spark, root, "documents"), measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under a subword model learned from four fifths of them."""
    held_out = languages.fold(F.col("doc_id"), 5) == 1
    scored = likelihood.score_documents(read_table(spark, root, "documents"), ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that match a benchmark item, exactly or with few edits."""
    return contamination.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    counted = tokens.count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of each document and all its languages with their shares, learned from three quarters of the labelled ones."""
    documents = read_table(spark, root, "documents")
    held_out = languages.fold(F.col("doc_id"), 4) == 2
    found = languages.identify_languages(documents, documents.where(~held_out))
    main = F.get("languages", F.lit(0))
    shares = F.array_join(F.transform("languages", lambda x: F.concat_ws(":", x["lang"], x["share"].cast("string"))), ",")
    return found.select(
        "doc_id", held_out.alias("held_out"), F.coalesce(main["lang"], F.lit("und")).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"), shares.alias("languages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of 13 words or more of earlier ones, and a checksum of the rest."""
    kept = passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 percent or more."""
    return similarity.similar_groups(read_table(spark, root, "documents"))
