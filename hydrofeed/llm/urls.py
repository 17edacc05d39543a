"""Allow and block rules for urls, looked up in Bloom filter cascades.

The first level of a cascade encodes the listed keys. Among all keys of the corpus, some
that aren't listed pass it too; the next level encodes those, the level after that the
listed keys that pass both, and so on until nothing passes wrongly. For every key of the
corpus the answer is then exact, and it takes a few array reads instead of a join.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrofeed.llm.text import written

BITS_OF_KEY = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in a host's labels that mark it as advertising, gambling, drug or adult trade.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


class Level(NamedTuple):
    """One Bloom filter: each key sets up to eight bits of one 64-bit word."""

    number: int
    words: int
    literal: str | None = None

    def place(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.number), key), F.lit(self.words))

    def bits(self, key: Column) -> Column:
        spread, bits = F.xxhash64(key, F.lit(self.number)), F.lit(0).cast("long")
        for i in range(BITS_OF_KEY):
            bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
        return bits

    def passes(self, key: Column) -> Column:
        bits = self.bits(key)
        return F.get(F.from_json(F.lit(self.literal), "array<bigint>"), self.place(key).cast("int")).bitwiseAND(bits) == bits


class Cascade:
    """Exact membership of the corpus's keys in a list.

    ``keys``: every key of the corpus, once, with ``listed``. The filters reach the driver
    and the executors; they take about 8 bytes for each listed key that the corpus has, and a
    few more the rarer listed keys are, whatever the size of the corpus.
    """

    def __init__(self, keys: DataFrame):
        self.levels: list[Level] = []
        inside, outside = keys.where("listed"), keys.where("not listed")
        held, others = inside.count(), outside.count()
        while held:
            # Keys in a word: as many as let through about as many others as there are listed keys.
            load = min(4.0, 8 * min(1.0, held / max(others, 1)) ** (1 / BITS_OF_KEY))
            level = Level(len(self.levels) + 1, max(1, int(held / load)))
            words = [0] * level.words
            for row in inside.groupBy(level.place(F.col("key")).alias("place")).agg(F.bit_or(level.bits(F.col("key"))).alias("bits")).collect():
                words[row["place"]] = row["bits"]
            self.levels.append(level._replace(literal=json.dumps(words)))
            inside, outside = outside.where(self.levels[-1].passes(F.col("key"))), inside
            held, others = inside.count(), held

    def lists(self, key: Column) -> Column:
        """Whether the key is listed: the first level that it fails decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.passes(key), answer).otherwise(F.lit(level.number % 2 == 0))
        return answer


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, in lower case (A to Z); empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _candidates(rules: DataFrame) -> list[Column]:
    """The keys of a url that could be in ``rules``: as many labels and path characters as some rule has."""
    host = F.substring_index("rule", "/", 1)
    shapes = rules.where(host != "").select(F.size(F.split(host, r"\.")).alias("labels"), (F.length("rule") - F.length(host)).alias("path")).distinct().collect()
    return [F.when((F.size(F.split("host", r"\.")) >= s["labels"]) & (F.length("path") >= s["path"]) & (F.col("host") != ""),
                   F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["path"])))
            for s in sorted(shapes)]


def longest_rule(urls: DataFrame, rules: DataFrame) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path`` of ``urls``; of two as long, the one with the longer host."""
    keys = _candidates(rules)
    if not keys:
        return F.lit(None).cast("string")
    universe = urls.select(F.explode(F.array(*keys)).alias("key")).where("key is not null").select("key", F.lit(False).alias("listed"))
    listed = rules.select(F.col("rule").alias("key"), F.lit(True).alias("listed"))
    # A listed key that no url has needs no place in the filters.
    found = universe.withColumn("met", F.lit(True)).union(listed.withColumn("met", F.lit(False))).groupBy("key").agg(F.bool_or("listed").alias("listed"), F.bool_or("met").alias("met"))
    cascade = Cascade(written(found.where("met").select("key", "listed"), "url-keys"))
    none = F.lit(None).cast("struct<size:int,host:int,key:string>")
    fits = [F.when(cascade.lists(k), F.struct(F.length(k).alias("size"), F.length(F.substring_index(k, "/", 1)).alias("host"), k.alias("key"))) for k in keys]
    return F.greatest(none, *fits)["key"]


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every page.

    ``rules`` has ``rule`` (a host and the start of a path, like ``example.com/en/``) and
    ``verdict``; a rule fits its host and all subdomains. The longest one decides. Where none fits,
    a url is blocked if its host or a domain above it is in ``blocked_hosts`` (column ``rule``).
    A null url, or one without ``://``, has an empty host and path and is allowed.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).na.fill("", ["host", "path"])
    judged = urls.withColumn("rule", longest_rule(urls, rules))
    blocking = Cascade(rules.groupBy(F.col("rule").alias("key")).agg(F.bool_or(F.col("verdict") == "block").alias("listed")))
    listed = longest_rule(urls, blocked_hosts)
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull(), F.when(blocking.lists(F.col("rule")), "block").otherwise("allow"))
                             .when(listed.isNotNull(), "block").otherwise("allow"))


def suspect_hosts(pages: DataFrame, words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """The corpus's domains that have one of ``words`` in a label, from that label on, as ``rule``."""
    pattern = rf"((?:^|\.)(?:[^.]*-)?(?:{'|'.join(words)})(?:-[^.]*)?\..*)$"
    return pages.select(F.ltrim(F.regexp_extract(url_host(F.col("url")), pattern, 1), F.lit(".")).alias("rule")).where("rule != ''").distinct()
