"""Search for secrets in texts by way of a ledger of contents.

Texts are addressed by their SHA-256. A ledger holds, for every content and every version
of a rule that it was scanned with, where the rule matched; a scan reads only the pairs
that the ledger lacks, however many documents or earlier versions share a content.
Findings are then joined to all documents. Everything is a DataFrame operation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrofeed.llm.text import free_name, written


class Rule(NamedTuple):
    """A match of ``pattern`` counts if its group ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1

    @property
    def version(self) -> str:
        """Changes with whatever changes the rule's findings."""
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


# Between the lines of a key: line breaks, also as escapes such as \\n, quotes, indents and other marks of quoting.
_GAP = r"""(?:\\[nrt]|[\s"'`>#|*,+\\])++"""
_LINE = _GAP + "[A-Za-z0-9+/]{16,}+={0,2}+"
_BREAK = r"[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+"
#: From the BEGIN of a key to its END; if that is missing, to the last line of base64, which may be shorter than the others.
PRIVATE_KEY = "".join((
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:",
    rf"(?:{_GAP}[A-Za-z][A-Za-z0-9-]*+:\x20*+[^\s\\]++)*+(?:",
    rf"(?={_LINE})[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----",
    r"""|[A-Za-z0-9+/=\s\\"'`<>&#;|*,]*+-----END [A-Z ]*PRIVATE KEY-----""",
    rf"|(?:{_LINE})++(?:{_GAP}[A-Za-z0-9+/]++={{1,2}}+|{_BREAK}[A-Za-z0-9+/]++(?=[\s\\\"']|$))?+",
    "))?+"))

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("bearer", r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
SPANS = "array<struct<start:bigint,end:bigint>>"
#: Characters that masking reads at a time, so that a piece of a text is found without reading the text from its start.
BLOCK = 4096


def running(rows: Column, field: str, combine: Callable[[Column, Column], Column]) -> Column:
    """``rows`` with ``field`` combined with that of all rows before.

    Every step doubles the rows that a row has taken in, so n rows take n log n steps of work; adding to a
    growing array row by row would take n squared. ``combine`` meets NULL where no row is left.
    """
    def reach_back(so_far: Column, by: Column) -> Column:
        taken_in = F.transform(so_far, lambda row, i: row.withField(field, combine(row[field], F.get(so_far, i - by)[field])))
        return F.when(F.size(so_far) > by, taken_in).otherwise(so_far)

    return F.aggregate(F.array(*(F.lit(1 << k) for k in range(31))), rows, reach_back)


def worked_out_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` without working out ``value`` again wherever it is used."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, rule: Rule) -> Column:
    """Where the rule matches, leftmost first and without overlap, in characters (end exclusive)."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    part = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    # A match ends where the texts between the matches and the matches up to it end.
    between = F.split(text, rule.pattern, -1)
    matches = F.zip_with(F.slice(between, 1, F.size(found)), F.arrays_zip(found.alias("whole"), part.alias("part")), lambda gap, m: F.struct(
        (F.length(gap) + F.length(m["whole"])).cast("long").alias("end"), F.length(m["whole"]).alias("size"), (F.length(m["part"]) >= rule.shortest).alias("counts")))
    placed = running(matches, "end", lambda end, before: end + F.coalesce(before, F.lit(0)))
    spans = F.transform(F.filter(placed, lambda m: m["counts"]), lambda m: F.struct((m["end"] - m["size"]).alias("start"), m["end"].alias("end")))
    return F.when(F.regexp(text, pattern), spans).otherwise(F.array().cast(SPANS))


def scan_contents(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What ``ledger`` lacks: for each new content, the rule versions now scanned and their findings.

    Returns content, versions and findings (an array of version and spans). Append the rows
    to the ledger once they are written. ``documents`` needs ``text``; null counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    contents = documents.select(F.sha2(text, 256).alias("content"), text.alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    if ledger is None:
        contents = contents.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("versions"))).alias("seen"))
        contents = contents.join(seen, "content", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    contents = contents.withColumn("versions", F.array_except(F.array(*(F.lit(r.version) for r in rules)), "seen")).where(F.size("versions") > 0)
    findings = F.array(*(F.when(F.array_contains("versions", r.version), F.struct(F.lit(r.version).alias("version"), find_spans(F.col("text"), r).alias("spans"))) for r in rules))
    return contents.select("content", "versions", F.filter(findings, lambda x: F.size(x["spans"]) > 0).alias("findings"))


def find_secrets(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``documents`` and ``secrets``: kind, start and end of every match, by start, then by rule.

    Only contents and rule versions that ``ledger`` lacks are scanned. A column of the
    input named ``secrets`` is replaced.
    """
    content, spans = free_name(documents, "content"), free_name(documents, "spans")
    known = written(scan_contents(documents, ledger, rules), "secrets")
    if ledger is not None:
        both = ledger.select(known.columns).union(known).groupBy("content")
        known = written(both.agg(F.flatten(F.collect_list("findings")).alias("findings")), "secrets")

    def placed(found):
        """One version's findings in the order and with the kind of its rule; none if the rule isn't asked for."""
        rank = F.array_position(F.array(*(F.lit(r.version) for r in rules)), found["version"])
        kind = F.element_at(F.array(F.lit(None), *(F.lit(r.kind) for r in rules)), (rank + 1).cast("int"))
        return F.when(rank > 0, F.transform(found["spans"], lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), kind.alias("kind"), s["end"].alias("end")))).otherwise(F.array())

    # One row for each content and nothing between the files and the join, so that Spark can split a content that many documents share.
    found = known.where(F.size("findings") > 0).select(F.col("content").alias(content), F.transform(
        F.sort_array(F.flatten(F.transform(F.array_distinct("findings"), placed))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias(spans))
    address = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    return (documents.withColumn(content, address).join(found, content, "left")
            .withColumn("secrets", F.coalesce(spans, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>"))).drop(content, spans))


def _text_between(blocks: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` up to ``end`` of a text cut into ``blocks``; reads only the blocks that they lie in."""
    first, last = F.floor(start / BLOCK), F.floor((end - 1) / BLOCK)
    near = F.array_join(F.slice(blocks, (first + 1).cast("int"), (last - first + 1).cast("int")), "")
    return F.when(end > start, F.substring(near, (start - first * BLOCK + 1).cast("int"), (end - start).cast("int"))).otherwise("")


def _masked(text: Column, secrets: Column) -> Column:
    def joined(blocks: Column, reached: Column) -> Column:
        numbered = F.transform(reached, lambda s, i: F.struct(F.coalesce(F.get(reached, i - 1)["end"], F.lit(0)).alias("before"), s["start"].alias("start"), s["kind"].alias("kind")))
        apart = F.filter(numbered, lambda s: s["start"] >= s["before"])
        pieces = F.transform(apart, lambda s: F.concat(_text_between(blocks, s["before"], s["start"]), F.lit("["), s["kind"], F.lit("]")))
        return F.concat(F.array_join(pieces, ""), _text_between(blocks, F.element_at(reached, -1)["end"], F.length(text).cast("long")))

    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))
    return worked_out_once(cut, lambda blocks: worked_out_once(running(secrets, "end", F.greatest), lambda reached: joined(blocks, reached)))


def mask_secrets(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret in ``text`` replaced by its kind in brackets; overlapping ones together.

    All rows and columns stay as they are otherwise: null and empty texts, repeated rows and texts without a secret.
    """
    aside = free_name(documents, "secrets")
    found = find_secrets(documents.withColumnRenamed("secrets", aside) if aside != "secrets" else documents, ledger, rules)
    found = found.withColumn("text", F.when(F.size("secrets") > 0, _masked(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))).drop("secrets")
    return found.withColumnRenamed(aside, "secrets").select(documents.columns)
