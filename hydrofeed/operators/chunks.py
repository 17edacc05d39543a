"""Backfill chunks: a long range is cut into 30-day pieces, labelled in one pass.

A backfill used to run one query per chunk and network. Here the chunk is a
column computed by arithmetic on the reading time, so every chunk and network
comes out of a single scan and a single aggregation.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.functions import micros_since, ntz_literal
from hydrofeed.operators.filters import TimeLike, as_datetime

_DAY = 86_400_000_000


@dataclass(frozen=True)
class Chunk:
    index: int
    start: _dt.datetime
    end: _dt.datetime
    end_included: bool


def chunk_plan(start: TimeLike, end: TimeLike, days: int = 30, gapless: bool = True) -> list[Chunk]:
    """Chunks of ``[start, end]``.

    With ``d`` whole days in the range: one chunk ``[start, end]`` when
    ``d <= days``, else ``d // days + 1`` chunks. Gapless chunks are half-open
    ``[start + days*i, start + days*(i+1))`` and the last is closed at ``end``.
    Legacy chunks (``gapless=False``) each cover ``days - 1`` days, both ends
    included, so the day between two chunks is lost and the last chunk runs
    past ``end``.
    """
    lo, hi = as_datetime(start), as_datetime(end)
    d = (hi - lo).days
    if d <= days:
        return [Chunk(0, lo, hi, True)]
    n = d // days + 1
    step = _dt.timedelta(days=days)
    if gapless:
        return [Chunk(i, lo + step * i, hi if i == n - 1 else lo + step * (i + 1), i == n - 1)
                for i in range(n)]
    return [Chunk(i, lo + step * i, lo + step * i + _dt.timedelta(days=days - 1), True) for i in range(n)]


def chunk_frame(spark, plan: list[Chunk]) -> DataFrame:
    """The chunk plan as a small DataFrame: ``chunk, chunk_start, chunk_end``."""
    rows = [(c.index, c.start, c.end) for c in plan]
    return spark.createDataFrame(rows, "chunk int, chunk_start timestamp_ntz, chunk_end timestamp_ntz")


def assign_chunks(measure: DataFrame, start: TimeLike, end: TimeLike, days: int = 30,
                  gapless: bool = True, ts: str = "measure_datetime") -> DataFrame:
    """Readings of the backfill with their ``chunk``; readings outside every chunk are dropped."""
    plan = chunk_plan(start, end, days, gapless)
    lo = plan[0].start
    last = plan[-1]
    t = F.col(ts)
    in_range = t.between(ntz_literal(lo), ntz_literal(last.end))
    step = F.floor(micros_since(t, lo.isoformat(sep=" ")) / F.lit(days * _DAY)).cast("int")
    if gapless:
        chunk = F.least(step, F.lit(last.index))
        return measure.where(in_range).withColumn("chunk", chunk)
    offset = micros_since(t, lo.isoformat(sep=" ")) - step.cast("long") * F.lit(days * _DAY)
    if len(plan) == 1:
        return measure.where(in_range).withColumn("chunk", F.lit(0))
    covered = offset <= F.lit((days - 1) * _DAY)
    return measure.where(in_range).withColumn("chunk", step).where(covered)
