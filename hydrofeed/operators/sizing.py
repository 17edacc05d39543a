"""Broadcasting a dimension only behind a checked size, and shares of bounded size for tasks that sort.

Spark estimates the size of a join of small tables by multiplying their
sizes, so a list of export targets built from three small tables looks
large and the readings get shuffled to meet it. Here the dimension's bytes
are added up first, names of any length included, and it is broadcast only
when they are within the limit; beyond it the planner's shuffle join is kept,
with adaptive skew handling. Both joins give the same rows.

A task that sorts or groups rows holds them in memory. With a set number of partitions it holds
more of them the larger the table is, so such steps ask here how many partitions the rows need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Largest dimension, in bytes, that is sent to every executor.
BROADCAST_BYTES = 128 * 1024 * 1024
#: Bytes that a row and each of its columns take beside the text in them.
FIELD_BYTES = 16
#: Rows that one task sorts or groups at a time.
TASK_ROWS = 500_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether ``df`` takes at most ``limit`` bytes; reads no more rows than could fit."""
    if df.isStreaming:
        return False
    fixed = FIELD_BYTES * (len(df.columns) + 1)
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    row = sum(texts, F.lit(fixed).cast("long"))
    return (df.limit(limit // fixed + 1).agg(F.sum(row)).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it takes at most ``limit`` bytes, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def partitions_for(df: DataFrame, rows: int = TASK_ROWS, fewest: int | None = None) -> int:
    """Number of partitions that hold about ``rows`` rows of ``df`` each, ``fewest`` (the cluster's cores) at least."""
    return max(fewest or df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
