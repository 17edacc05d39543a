"""Delivery order and row numbering without funnelling rows through one task.

Numbering rows in a global order is done the distributed way: a range-
partitioned sort, a count per sorted partition, and an offset per partition
from a running sum over those counts (one row per partition, never per data
row). The sorted data are checkpointed first so that the partition each row
landed in cannot change if a task is re-run; they are cached while the
checkpoint is written, so the sort runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrofeed.sinks.storage import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_no",
                within: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order``, restarting for every value of ``within``."""
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    sorted_rows = (df.orderBy(*[F.col(c) for c in within], *order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_seq", F.monotonically_increasing_id())
                   .persist())
    ordered = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    counts = ordered.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    spec = Window.partitionBy(*within) if within else Window
    before = spec.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets.select("_part", *within, "_first", "_before")),
                            ["_part", *within], "inner")
    return numbered.select(*cols, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias(name))


def order_feed(feed: DataFrame) -> DataFrame:
    """Number each network's rows by bucket time, ties by sensor name in code-point order."""
    numbered = number_rows(feed, [F.col("timestamp"), F.col("name")], "row_no", within=["type"])
    return numbered.select("type", "row_no", "name", "timestamp", "Value")


def order_coverage(coverage: DataFrame) -> DataFrame:
    """Number coverage rows by point name (NULL names last), then point id, then equipment id."""
    numbered = number_rows(coverage, [F.asc_nulls_last("point_name"), F.col("point_id"),
                                      F.col("equipment_id")], "position")
    return numbered.select("position", "equipment_id", "equipment_name", "point_id", "point_name",
                           "first_ts", "last_ts")
