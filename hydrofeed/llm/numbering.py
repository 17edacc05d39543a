"""Rows numbered within their group, however large the group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrofeed.llm.text import written


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, in ``order``, nulls first), ``width`` (rows of the group) and ``part``.

    Rows are sorted by ranges, so a large group lies in several parts and none of them holds more than a
    partition. The places inside a part follow from where the group begins there, and the
    rows of earlier parts from one count for each group and part. ``group`` has no nulls.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = written(dealt.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "ordered")
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy(group, "part").agg(F.min("at").alias("begin"), F.count("*").alias("rows"))
    runs = runs.select(group, "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("begin")).alias("shift"), F.sum("rows").over(whole).alias("width"))
    return dealt.join(runs, [group, "part"]).select(*rows.columns, "part", (F.col("at") + F.col("shift")).alias("place"), "width")
