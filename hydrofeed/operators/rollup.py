"""Time-bucket rollups of readings: mergeable partials, their merge, coverage.

A bucket's statistics are a count ``n`` of non-NULL readings and the
``total`` of the readings with negatives counted as 0. Partials from
separate runs (per arrival day, per chunk, per file) merge by adding both, and
the mean is ``total / n``: weighted by count, never a mean of means. Spark
aggregates them in two phases (map-side partial, then final), so a hot point
is combined inside each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.functions import clamp_negative, mean_of, time_bucket


def bucket_stats(readings: DataFrame, width="2 minutes", keys: Sequence[str] = ("pointconfig_id",),
                 ts: str = "measure_datetime", value: str = "calculated_measure",
                 bucket: str = "bucket") -> DataFrame:
    """Partial statistics per ``keys`` and bucket: ``n`` and ``total``.

    Totals are doubles, so they hold readings of any size, NaN and infinity
    included. Buckets with no reading have no row; a bucket whose readings are all NULL has ``n = 0`` and a NULL total.
    """
    clamped = clamp_negative(value)
    return (readings.groupBy(*keys, time_bucket(ts, width).alias(bucket))
            .agg(F.count(clamped).alias("n"), F.sum(clamped).alias("total")))


def merge_stats(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partials per ``keys``: summed ``n``, and ``mean`` = summed total / n (NULL when n is 0)."""
    merged = stats.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return merged.select(*keys, "n", mean_of(F.col("total"), F.col("n")).alias("mean"))


def bucket_means(readings: DataFrame, width="2 minutes", keys: Sequence[str] = ("pointconfig_id",),
                 ts: str = "measure_datetime", value: str = "calculated_measure",
                 bucket: str = "bucket") -> DataFrame:
    """Count and clamped mean of readings per ``keys`` and bucket, in one aggregation."""
    stats = bucket_stats(readings, width, keys, ts, value, bucket)
    return stats.select(*keys, bucket, "n", mean_of(F.col("total"), F.col("n")).alias("mean"))


def point_coverage(readings: DataFrame, equipped: DataFrame) -> DataFrame:
    """First and last reading time per equipment and point.

    ``readings`` are already filtered (range, assets); ``equipped`` is the output
    of :func:`hydrofeed.operators.joins.equipped_points`. Readings are reduced
    to one row per point before the join, so the fact table is never widened.
    """
    per_point = readings.groupBy("pointconfig_id").agg(
        F.min("measure_datetime").alias("first_ts"), F.max("measure_datetime").alias("last_ts"))
    return per_point.join(equipped, "pointconfig_id", "inner").select(
        F.col("equipmentinstallation_id").alias("equipment_id"), "equipment_name",
        F.col("pointconfig_id").alias("point_id"), "point_name", "first_ts", "last_ts")
