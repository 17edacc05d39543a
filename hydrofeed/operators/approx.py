"""Cheap approximate health views: distinct sensors per day, reading and delay quantiles.

All three are mergeable sketches (HyperLogLog++ and quantile summaries), so a
hot point or day is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.functions import clamp_negative, seconds_between

# Relative standard deviation of the distinct-count sketch: 1% keeps the error
# within 5% with overwhelming probability.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def active_sensors(readings: DataFrame) -> DataFrame:
    """Estimated distinct points per network and calendar day; ``readings`` carry ``type``."""
    return (readings.groupBy("type", F.to_date("measure_datetime").alias("day"))
            .agg(F.approx_count_distinct("pointconfig_id", DISTINCT_RSD).cast("long").alias("sensors")))


def reading_quantiles(readings: DataFrame) -> DataFrame:
    """Count, approximate median and 95th percentile of clamped non-NULL readings per point and day."""
    v = clamp_negative("calculated_measure")
    counted = readings.where(F.col("calculated_measure").isNotNull()).withColumn("_v", v)
    q = F.percentile_approx("_v", [0.5, 0.95], QUANTILE_ACCURACY)
    out = (counted.groupBy(F.col("pointconfig_id").alias("point_id"), F.to_date("measure_datetime").alias("day"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select("point_id", "day", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p95"))


def arrival_delays(measure: DataFrame) -> DataFrame:
    """Per point: rows, approximate median and 99th percentile of arrival delay, exact maximum."""
    delay = seconds_between("measure_datetime", "received_at")
    q = F.percentile_approx("_d", [0.5, 0.99], QUANTILE_ACCURACY)
    out = (measure.withColumn("_d", delay).groupBy("pointconfig_id")
           .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max("_d").alias("max_delay")))
    return out.select("pointconfig_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"),
                      "max_delay")
