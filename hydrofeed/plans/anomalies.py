"""Hours in which a sensor departs from its usual level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.functions import VALUE_TOLERANCE, add_micros, mean_of, ntz_literal, sensor_label, width_micros
from hydrofeed.operators.filters import TimeLike, as_datetime
from hydrofeed.operators.rollup import bucket_stats
from hydrofeed.plans.telemetry import export_targets, targets_fit

WEEKS = 8
FEWEST_WEEKS = 4


def hour_anomalies(measure: DataFrame, points: DataFrame, equipment: DataFrame, registry: DataFrame,
                   start: TimeLike, end: TimeLike, k: float = 4) -> DataFrame:
    """Hours with ``start <= hour < end`` whose level is more than ``k`` deviations from the usual one.

    The usual level is the mean of the same weekday and hour in the eight weeks before, if at least four of them have
    one. Returns ``type, name, hour, level, usual, spread, weeks``. Each hour's level is dealt to the
    eight later hours it is compared with, so mean and deviation are one aggregation that merges
    partial results; no window runs over a sensor's history.
    """
    first, last = as_datetime(start), as_datetime(end)
    read = measure.where((F.col("measure_datetime") >= ntz_literal(first - dt.timedelta(weeks=WEEKS))) & (F.col("measure_datetime") < ntz_literal(last)))
    levels = bucket_stats(read, "1 hour", bucket="at").where("n > 0").select("pointconfig_id", "at", mean_of(F.col("total"), F.col("n")).alias("value"))
    dealt = levels.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))))
    dealt = dealt.withColumn("hour", add_micros(F.col("at"), F.col("back").cast("long") * width_micros("1 week")))
    earlier = F.when(F.col("back") > 0, F.col("value"))
    compared = dealt.where((F.col("hour") >= ntz_literal(first)) & (F.col("hour") < ntz_literal(last))).groupBy("pointconfig_id", "hour").agg(
        F.max(F.when(F.col("back") == 0, F.col("value"))).alias("level"), F.avg(earlier).alias("usual"), F.stddev_samp(earlier).alias("spread"), F.count(earlier).alias("weeks"))
    away = F.abs(F.col("level") - F.col("usual"))
    odd = compared.where((F.col("weeks") >= FEWEST_WEEKS) & (away > k * F.col("spread")) & (away > VALUE_TOLERANCE * F.abs("usual")))
    targets = export_targets(points, equipment, registry)
    rows = odd.join(F.broadcast(targets) if targets_fit(registry) else targets, "pointconfig_id")
    return rows.select("type", sensor_label("pointconfig_id").alias("name"), "hour", "level", "usual", "spread", "weeks")
