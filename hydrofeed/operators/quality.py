"""Data-quality reports on the readings: repeats, clock faults, silences, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrofeed.functions import add_micros, grid_floor, seconds_between, time_bucket, width_micros


def duplicate_readings(measure: DataFrame) -> DataFrame:
    """Point and instant pairs stored more than once, and whether the copies disagree."""
    v = F.col("calculated_measure")
    grouped = measure.groupBy("pointconfig_id", "measure_datetime").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(v).alias("values"),
        F.count_if(v.isNull()).alias("nulls"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return grouped.where(F.col("rows") > 1)


def reading_time_faults(measure: DataFrame) -> DataFrame:
    """Readings stamped later than they arrived, with how far ahead the clock was."""
    return (measure.where(F.col("measure_datetime") > F.col("received_at"))
            .withColumn("ahead_seconds", seconds_between("received_at", "measure_datetime")))


def silence_gaps(measure: DataFrame, threshold="1 hour") -> DataFrame:
    """Consecutive distinct reading times of a point more than ``threshold`` apart.

    Each point's timeline is cut into slices as wide as the threshold (at most
    a day). Two readings in one slice are less than the threshold apart, so
    every gap to report runs from the last reading of a non-empty slice to the
    first reading of the next non-empty one, and only per-slice first and last
    times are needed: a two-phase aggregation, combined inside each task, so a
    hot point is no problem. Pairs of slices are then found day by day (a
    window over one point's slices of one day) and across days (a window over
    one row per point and day), so no window grows with the data.
    """
    limit = width_micros(threshold)
    slice_width = min(limit, width_micros("1 day"))
    slices = (measure.groupBy("pointconfig_id", time_bucket("measure_datetime", slice_width).alias("_slice"))
              .agg(F.min("measure_datetime").alias("_first"), F.max("measure_datetime").alias("_last"))
              .withColumn("_day", F.to_date("_slice")))
    in_day = Window.partitionBy("pointconfig_id", "_day").orderBy("_slice")
    within = (slices.withColumn("gap_start", F.lag("_last").over(in_day))
              .where(F.col("gap_start").isNotNull())
              .select("pointconfig_id", "gap_start", F.col("_first").alias("gap_end")))
    days = slices.groupBy("pointconfig_id", "_day").agg(F.min("_first").alias("_first"),
                                                        F.max("_last").alias("_last"))
    by_day = Window.partitionBy("pointconfig_id").orderBy("_day")
    across = (days.withColumn("gap_start", F.lag("_last").over(by_day))
              .where(F.col("gap_start").isNotNull())
              .select("pointconfig_id", "gap_start", F.col("_first").alias("gap_end")))
    gaps = within.unionByName(across)
    return (gaps.where(F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) > F.lit(limit))
            .withColumn("gap_seconds", seconds_between("gap_start", "gap_end")))


def first_run_after(ts, every="30 minutes"):
    """The first polling instant at or after ``ts``; runs are aligned to midnight."""
    floor = grid_floor(ts, every)
    return F.when(floor == ts, floor).otherwise(add_micros(floor, width_micros(every)))


def missed_late_readings(measure: DataFrame, every="30 minutes", lookback="2 hours") -> DataFrame:
    """Readings that no polling run exported: every run whose window held them ran before they arrived."""
    seen_from = F.greatest(F.col("received_at"), F.col("measure_datetime"))
    window_end = add_micros(F.col("measure_datetime"), width_micros(lookback))
    return measure.where(first_run_after(seen_from, every) > window_end)
