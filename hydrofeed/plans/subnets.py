"""Reports per sub-network: which filed sensors report, and metered consumption beside telemetry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrofeed.functions import clamp_negative, ntz_literal
from hydrofeed.operators.filters import TimeLike, as_datetime, filter_time_range
from hydrofeed.operators.joins import equipped_points
from hydrofeed.operators.medians import exact_medians
from hydrofeed.operators.registry import network_rows, resolve_point_ids


def coverage_by_subnet(measure: DataFrame, points: DataFrame, equipment: DataFrame, registry: DataFrame,
                       start: TimeLike, end: TimeLike) -> DataFrame:
    """Per ``Subnet`` as stored, NULL included: its filed sensors, those with readings in range, and the silent ones.

    Returns ``Subnet, filed, reporting, silent, unreadable, first_ts, last_ts``. A sensor filed under several subnets
    counts in each. ``silent`` lists point ids, at most as many as the registry files under the subnet.
    ``unreadable`` counts registry rows whose tag names no point.
    """
    seen = (filter_time_range(measure, start, end).groupBy("pointconfig_id")
            .agg(F.min("measure_datetime").alias("first_ts"), F.max("measure_datetime").alias("last_ts")))
    equipped = equipped_points(points, equipment, checked=False).select("pointconfig_id")
    reporting = seen.join(equipped, "pointconfig_id", "left_semi").withColumnRenamed("pointconfig_id", "point_id")
    filed = resolve_point_ids(registry).groupBy("Subnet", "point_id").agg(F.count("*").alias("rows"))
    silent = F.when(F.col("point_id").isNotNull() & F.col("first_ts").isNull(), F.col("point_id"))
    return filed.join(reporting, "point_id", "left").groupBy("Subnet").agg(
        F.count("point_id").alias("filed"), F.count("first_ts").alias("reporting"), F.sort_array(F.collect_list(silent)).alias("silent"),
        F.coalesce(F.sum(F.when(F.col("point_id").isNull(), F.col("rows"))), F.lit(0)).alias("unreadable"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def latest_consumption(mart: DataFrame) -> DataFrame:
    """``tag, datetime, ref_date, volume``: each day's consumption as its latest snapshot states it.

    Rows that are identical in all columns count once; a volume without any value is NULL.
    """
    stated = mart.distinct().groupBy("tag", "datetime", "ref_date").agg(F.sum("value").alias("volume"))
    latest = stated.groupBy("tag", "datetime").agg(F.max(F.struct("ref_date", "volume")).alias("latest"))
    return latest.select("tag", "datetime", "latest.ref_date", "latest.volume")


def consumption_coverage(mart: DataFrame, measure: DataFrame, points: DataFrame, equipment: DataFrame, registry: DataFrame,
                         first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Per ``subnet`` and ``day``, both days included: consumption (``ref_date, volume``) and how many ``sensors`` reported.

    A day is listed if either side has it. Subnets and consumption tags are compared as stored.
    """
    first, last = (as_datetime(str(day)) for day in (first_day, last_day))
    metered = latest_consumption(mart.where(F.col("datetime").between(F.lit(first.date()), F.lit(last.date()))))
    filed = resolve_point_ids(network_rows(registry)).where("Subnet is not null and point_id is not null")
    equipped = equipped_points(points, equipment, checked=False).select("pointconfig_id")
    targets = filed.select("Subnet", F.col("point_id").alias("pointconfig_id")).distinct().join(equipped, "pointconfig_id")
    in_days = measure.where((F.col("measure_datetime") >= ntz_literal(first)) & (F.col("measure_datetime") < ntz_literal(last + dt.timedelta(days=1))))
    reported = in_days.select("pointconfig_id", F.to_date("measure_datetime").alias("day")).distinct()
    sensors = reported.join(targets, "pointconfig_id").groupBy(F.col("Subnet").alias("subnet"), "day").agg(F.count("*").alias("sensors"))
    metered = metered.select(F.col("tag").alias("subnet"), F.col("datetime").alias("day"), "ref_date", "volume")
    return sensors.join(metered, ["subnet", "day"], "full").select("subnet", "day", "ref_date", "volume", F.coalesce("sensors", F.lit(0)).alias("sensors"))


def loss_trend(measure: DataFrame, points: DataFrame, equipment: DataFrame, registry: DataFrame, mart: DataFrame, word: str) -> DataFrame:
    """Per ``subnet`` and ``month``: measured flow beside metered consumption. A ratio that rises points to growing losses.

    Returns ``subnet, month, points, flow, volume, ratio, change`` for months that have both. Flow points are
    water sensors with ``word`` in their name, whatever its case and accents; ``flow`` adds up their median readings,
    ``volume`` is the mean daily consumption. ``change`` compares ``ratio`` with that of the calendar month before.
    Subnets and consumption tags are compared without regard to case and surrounding spaces.
    """
    def tidy(name: str) -> Column:
        return F.upper(F.trim(name))

    # The collation compares letters alone, so it needs no table of accents and no Unicode form.
    named = points.where(F.contains(F.collate("name", "UNICODE_CI_AI"), F.collate(F.lit(word), "UNICODE_CI_AI")))
    filed = resolve_point_ids(network_rows(registry, ["AGUA"])).select(tidy("Subnet").alias("subnet"), F.col("point_id").alias("pointconfig_id")).distinct()
    targets = filed.join(equipped_points(named, equipment, checked=False).select("pointconfig_id"), "pointconfig_id")
    readings = measure.join(targets, "pointconfig_id", "left_semi").select(
        "pointconfig_id", F.trunc("measure_datetime", "month").alias("month"), clamp_negative("calculated_measure").alias("value"))
    flows = exact_medians(readings, ["pointconfig_id", "month"], "value").join(targets, "pointconfig_id")
    flows = flows.groupBy("subnet", "month").agg(F.count("*").alias("points"), F.sum("median").alias("flow"))
    metered = latest_consumption(mart.withColumn("tag", tidy("tag"))).groupBy(F.col("tag").alias("subnet"), F.trunc("datetime", "month").alias("month"))
    both = flows.join(metered.agg(F.avg("volume").alias("volume")).where("volume is not null"), ["subnet", "month"])
    both = both.withColumn("ratio", F.when(F.col("volume") > 0, F.col("flow") / F.col("volume")))
    before = F.lag(F.struct("month", "ratio")).over(Window.partitionBy("subnet").orderBy("month"))
    change = F.when(F.add_months("before.month", 1) == F.col("month"), F.try_divide("ratio", "before.ratio") - 1)
    return both.withColumn("before", before).select("subnet", "month", "points", "flow", "volume", "ratio", change.alias("change"))
