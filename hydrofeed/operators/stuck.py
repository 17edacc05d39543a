"""Sensors that keep sending one unchanged value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrofeed.functions import width_micros
from hydrofeed.operators.sizing import partitions_for


def _series(rows: DataFrame, keys: list[str], order: str, new: Column) -> DataFrame:
    """``rows`` with ``series``, a number that grows wherever ``new`` holds."""
    flagged = rows.withColumn("_new", F.when(new, 1).otherwise(0))
    return flagged.withColumn("series", F.sum("_new").over(Window.partitionBy(*keys).orderBy(order))).drop("_new")


def stuck_periods(measure: DataFrame, threshold="1 hour", fewest: int = 3) -> DataFrame:
    """Longest series of a point's consecutive instants with one value that last ``threshold`` and have ``fewest`` instants.

    Returns ``pointconfig_id, stuck_from, stuck_to, value, instants``. Negative values count as 0, NULL readings
    not at all. An instant whose readings disagree ends a series and belongs to none; repeated rows change nothing.

    Series are first found within each day. Only a day's first and last one can go on in
    another day, so just these two are put in order over a point's whole history.
    """
    value = F.col("calculated_measure")
    readings = measure.where(value.isNotNull()).select(
        "pointconfig_id", F.to_date("measure_datetime").alias("day"), "measure_datetime", F.when(value <= 0, 0.0).otherwise(value).alias("value"))
    # One shuffle serves all steps within a day; its tasks stay as small however many readings there are.
    instants = readings.repartition(partitions_for(readings), "pointconfig_id", "day").groupBy("pointconfig_id", "day", "measure_datetime").agg(
        F.min("value").alias("low"), F.max("value").alias("high"))
    # NULL stands for an instant whose readings disagree.
    known = instants.select("pointconfig_id", "day", "measure_datetime", F.when(F.col("low") == F.col("high"), F.col("low")).alias("value"))
    in_day = Window.partitionBy("pointconfig_id", "day")
    before = F.lag("value").over(in_day.orderBy("measure_datetime"))
    daily = _series(known.withColumn("before", before), ["pointconfig_id", "day"], "measure_datetime", ~F.col("before").eqNullSafe(F.col("value")))
    daily = daily.groupBy("pointconfig_id", "day", "series").agg(
        F.min("measure_datetime").alias("stuck_from"), F.max("measure_datetime").alias("stuck_to"), F.max("value").alias("value"), F.count("*").alias("instants"))
    at_edge = (F.col("series") == F.min("series").over(in_day)) | (F.col("series") == F.max("series").over(in_day))
    daily = daily.withColumn("at_edge", at_edge)

    history = Window.partitionBy("pointconfig_id").orderBy("stuck_from")
    edges = daily.where("at_edge").withColumn("before", F.lag(F.struct("day", "value")).over(history))
    goes_on = (F.col("before.day") != F.col("day")) & F.col("before.value").eqNullSafe(F.col("value"))
    joined = _series(edges, ["pointconfig_id"], "stuck_from", ~F.coalesce(goes_on, F.lit(False))).groupBy("pointconfig_id", "series").agg(
        F.min("stuck_from").alias("stuck_from"), F.max("stuck_to").alias("stuck_to"), F.max("value").alias("value"), F.sum("instants").alias("instants"))
    columns = ["pointconfig_id", "stuck_from", "stuck_to", "value", "instants"]
    lasted = F.timestamp_diff("MICROSECOND", F.col("stuck_from"), F.col("stuck_to")) >= width_micros(threshold)
    return daily.where("not at_edge").select(columns).union(joined.select(columns)).where(F.col("value").isNotNull() & (F.col("instants") >= fewest) & lasted)
