"""Telemetry export jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrofeed.jobs import params as P
from hydrofeed.jobs.tables import Tables
from hydrofeed.plans import telemetry as plan


def telemetry_feed(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                   width="2 minutes") -> DataFrame:
    """Both networks' 2-minute feed over ``[start, end]``."""
    t = Tables(spark, tables_dir)
    return plan.telemetry_feed(t.measure, t.points, t.equipment, t.registry, start, end, width)


def telemetry_feed_daily(spark: SparkSession, tables_dir: str, start=P.EXPORT_START,
                         end=P.EXPORT_END) -> DataFrame:
    """The feed with 1-day buckets, midnight to midnight."""
    return telemetry_feed(spark, tables_dir, start, end, width="1 day")


def telemetry_feed_weekly(spark: SparkSession, tables_dir: str, start=P.EXPORT_START,
                          end=P.EXPORT_END) -> DataFrame:
    """The feed with 7-day buckets starting on Mondays."""
    return telemetry_feed(spark, tables_dir, start, end, width="7 days")


def telemetry_feed_network(spark: SparkSession, tables_dir: str, network: str = "AGUA",
                           start=P.EXPORT_START, end=P.EXPORT_END, width="2 minutes") -> DataFrame:
    """One network's delivery, without the network column."""
    t = Tables(spark, tables_dir)
    return plan.telemetry_feed_network(t.measure, t.points, t.equipment, t.registry, network, start,
                                       end, width)


def telemetry_backfill(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                       days: int = 30, width="2 minutes") -> DataFrame:
    """The feed over a long range in gapless 30-day chunks, one pass."""
    t = Tables(spark, tables_dir)
    return plan.telemetry_backfill(t.measure, t.points, t.equipment, t.registry, start, end, days, width)


def telemetry_backfill_legacy_bounds(spark: SparkSession, tables_dir: str, start=P.EXPORT_START,
                                     end=P.EXPORT_END, days: int = 30,
                                     width="2 minutes") -> DataFrame:
    """The backfill with the original 29-day chunk bounds."""
    t = Tables(spark, tables_dir)
    return plan.telemetry_backfill(t.measure, t.points, t.equipment, t.registry, start, end, days,
                                   width, gapless=False)


def feed_delivery_summary(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                          width="2 minutes") -> DataFrame:
    """Reconcile what the feed delivers, per network and calendar day of the buckets.

    ``rows`` feed rows, ``sensors`` distinct sensors, ``null_values`` rows whose
    bucket held only NULL readings, and the first and last bucket of the day:
    the daily view of the "no data" check a delivery runs before sending.
    """
    from pyspark.sql import functions as F

    feed = telemetry_feed(spark, tables_dir, start, end, width)
    return feed.groupBy("type", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("sensors"),
        F.count_if(F.col("Value").isNull()).alias("null_values"),
        F.min("timestamp").alias("first_bucket"), F.max("timestamp").alias("last_bucket"))
