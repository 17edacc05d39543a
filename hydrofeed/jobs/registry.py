"""Jobs on the sensor registry: loading, splitting, tag resolution and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.jobs import params as P
from hydrofeed.jobs.tables import Tables
from hydrofeed.operators import registry as reg
from hydrofeed.operators.filters import filter_time_range
from hydrofeed.sources.registry import check_registry


def registry_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry as stored, with its required columns checked by name."""
    return check_registry(spark.read.parquet(f"{tables_dir.rstrip('/')}/sensor_registry.parquet"))


def split_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.split_by_network(Tables(spark, tables_dir).registry)


def resolve_point_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.resolve_point_ids(Tables(spark, tables_dir).registry)


def registry_audit(spark: SparkSession, tables_dir: str, since=P.AUDIT_SINCE) -> DataFrame:
    """Per distinct tag: ``bad_id``, ``unknown``, ``silent`` or ``active``, with the last reading time."""
    t = Tables(spark, tables_dir)
    return reg.audit_registry(t.registry, t.points, t.measure, since)


def registry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.registry_conflicts(Tables(spark, tables_dir).registry)


def registry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.registry_summary(Tables(spark, tables_dir).registry)


def unregistered_active_points(spark: SparkSession, tables_dir: str, start=P.EXPORT_START,
                               end=P.EXPORT_END) -> DataFrame:
    """Configured points reporting in the range that no network exports."""
    t = Tables(spark, tables_dir)
    registered = reg.registered_points(t.registry).select(F.col("point_id").alias("pointconfig_id")).distinct()
    activity = (filter_time_range(t.measure, start, end).groupBy("pointconfig_id")
                .agg(F.count(F.lit(1)).alias("readings"), F.max("measure_datetime").alias("last_ts")))
    points = t.points.select(F.col("id").alias("pointconfig_id"), F.col("name").alias("point_name"))
    return (points.join(registered, "pointconfig_id", "left_anti").join(activity, "pointconfig_id", "inner")
            .select(F.col("pointconfig_id").alias("point_id"), "point_name", "readings", "last_ts"))
