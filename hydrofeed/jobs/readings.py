"""Jobs on the readings table: filters, joins, buckets, rollups, coverage, ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.functions import time_bucket as bucket_expr
from hydrofeed.jobs import params as P
from hydrofeed.jobs.tables import Tables
from hydrofeed.operators import filters, joins, ordering, rollup
from hydrofeed.operators.chunks import assign_chunks as chunk_readings
from hydrofeed.operators.registry import label_sensors as label_points
from hydrofeed.operators.registry import select_registered as registered_readings
from hydrofeed.plans.telemetry import telemetry_feed


def registry_equipment(registry: DataFrame) -> DataFrame:
    """Equipment ids the registry files sensors under: ``SUB_<id>`` subnets."""
    ids = F.regexp_extract(F.col("Subnet"), r"^SUB_(\d+)$", 1)
    return (registry.select(F.when(ids != "", ids).try_cast("long").alias("equipmentinstallation_id"))
            .where(F.col("equipmentinstallation_id").isNotNull()).distinct())


def filter_time_range(spark: SparkSession, tables_dir: str, start=P.EXPORT_START,
                      end=P.EXPORT_END) -> DataFrame:
    """Readings of ``[start, end]``, both ends included."""
    return filters.filter_time_range(Tables(spark, tables_dir).measure, start, end)


def filter_lookback(spark: SparkSession, tables_dir: str, as_of=P.RUN_AS_OF, hours: float = 2) -> DataFrame:
    """Readings of the last ``hours`` before ``as_of``."""
    return filters.filter_lookback(Tables(spark, tables_dir).measure, as_of, hours)


def clamp_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with negatives counted as 0."""
    return filters.clamp_negative(Tables(spark, tables_dir).measure)


def filter_assets(spark: SparkSession, tables_dir: str, equipment_ids=None, point_ids=None) -> DataFrame:
    """Readings of chosen equipment (default: the equipment the registry files sensors under)
    or of chosen points."""
    t = Tables(spark, tables_dir)
    if point_ids is not None:
        return filters.filter_assets(t.measure, point_ids=point_ids)
    chosen = registry_equipment(t.registry) if equipment_ids is None else equipment_ids
    return filters.filter_assets(t.measure, t.points, equipment_ids=chosen)


def join_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return joins.join_points(t.measure, t.points)


def join_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return joins.join_equipment(t.measure, t.points, t.equipment)


def select_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of registered sensors, once per network they are registered in."""
    t = Tables(spark, tables_dir)
    return registered_readings(t.measure, t.registry)


def label_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_points(Tables(spark, tables_dir).points)


def time_bucket(spark: SparkSession, tables_dir: str, width="7 minutes") -> DataFrame:
    """Every reading with its fixed-width bucket counted from Monday 2000-01-03."""
    measure = Tables(spark, tables_dir).measure
    return measure.withColumn("bucket", bucket_expr("measure_datetime", width))


def assign_chunks(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                  days: int = 30) -> DataFrame:
    """Readings of the backfill range labelled with their gapless chunk."""
    return chunk_readings(Tables(spark, tables_dir).measure, start, end, days)


def _counted(t: Tables, start, end) -> DataFrame:
    readings = filters.filter_time_range(t.measure, start, end)
    return joins.join_equipment(readings, t.points, t.equipment)


def bucket_stats(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                 width="2 minutes") -> DataFrame:
    """Mergeable partials per point and bucket: count and clamped total."""
    counted = _counted(Tables(spark, tables_dir), start, end)
    stats = rollup.bucket_stats(counted, width, keys=("pointconfig_id", "equipment_name",
                                                      "equipmentinstallation_id"))
    return stats.select(F.col("pointconfig_id").alias("point_id"), "equipment_name",
                        "equipmentinstallation_id", "bucket", "n",
                        "total")


def merge_stats(spark: SparkSession, tables_dir: str, width="2 minutes") -> DataFrame:
    """Partials computed separately per arrival day, merged into count-weighted means."""
    t = Tables(spark, tables_dir)
    counted = joins.join_equipment(t.measure, t.points, t.equipment).withColumn(
        "arrival_day", F.to_date("received_at"))
    partials = rollup.bucket_stats(counted, width, keys=("pointconfig_id", "arrival_day"))
    merged = rollup.merge_stats(partials, ["pointconfig_id", "bucket"])
    return merged.select(F.col("pointconfig_id").alias("point_id"), "bucket", "n", "mean")


def point_coverage(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END) -> DataFrame:
    """First and last reading per configured point on existing equipment within the range."""
    t = Tables(spark, tables_dir)
    readings = filters.filter_time_range(t.measure, start, end)
    return rollup.point_coverage(readings, joins.equipped_points(t.points, t.equipment))


def point_coverage_report(spark: SparkSession, tables_dir: str, equipment_ids=None,
                          since=P.COVERAGE_SINCE, as_of=P.EXPORT_END) -> DataFrame:
    """The is-it-collecting report for chosen equipment, ordered by point name (NULLs last).

    Without ``equipment_ids`` it covers the equipment the registry files sensors under.
    """
    t = Tables(spark, tables_dir)
    chosen = registry_equipment(t.registry) if equipment_ids is None else equipment_ids
    readings = filters.filter_assets(filters.filter_time_range(t.measure, since, as_of), t.points,
                                     equipment_ids=chosen)
    coverage = rollup.point_coverage(readings, joins.equipped_points(t.points, t.equipment))
    return coverage.orderBy(F.asc_nulls_last("point_name"), "point_id", "equipment_id")


def order_coverage(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END) -> DataFrame:
    """Coverage rows numbered by point name as the report lists them."""
    return ordering.order_coverage(point_coverage(spark, tables_dir, start, end))


def order_feed(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
               width="2 minutes") -> DataFrame:
    """Each network's feed numbered in delivery order."""
    t = Tables(spark, tables_dir)
    return ordering.order_feed(telemetry_feed(t.measure, t.points, t.equipment, t.registry, start, end, width))


def measure_scan(spark: SparkSession, tables_dir: str, ranges: int = 8) -> DataFrame:
    """The whole readings table laid out in ``ranges`` ranges of point id, declared schema enforced."""
    from hydrofeed.sources.scan import scan_measure_ranges

    return scan_measure_ranges(spark, f"{tables_dir.rstrip('/')}/measure_raw.parquet", ranges)

