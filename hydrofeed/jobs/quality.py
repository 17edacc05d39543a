"""Data-quality and health jobs on the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.jobs import params as P
from hydrofeed.jobs.tables import Tables
from hydrofeed.operators import approx, quality
from hydrofeed.operators.filters import filter_time_range
from hydrofeed.operators.joins import join_equipment
from hydrofeed.operators.stuck import stuck_periods
from hydrofeed.plans.telemetry import export_targets, targets_fit


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_readings(Tables(spark, tables_dir).measure)


def reading_time_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reading_time_faults(Tables(spark, tables_dir).measure)


def sensor_silence_gaps(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                        threshold=P.SILENCE_THRESHOLD) -> DataFrame:
    """Silences longer than ``threshold`` between consecutive readings of a point."""
    readings = filter_time_range(Tables(spark, tables_dir).measure, start, end)
    return quality.silence_gaps(readings, threshold)


def stuck_sensor_periods(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                         threshold=P.STUCK_THRESHOLD, fewest=P.STUCK_INSTANTS) -> DataFrame:
    """Periods in which a sensor kept sending one value, as a stuck transmitter does."""
    return stuck_periods(filter_time_range(Tables(spark, tables_dir).measure, start, end), threshold, fewest)


def missed_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings no 30-minute polling run exported because they arrived too late."""
    return quality.missed_late_readings(Tables(spark, tables_dir).measure)


def active_sensors_approx(spark: SparkSession, tables_dir: str, start=P.EXPORT_START,
                          end=P.EXPORT_END) -> DataFrame:
    """Estimated distinct reporting sensors per network and day, under the feed rule."""
    t = Tables(spark, tables_dir)
    targets = export_targets(t.points, t.equipment, t.registry)
    if targets_fit(t.registry):
        targets = F.broadcast(targets)
    readings = filter_time_range(t.measure, start, end).join(targets, "pointconfig_id", "inner")
    return approx.active_sensors(readings)


def reading_quantiles_approx(spark: SparkSession, tables_dir: str, start=P.EXPORT_START,
                             end=P.EXPORT_END) -> DataFrame:
    """Approximate daily median and 95th percentile of each point's clamped readings."""
    t = Tables(spark, tables_dir)
    readings = join_equipment(filter_time_range(t.measure, start, end), t.points, t.equipment)
    return approx.reading_quantiles(readings)


def arrival_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-delay distribution per point, to choose a streaming lateness bound."""
    return approx.arrival_delays(Tables(spark, tables_dir).measure)
