"""Reports that lead to action: corrections, registry changes, odd hours, sub-network coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrofeed.jobs import params as P
from hydrofeed.jobs.tables import Tables
from hydrofeed.plans import anomalies, history, replay, subnets
from hydrofeed.plans.deliveries import deliver_run
from hydrofeed.sinks.storage import scratch_path


def _delivered(rows: DataFrame, name: str, as_of, source: str, target: str | None) -> DataFrame:
    """Deliver ``rows`` as one archive per network, by time, and return them; they are worked out once."""
    spark = rows.sparkSession
    kept = scratch_path(spark, name)
    rows.write.parquet(kept)
    rows = spark.read.schema(rows.schema).parquet(kept)
    deliver_run(rows, target or scratch_path(spark, f"{name}-archives"), as_of, source)
    return rows


def feed_corrections(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                     source="CORRECTION", target: str | None = None) -> DataFrame:
    """Deliver the right value of every bucket that the polling runs never sent or last sent with another value."""
    t = Tables(spark, tables_dir)
    rows = replay.feed_corrections(t.measure, t.points, t.equipment, t.registry, start, end)
    return _delivered(rows, "corrections", end, source, target)


def registry_gap_backfill(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                          source="BACKFILL", target: str | None = None) -> DataFrame:
    """Deliver the history of sensors that the export missed while no registry in force listed them."""
    t = Tables(spark, tables_dir)
    rows = history.gap_backfill(t.versions, t.measure, t.points, t.equipment, start, end)
    return _delivered(rows, "gap-backfill", end, source, target)


def registry_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors that entered or left the export with each registry version, and whether readings followed."""
    t = Tables(spark, tables_dir)
    return history.registry_changes(t.versions, t.measure)


def sensor_hour_anomalies(spark: SparkSession, tables_dir: str, start=P.ANOMALY_START, end=P.EXPORT_END,
                          k=P.ANOMALY_DEVIATIONS) -> DataFrame:
    """Hours in which a sensor's level departs from its usual one at that weekday and hour."""
    t = Tables(spark, tables_dir)
    return anomalies.hour_anomalies(t.measure, t.points, t.equipment, t.registry, start, end, k)


def coverage_by_subnet(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END) -> DataFrame:
    """How many filed sensors of each subnet sent readings in the range, and which were silent."""
    t = Tables(spark, tables_dir)
    return subnets.coverage_by_subnet(t.measure, t.points, t.equipment, t.registry, start, end)


def subnet_consumption_coverage(spark: SparkSession, tables_dir: str, first_day=P.EXPORT_START[:10], last_day=P.EXPORT_END[:10]) -> DataFrame:
    """Each sub-network's metered consumption beside its reporting sensors, day by day."""
    t = Tables(spark, tables_dir)
    return subnets.consumption_coverage(t.mart, t.measure, t.points, t.equipment, t.registry, first_day, last_day)


def subnet_loss_trend(spark: SparkSession, tables_dir: str, word=P.FLOW_WORD) -> DataFrame:
    """Each sub-network's measured flow against its metered consumption, month by month."""
    t = Tables(spark, tables_dir)
    return subnets.loss_trend(t.measure, t.points, t.equipment, t.registry, t.mart, word)
