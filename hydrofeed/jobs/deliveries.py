"""Delivery jobs: files, archives, manifests, publication and the landed readings table.

Jobs that write take a ``target`` (or ``drop``) folder; without one they
write to a new folder under the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.jobs import params as P
from hydrofeed.jobs.tables import Tables
from hydrofeed.operators.chunks import chunk_plan
from hydrofeed.plans import consumption as consumption_plan
from hydrofeed.plans import deliveries
from hydrofeed.plans.telemetry import scheduled_run, telemetry_backfill, telemetry_feed
from hydrofeed.sinks import archives, delimited, ingest
from hydrofeed.sinks.naming import TELEMETRY_HEADER
from hydrofeed.sinks.storage import scratch_path, staging_folder


def telemetry_archive_rows(df: DataFrame) -> DataFrame:
    """Archive lines of telemetry deliveries, typed: ``zip_name, member_name, name, timestamp, Value``."""
    return df.select(F.col("path").alias("zip_name"), "member_name", "name",
                     F.to_timestamp_ntz("timestamp", F.lit("yyyy-MM-dd HH:mm:ss")).alias("timestamp"),
                     F.col("Value").cast("double").alias("Value"))


def write_delimited(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                    target: str | None = None) -> DataFrame:
    """Write each network's feed as one ``;`` file with a header; return the files parsed back."""
    t = Tables(spark, tables_dir)
    target = target or scratch_path(spark, "delimited")
    feed = telemetry_feed(t.measure, t.points, t.equipment, t.registry, start, end)
    delimited.write_delimited(feed, target)
    return delimited.feed_files(spark, target)


def write_archives(spark: SparkSession, tables_dir: str, as_of=P.RUN_AS_OF, source=P.TELEMETRY_SOURCE,
                   target: str | None = None) -> DataFrame:
    """Pack a polling run's deliveries as one ZIP per network; return the archives read back."""
    t = Tables(spark, tables_dir)
    target = target or scratch_path(spark, "archives")
    feed = scheduled_run(t.measure, t.points, t.equipment, t.registry, as_of)
    deliveries.deliver_run(feed, target, as_of, source)
    return telemetry_archive_rows(archives.read_archives(spark, target, TELEMETRY_HEADER))


def export_manifest(spark: SparkSession, tables_dir: str, start=P.EXPORT_START, end=P.EXPORT_END,
                    source=P.TELEMETRY_SOURCE) -> DataFrame:
    """File names and row count of every backfill delivery."""
    t = Tables(spark, tables_dir)
    backfill = telemetry_backfill(t.measure, t.points, t.equipment, t.registry, start, end)
    return deliveries.backfill_manifest(backfill, chunk_plan(start, end), source)


def empty_deliveries(spark: SparkSession, tables_dir: str, start=P.EXPORT_START,
                     end=P.EXPORT_END) -> DataFrame:
    """Backfill chunks and networks that had no rows."""
    t = Tables(spark, tables_dir)
    backfill = telemetry_backfill(t.measure, t.points, t.equipment, t.registry, start, end)
    return deliveries.empty_deliveries(backfill, chunk_plan(start, end))


def publish_exports(spark: SparkSession, tables_dir: str, as_of=P.RUN_AS_OF, source=P.TELEMETRY_SOURCE,
                    consumption_source=P.CONSUMPTION_SOURCE, prefix=P.CONSUMPTION_PREFIX,
                    drop: str | None = None) -> DataFrame:
    """Publish a day's deliveries to the drop and list it: ``path, rows``.

    The polling run at ``as_of`` and the regular consumption export at
    ``as_of`` are written to staging folders of this run, moved into the drop
    (telemetry at the root, consumption under ``prefix``) and the staging is
    removed.
    """
    t = Tables(spark, tables_dir)
    drop = drop or scratch_path(spark, "drop")
    feed = scheduled_run(t.measure, t.points, t.equipment, t.registry, as_of)
    period = consumption_plan.scheduled_period(as_of)
    snapshot = consumption_plan.consumption_snapshot(t.mart, period.strftime("%Y%m%d")).withColumn(
        "period_date", F.lit(period))
    with staging_folder(spark, "staging-telemetry") as telemetry_stage, \
            staging_folder(spark, "staging-consumption") as consumption_stage:
        deliveries.deliver_run(feed, telemetry_stage, as_of, source)
        deliveries.deliver_consumption(snapshot, consumption_stage, consumption_source)
        deliveries.publish({telemetry_stage: "", consumption_stage: prefix}, drop)
    return archives.archive_line_counts(spark, drop)


def measure_ingest(spark: SparkSession, tables_dir: str, target: str | None = None, load: str = "full") -> DataFrame:
    """Land the readings into a day-partitioned table; return the table read back."""
    target = target or scratch_path(spark, "landed")
    ingest.measure_ingest(Tables(spark, tables_dir).measure, target, load)
    return ingest.read_landed(spark, target)
