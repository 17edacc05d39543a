"""Continuous telemetry export and landing of a readings stream."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.functions import mean_of, ntz_literal, sensor_label
from hydrofeed.operators.registry import registered_points
from hydrofeed.sinks import archives, naming
from hydrofeed.sinks.ingest import measure_ingest
from hydrofeed.sinks.storage import filesystem, join_path
from hydrofeed.sources.tables import MEASURE_SCHEMA, enforce_schema
from hydrofeed.streaming.rollup import add_partials, revised_buckets

FEED_ARCHIVE_COLUMNS = naming.TELEMETRY_HEADER


def _batch_stamps(target: str):
    """Read and record the delivery stamp of each micro-batch next to the deliveries."""
    fs, base = filesystem(target)
    folder = join_path(base, "_batches")

    def path(batch_id: int) -> str:
        return join_path(folder, f"{batch_id:012d}.json")

    def read(batch_id: int):
        if batch_id < 0 or fs.get_file_info(path(batch_id)).type.name != "File":
            return None
        with fs.open_input_stream(path(batch_id)) as f:
            return dt.datetime.fromisoformat(json.loads(f.read().decode("utf-8"))["stamp"])

    def write(batch_id: int, stamp: dt.datetime) -> None:
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(path(batch_id) + ".part") as f:
            f.write(json.dumps({"stamp": stamp.isoformat()}).encode("utf-8"))
        fs.move(path(batch_id) + ".part", path(batch_id))

    return read, write


def export_batch_writer(registry_loader: Callable[[], DataFrame], target: str,
                        source: str) -> Callable[[DataFrame, int], None]:
    """Function of (revised buckets, batch id) delivering what a micro-batch revised.

    The registry is loaded afresh for every batch, so edits apply from the next
    batch on without restarting the stream. Each network with rows gets one
    archive named like a scheduled run, stamped with the latest arrival time
    the batch holds (to the second), and always at least a second after the
    previous batch's stamp, so no two batches share a name. The stamp is
    recorded per batch id: a re-run of the same batch writes the same names. A
    batch without rows passes the stamp before it on.
    """
    read_stamp, write_stamp = _batch_stamps(target)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        targets = registered_points(registry_loader()).select("type", F.col("point_id").alias("pointconfig_id"))
        rows = (batch.join(targets, "pointconfig_id", "inner")
                .select("type", sensor_label("pointconfig_id").alias("name"),
                        F.col("bucket").alias("timestamp"),
                        mean_of(F.col("total"), F.col("n")).alias("Value"),
                        "last_received"))
        rows = rows.persist()
        try:
            stamp = read_stamp(batch_id)
            if stamp is None:
                latest = rows.agg(F.max("last_received").alias("s")).first().s
                previous = read_stamp(batch_id - 1)
                if latest is None:
                    if previous is not None:
                        write_stamp(batch_id, previous)
                    return
                stamp = latest.replace(microsecond=0)
                if previous is not None and stamp <= previous:
                    stamp = previous + dt.timedelta(seconds=1)
                write_stamp(batch_id, stamp)
            label = naming.telemetry_stamp(ntz_literal(stamp))
            archives.write_archives(rows, target, naming.telemetry_zip(F.col("type"), source, label),
                                    naming.telemetry_member(source, label), columns=FEED_ARCHIVE_COLUMNS,
                                    order=("timestamp", "name"))
        finally:
            rows.unpersist()

    return deliver


def stream_telemetry_export(readings: DataFrame, points: DataFrame, equipment: DataFrame,
                            registry_loader: Callable[[], DataFrame] | str, target: str, checkpoint: str,
                            source: str, width="2 minutes", lateness="2 hours",
                            trigger: dict | None = None):
    """Start the export stream: one delivery per network and micro-batch, of all buckets that the batch revised.

    The partial sums of all batches are kept beside ``checkpoint``, in ``<checkpoint>-buckets``.

    ``registry_loader`` is a function returning the current registry, or the
    path of the delimited registry file, read again for every micro-batch.
    The trigger defaults to every 30 minutes.
    """
    if isinstance(registry_loader, str):
        from hydrofeed.sources.registry import read_registry

        path, spark = registry_loader, readings.sparkSession

        def registry_loader() -> DataFrame:
            return read_registry(spark, path)
    store, deliver = f"{checkpoint.rstrip('/')}-buckets", export_batch_writer(registry_loader, target, source)

    def revise(batch: DataFrame, batch_id: int) -> None:
        add_partials(batch, batch_id, points, equipment, store, width, lateness)
        deliver(revised_buckets(batch.sparkSession, store, batch_id), batch_id)

    return (readings.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 minutes"})).foreachBatch(revise).start())


def delivered_feed(spark: SparkSession, target: str) -> DataFrame:
    """Every delivered row with its network and delivery stamp, read back from the archives."""
    lines = archives.read_archives(spark, target, FEED_ARCHIVE_COLUMNS)
    parts = F.regexp_extract(F.col("path"), r"^([^-/]+)-.*_(\d{14})\.zip$", 0)
    return lines.where(parts != "").select(
        F.regexp_extract("path", r"^([^-/]+)-", 1).alias("type"), "name",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("Value").cast("double").alias("Value"),
        F.regexp_extract("path", r"_(\d{14})\.zip$", 1).alias("stamp"), F.col("path").alias("zip_name"))


def delivered_batches(spark: SparkSession, target: str) -> DataFrame:
    """``batch_id, type, name, timestamp, Value``: every delivered row with the micro-batch that delivered it."""
    stamps = spark.read.schema("stamp timestamp_ntz").json(join_path(target, "_batches"))
    # A batch without rows repeats the stamp before it, so the first batch with a stamp made the delivery.
    batches = stamps.groupBy(naming.telemetry_stamp(F.col("stamp")).alias("stamp")).agg(
        F.min(F.regexp_extract("_metadata.file_name", r"^(\d+)", 1).cast("long")).alias("batch_id"))
    return delivered_feed(spark, target).join(batches, "stamp").select("batch_id", "type", "name", "timestamp", "Value")


def latest_delivered(spark: SparkSession, target: str) -> DataFrame:
    """For each (type, name, timestamp) the value of the last delivery holding it."""
    rows = delivered_feed(spark, target)
    # No two deliveries of a network share a stamp. As a number it can be compared without sorting the rows.
    return rows.groupBy("type", "name", "timestamp").agg(F.max_by("Value", F.col("stamp").cast("long")).alias("Value"))


def stream_measure_ingest(readings: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Land a readings stream into the day-partitioned table ``target``, exactly once.

    Every micro-batch is a load of its own, named by the query and the batch. A batch
    that runs again after a failure replaces its own load, and nothing else in the
    table, whether a batch job or another stream landed it.
    """
    query_id: Future[str] = Future()  # known once the query has started

    def land(batch: DataFrame, batch_id: int) -> None:
        measure_ingest(batch, target, f"{query_id.result()}-{batch_id}")

    query = (enforce_schema(readings, MEASURE_SCHEMA).writeStream.option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"processingTime": "30 minutes"})).foreachBatch(land).start())
    query_id.set_result(query.id)
    return query
