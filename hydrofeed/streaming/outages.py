"""Alarms for stations that stop sending.

Time is that of the newest arrival in the stream. Every micro-batch adds to a log the
alarms that it raises or closes, and keeps one row per station for the next batch: when it
was last heard of and whether its alarm is out. A batch that runs again starts from the same rows and
replaces what it wrote, so a restart neither loses an alarm nor raises it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydrofeed.functions import add_micros, ntz_literal, time_bucket, width_micros
from hydrofeed.operators.joins import equipped_points
from hydrofeed.operators.quality import silence_gaps
from hydrofeed.sinks.storage import join_path
from hydrofeed.streaming.sinks import latest_per_key, read_batch_log, start

ALARM_SCHEMA = "equipment_id bigint, equipment_name string, last_seen timestamp_ntz, raised_at timestamp_ntz, back_at timestamp_ntz"
HEARD_SCHEMA = "equipment_id bigint, seen_at timestamp_ntz, raised boolean"


def arrival_slices(batch: DataFrame, points: DataFrame, equipment: DataFrame, limit: int) -> DataFrame:
    """``equipment_id, slice, first, last``: first and last arrival of each station in slices of at most ``limit`` microseconds.

    No silence longer than that lies within a slice, so these times stand for all arrivals and few of them are
    shuffled. Readings of no station are there under NULL, as the newest arrival may be one of them.
    """
    stations = equipped_points(points, equipment).select("pointconfig_id", F.col("equipmentinstallation_id").alias("equipment_id"))
    slices = time_bucket("received_at", min(limit, width_micros("1 day"))).alias("slice")
    return (batch.join(stations, "pointconfig_id", "left").groupBy("equipment_id", slices)
            .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")))


def update_alarms(batch: DataFrame, batch_id: int, points: DataFrame, equipment: DataFrame, store: str, threshold="1 hour") -> None:
    """Add the alarms that a batch of readings raises or closes to ``store``. Batches come in order of arrival."""
    spark, limit = batch.sparkSession, width_micros(threshold)
    arrivals = arrival_slices(batch, points, equipment, limit).persist()
    now = arrivals.agg(F.max("last")).first()[0]
    heard = arrivals.where("equipment_id is not null").select("equipment_id", F.explode(F.array("first", "last")).alias("seen_at"), F.lit(False).alias("raised"))
    if batch_id > 0:
        heard = heard.union(spark.read.schema(HEARD_SCHEMA).parquet(join_path(store, "heard", f"batch_id={batch_id - 1}")))
    heard = heard.where("seen_at is not null")

    gaps = silence_gaps(heard.select(F.col("equipment_id").alias("pointconfig_id"), F.col("seen_at").alias("measure_datetime")), threshold)
    closed = gaps.select(F.col("pointconfig_id").alias("equipment_id"), F.col("gap_start").alias("last_seen"), F.col("gap_end").alias("back_at"))
    # Of two rows for one instant, the one whose alarm is out counts.
    last = heard.groupBy("equipment_id").agg(F.max(F.struct("seen_at", "raised")).alias("last")).select("equipment_id", "last.*")
    silent = F.lit(False) if now is None else F.timestamp_diff("MICROSECOND", F.col("seen_at"), ntz_literal(now)) > limit
    raised = last.where(silent & ~F.col("raised")).select("equipment_id", F.col("seen_at").alias("last_seen"), F.lit(None).cast("timestamp_ntz").alias("back_at"))
    named = closed.union(raised).join(equipment.select(F.col("id").alias("equipment_id"), F.col("name").alias("equipment_name")), "equipment_id")
    alarms = named.select("equipment_id", "equipment_name", "last_seen", add_micros(F.col("last_seen"), limit).alias("raised_at"), "back_at")
    alarms.write.mode("overwrite").parquet(join_path(store, "alarms", f"batch_id={batch_id}"))
    last.withColumn("raised", F.col("raised") | silent).write.mode("overwrite").parquet(join_path(store, "heard", f"batch_id={batch_id}"))
    arrivals.unpersist()


def stream_outages(readings: DataFrame, points: DataFrame, equipment: DataFrame, store: str, checkpoint: str,
                   threshold="1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Start watching a readings stream, a batch a minute by default; :func:`station_alarms` reads the alarms at any time."""
    def update(batch: DataFrame, batch_id: int) -> None:
        update_alarms(batch, batch_id, points, equipment, store, threshold)

    return start(readings, checkpoint, update, mode="append", trigger=trigger or {"processingTime": "1 minute"})


def station_alarms(spark: SparkSession, store: str) -> DataFrame:
    """``equipment_id, equipment_name, last_seen, raised_at, back_at``: every alarm so far, ``back_at`` NULL while it lasts."""
    return latest_per_key(read_batch_log(spark, join_path(store, "alarms"), ALARM_SCHEMA), ["equipment_id", "last_seen"])
