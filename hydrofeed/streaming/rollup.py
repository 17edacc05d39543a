"""Streaming forms of the rollup and coverage.

Every micro-batch adds its own sums and counts of the buckets it touches to a table of
partial statistics, and a bucket's mean is that of all its partials. Nothing is dropped because
newer readings came first, whatever order a source hands them over in, and no state grows with the
stream: a revision reads only the days of the batch that caused it.

Lateness is a property of the reading, not of what came before it: a reading counts
when its own time and its arrival differ by at most the bound, and
:func:`late_readings` has all others. The two together hold every reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydrofeed.functions import clamp_negative, mean_of, time_bucket, width_micros
from hydrofeed.operators.joins import equipped_points
from hydrofeed.operators.sizing import partitions_for

PARTIAL_SCHEMA = ("pointconfig_id bigint, bucket timestamp_ntz, n bigint, total double, last_received timestamp_ntz, "
                  "day date, batch bigint")
BUCKET = ("pointconfig_id", "bucket")
#: Most files into which a batch's partials of one day are dealt.
FILES_A_DAY = 8


def is_punctual(lateness) -> Column:
    """Whether a reading arrived within ``lateness`` of its own time; false if either time is missing."""
    gap = F.timestamp_diff("MICROSECOND", F.col("measure_datetime"), F.col("received_at"))
    return F.coalesce(F.abs(gap) <= width_micros(lateness), F.lit(False))


def late_readings(readings: DataFrame, lateness="2 hours") -> DataFrame:
    """The readings that the streaming rollup leaves out, from a table or a stream."""
    return readings.where(~is_punctual(lateness))


def add_partials(batch: DataFrame, batch_id: int, points: DataFrame, equipment: DataFrame, store: str,
                 width="2 minutes", lateness="2 hours") -> None:
    """Add a micro-batch's ``n``, ``total`` and ``last_received`` per point and bucket to ``store``.

    Only points configured on existing equipment count, and only readings that arrived within
    ``lateness`` of their own time. A batch that runs again replaces its own partials.
    """
    equipped = equipped_points(points, equipment).select("pointconfig_id")
    tasks = partitions_for(batch, fewest=1)
    shares = max(tasks, batch.sparkSession.sparkContext.defaultParallelism)
    readings = batch.where(is_punctual(lateness)).select(
        "pointconfig_id", time_bucket("measure_datetime", width).alias("bucket"), clamp_negative("calculated_measure").alias("value"), "received_at")
    stats = (readings.repartition(shares, *BUCKET).groupBy(*BUCKET)
             .agg(F.count("value").alias("n"), F.sum("value").alias("total"), F.max("received_at").alias("last_received"))
             .join(equipped, "pointconfig_id", "left_semi"))
    dated = stats.withColumns({"day": F.to_date("bucket"), "batch": F.lit(batch_id).cast("long")})
    # A day's partials go to one file, or to a few if the batch is large, so that no task grows with it.
    share = F.pmod("pointconfig_id", F.lit(min(tasks, FILES_A_DAY)))
    (dated.repartition(shares, "day", share).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(store))


def _merged(partials: DataFrame, *further: Column) -> DataFrame:
    """The statistics of each bucket over its partials, dealt to as many tasks as keep the buckets of one few."""
    return partials.repartition(partitions_for(partials), *BUCKET).groupBy(*BUCKET).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("last_received").alias("last_received"), *further)


def revised_buckets(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """``pointconfig_id, bucket, n, total, last_received`` of the buckets that a micro-batch touched, over all batches so far."""
    partials = spark.read.schema(PARTIAL_SCHEMA).parquet(store)
    own = F.col("batch") == batch_id
    days = [r.day for r in partials.where(own).select("day").distinct().collect()]
    return _merged(partials.where(F.col("day").isin(days)), F.bool_or(own).alias("touched")).where("touched").drop("touched")


def stream_bucket_avg(readings: DataFrame, points: DataFrame, equipment: DataFrame, store: str, checkpoint: str,
                      width="2 minutes", lateness="2 hours", trigger: dict | None = None) -> StreamingQuery:
    """Start the rollup of a readings stream into ``store``; :func:`current_means` reads it at any time."""
    def add(batch: DataFrame, batch_id: int) -> None:
        add_partials(batch, batch_id, points, equipment, store, width, lateness)

    return (readings.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 minutes"}))
            .foreachBatch(add).start())


def current_means(spark: SparkSession, store: str) -> DataFrame:
    """``point_id, bucket, n, mean`` of every bucket, as the readings received so far give it."""
    return _merged(spark.read.schema(PARTIAL_SCHEMA).parquet(store)).select(
        F.col("pointconfig_id").alias("point_id"), "bucket", "n", mean_of(F.col("total"), F.col("n")).alias("mean"))


def stream_point_coverage(readings: DataFrame, points: DataFrame, equipment: DataFrame) -> DataFrame:
    """First and last reading time per equipment and point, over everything that arrives.

    No watermark: nothing is dropped as late, and state is one row per
    configured point.
    """
    equipped = equipped_points(points, equipment)
    joined = readings.join(equipped, "pointconfig_id", "inner")
    return (joined.groupBy("equipmentinstallation_id", "equipment_name", "pointconfig_id", "point_name")
            .agg(F.min("measure_datetime").alias("first_ts"), F.max("measure_datetime").alias("last_ts"))
            .select(F.col("equipmentinstallation_id").alias("equipment_id"), "equipment_name",
                    F.col("pointconfig_id").alias("point_id"), "point_name", "first_ts", "last_ts"))
