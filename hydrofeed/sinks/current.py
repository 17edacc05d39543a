"""A table with one current reading per point and instant, corrected by every load."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.operators.sizing import partitions_for
from hydrofeed.sinks.ingest import with_day

CURRENT_SCHEMA = ("pointconfig_id bigint, measure_datetime timestamp_ntz, calculated_measure double, "
                  "received_at timestamp_ntz, first_received_at timestamp_ntz, day date")


def read_current(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CURRENT_SCHEMA).parquet(target)


def merge_current(readings: DataFrame, target: str) -> None:
    """Merge a load of readings into ``target``, which is partitioned by ``day``.

    The value that arrived last is current, even if it is NULL; of several that arrived together, the greatest,
    NaN above all numbers. ``first_received_at`` keeps the first arrival. Both are maxima and minima, so neither
    the order of the loads nor repeating one changes the result. Only days that the load holds readings of are rewritten.
    """
    spark = readings.sparkSession
    new = with_day(readings).withColumn("first_received_at", F.col("received_at"))
    days = [r.day for r in new.select("day").distinct().collect()]
    columns = [c.strip().split(" ")[0] for c in CURRENT_SCHEMA.split(",")]
    try:
        new = new.select(columns).union(read_current(spark, target).where(F.col("day").isin(days)))
    except AnalysisException as error:  # the first load makes the table
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    # One shuffle serves the merge and the files: ranges hold whole instants of a few days each.
    dealt = new.repartitionByRange(partitions_for(new), "day", "pointconfig_id", "measure_datetime")
    merged = dealt.groupBy("day", "pointconfig_id", "measure_datetime").agg(
        F.max(F.struct("received_at", "calculated_measure")).alias("last"), F.min("first_received_at").alias("first_received_at"))
    # Overwriting single days replaces them only once all new files are written, so they may be read until then.
    (merged.select("pointconfig_id", "measure_datetime", "last.calculated_measure", "last.received_at", "first_received_at", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target))
