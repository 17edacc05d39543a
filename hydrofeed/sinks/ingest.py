"""Landing raw readings into a day-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.operators.sizing import partitions_for
from hydrofeed.sources.tables import MEASURE_SCHEMA, enforce_schema

LANDED_SCHEMA = ("pointconfig_id bigint, measure_datetime timestamp_ntz, calculated_measure double, "
                 "received_at timestamp_ntz, day date, load string")


def with_day(measure: DataFrame) -> DataFrame:
    """Declared columns plus ``day``, the date of the reading's own time (clock faults included)."""
    return enforce_schema(measure, MEASURE_SCHEMA).withColumn("day", F.to_date("measure_datetime"))


def measure_ingest(measure: DataFrame, target: str, load: str) -> None:
    """Write every reading into ``target``, partitioned by ``day`` and, below it, by ``load``.

    ``load`` names this delivery of readings; parts of one delivery are named ``<load>.<part>``. Landing the same delivery again replaces
    its own files; what other loads landed on the same days stays. A task sorts its rows by day before it writes
    them, so the readings are dealt out in ranges of bounded size: a hot day is spread over several tasks, and a
    large load makes few files for each day.
    """
    ranges = with_day(measure).repartitionByRange(partitions_for(measure, fewest=1), "day", "pointconfig_id", "measure_datetime", "received_at")
    landed = ranges.withColumn("load", F.lit(load))
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "load").parquet(target))


def read_landed(spark: SparkSession, target: str, loads: bool = False) -> DataFrame:
    """The landed readings with their ``day``; time filters on them read only the days they need.

    With ``loads`` each reading also names the ``load`` that brought it.
    """
    landed = spark.read.schema(LANDED_SCHEMA).parquet(target)
    return landed.withColumn("load", F.substring_index("load", ".", 1)) if loads else landed.drop("load")
