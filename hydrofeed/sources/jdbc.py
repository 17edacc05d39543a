"""Parallel reads from the telemetry database or the warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrofeed.sources.tables import MEASURE_SCHEMA, enforce_schema


def scan_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 1, fetch_size: int = 10_000,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table over JDBC, split into ``num_partitions`` ranges of ``partition_column``.

    Filters and column selections applied afterwards are pushed into the
    database query. Timestamps without zone arrive as ``timestamp_ntz``.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size).option("preferTimestampNTZ", True))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned reads need lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def scan_measure_jdbc(spark: SparkSession, url: str, table: str = "public.measure", *,
                      lower_bound: int, upper_bound: int, num_partitions: int,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """The readings table over JDBC, split on ``pointconfig_id``, with its declared schema."""
    df = scan_jdbc(spark, url, table, partition_column="pointconfig_id", lower_bound=lower_bound,
                   upper_bound=upper_bound, num_partitions=num_partitions, properties=properties)
    return enforce_schema(df, MEASURE_SCHEMA, required=["pointconfig_id", "measure_datetime",
                                                        "calculated_measure"])
