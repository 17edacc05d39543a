"""The readings table read with its declared schema, laid out in ranges of point id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrofeed.sources.tables import MEASURE_SCHEMA, enforce_schema


def scan_measure_ranges(spark: SparkSession, path: str, ranges: int) -> DataFrame:
    """Every reading once, in ``ranges`` partitions each holding a range of ``pointconfig_id``.

    The declared schema is checked against the file schema before any row is
    read. Range bounds come from a sample, as for a range-partitioned sort, on
    point id and then reading time: each range covers a contiguous stretch of
    point ids, and a point holding a large share of the rows is split over
    several consecutive ranges instead of landing in one. For a database
    source use :func:`hydrofeed.sources.jdbc.scan_measure_jdbc`, which splits
    the read itself into id ranges.
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    df = enforce_schema(spark.read.parquet(path), MEASURE_SCHEMA)
    return df.repartitionByRange(ranges, "pointconfig_id", "measure_datetime")
