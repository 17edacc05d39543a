"""Readers for the tables the exports are built from.

Every reader declares the columns and types a job relies on and fails early,
naming the column, when the input does not have them. Later steps only take
DataFrames, so any source Spark can read works the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASURE_SCHEMA = T.StructType([
    T.StructField("pointconfig_id", T.LongType()),
    T.StructField("measure_datetime", T.TimestampNTZType()),
    T.StructField("calculated_measure", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

POINT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("equipmentinstallation_id", T.LongType()),
])

EQUIPMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("Subnet", T.StringType()),
    T.StructField("Sensor", T.StringType()),
])

VERSION_SCHEMA = T.StructType([T.StructField("published_at", T.TimestampNTZType()), *REGISTRY_SCHEMA.fields])

MART_SCHEMA = T.StructType([
    T.StructField("datetime", T.DateType()),
    T.StructField("tag", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("connections", T.LongType()),
    T.StructField("ref_date", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("period", T.StringType()),
])

SCHEMAS = {
    "measure_raw": MEASURE_SCHEMA,
    "pointconfig": POINT_SCHEMA,
    "equipmentinstallation": EQUIPMENT_SCHEMA,
    "sensor_registry": REGISTRY_SCHEMA,
    "registry_versions": VERSION_SCHEMA,
    "consumption_mart": MART_SCHEMA,
    "period_requests": REQUEST_SCHEMA,
}


class SchemaError(ValueError):
    """An input lacks a declared column or holds it with another type."""


def enforce_schema(df: DataFrame, schema: T.StructType, required: list[str] | None = None) -> DataFrame:
    """Select the declared columns by name, in declared order.

    Raises :class:`SchemaError` naming the first column that is missing or of
    another type. ``required`` limits the check to some columns; the others are
    then optional and dropped when absent.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    keep = []
    for field in schema.fields:
        if field.name not in present:
            if required is None or field.name in required:
                raise SchemaError(f"missing column {field.name!r} (expected {field.dataType.simpleString()})")
            continue
        if present[field.name] != field.dataType:
            raise SchemaError(
                f"column {field.name!r} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
        keep.append(field.name)
    return df.select(*keep)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder and check it against its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    return enforce_schema(df, SCHEMAS[name]) if name in SCHEMAS else df


def read_measure(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measure_raw")


def read_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pointconfig")


def read_equipment(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "equipmentinstallation")


def read_registry_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_registry")


def read_mart(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumption_mart")


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "period_requests")
