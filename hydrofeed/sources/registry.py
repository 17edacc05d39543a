"""The hand-kept sensor registry: a delimited text file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.sources.tables import SchemaError

REQUIRED_REGISTRY_COLUMNS = ("type", "Sensor")
_BOM = "﻿"


def check_registry(df: DataFrame) -> DataFrame:
    """Keep ``type``, ``Subnet`` and ``Sensor`` by name, all as text.

    A byte-order mark before the first header name is not part of the name.
    Fails naming ``Sensor`` or ``type`` when either is absent; a missing
    ``Subnet`` reads as NULL.
    """
    renamed = {c: c.lstrip(_BOM) for c in df.columns}
    if any(k != v for k, v in renamed.items()):
        df = df.select(*[F.col(f"`{k}`").alias(v) for k, v in renamed.items()])
    for name in REQUIRED_REGISTRY_COLUMNS:
        if name not in df.columns:
            raise SchemaError(f"registry has no {name!r} column (columns: {', '.join(df.columns)})")
    subnet = F.col("Subnet").cast("string") if "Subnet" in df.columns else F.lit(None).cast("string")
    return df.select(F.col("type").cast("string").alias("type"), subnet.alias("Subnet"),
                     F.col("Sensor").cast("string").alias("Sensor"))


def read_registry(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """Read a delimited registry file (or folder of files) with a header row.

    Columns are bound by header name, never by position, and every value is
    kept as text exactly as written: no trimming, no case change.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("inferSchema", False).option("mode", "FAILFAST").csv(path))
    return check_registry(df)


def registry_fallback(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """The primary registry when it has at least one row, else the fallback.

    The two are never merged. Emptiness is checked with a one-row probe, so
    the primary is not scanned in full.
    """
    return fallback if primary.isEmpty() else primary
