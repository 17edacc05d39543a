"""File names of deliveries.

Telemetry: ``<network>-<source>_<yyyyMMddHHmmss>.zip`` holding
``<source>_<yyyyMMddHHmmss>.csv``, stamped with the run instant (or the chunk
start in a backfill), so names are reproducible. Consumption:
``<source>_<yyyy_MM_dd>.zip`` holding ``<source>_<yyyy_MM_dd>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TELEMETRY_HEADER = ("name", "timestamp", "Value")
CONSUMPTION_HEADER = ("datetime", "tag", "value", "profit", "connections")


def telemetry_stamp(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMddHHmmss")


def telemetry_member(source: str, stamp: Column) -> Column:
    return F.concat(F.lit(f"{source}_"), stamp, F.lit(".csv"))


def telemetry_zip(network: Column, source: str, stamp: Column) -> Column:
    return F.concat(network, F.lit(f"-{source}_"), stamp, F.lit(".zip"))


def consumption_stem(source: str, period: Column) -> Column:
    return F.concat(F.lit(f"{source}_"), F.date_format(period, "yyyy_MM_dd"))
