"""Rules that turn the hand-kept registry into export targets, and checks on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.functions import NETWORKS, point_id_from_tag, sensor_label


def resolve_point_ids(registry: DataFrame) -> DataFrame:
    """Registry rows with ``point_id``: the tag without every ``SEN_``, read as an integer, else NULL."""
    return registry.withColumn("point_id", point_id_from_tag("Sensor"))


def network_rows(registry: DataFrame, networks: Sequence[str] = NETWORKS) -> DataFrame:
    """Registry rows of the exported networks; ``type`` must match exactly (case and spaces matter)."""
    return registry.where(F.col("type").isin(*networks))


def split_by_network(registry: DataFrame, networks: Sequence[str] = NETWORKS) -> DataFrame:
    """Distinct ``(type, Sensor)`` pairs per network, tags as stored."""
    return network_rows(registry, networks).select("type", "Sensor").distinct()


def registered_points(registry: DataFrame, networks: Sequence[str] = NETWORKS) -> DataFrame:
    """Distinct ``(type, point_id)`` export targets; tags that name no point are left out.

    A sensor listed twice in a network is one target; listed in both networks
    it is two.
    """
    return (network_rows(registry, networks).select("type", point_id_from_tag("Sensor").alias("point_id"))
            .where(F.col("point_id").isNotNull()).distinct())


def select_registered(measure: DataFrame, registry: DataFrame, network: str | None = None,
                      networks: Sequence[str] = NETWORKS) -> DataFrame:
    """Readings of registered sensors, one row per reading and network it is registered in.

    With ``network`` only that network is kept and the result is a semi-join
    (no ``type`` column is needed to route it). The targets are broadcast when
    the registry, which bounds them, is small enough.
    """
    from hydrofeed.operators.sizing import fits_broadcast

    small = fits_broadcast(registry)
    targets = registered_points(registry, networks)
    if network is not None:
        ids = targets.where(F.col("type") == network).select(F.col("point_id").alias("pointconfig_id"))
        return measure.join(F.broadcast(ids) if small else ids, "pointconfig_id", "left_semi")
    targets = targets.select("type", F.col("point_id").alias("pointconfig_id"))
    targets = F.broadcast(targets) if small else targets
    return measure.join(targets, "pointconfig_id", "inner").select("type", *measure.columns)


def label_sensors(points: DataFrame) -> DataFrame:
    """Export tag of every configured point: ``SEN_`` plus its id."""
    return points.select(F.col("id").alias("point_id"), sensor_label("id").alias("sensor"))


def audit_registry(registry: DataFrame, points: DataFrame, measure: DataFrame, since) -> DataFrame:
    """Checklist per distinct tag: does it name a point, does the point exist, is it collecting?

    ``status`` is ``bad_id`` (tag names no id), ``unknown`` (no such point),
    ``silent`` (no reading at or after ``since``) or ``active``. ``last_ts`` is
    the point's latest reading time over all readings. Readings are reduced
    to one row per point before they meet the registry.
    """
    from hydrofeed.functions import ntz_literal
    from hydrofeed.operators.filters import as_datetime

    since_ts = ntz_literal(as_datetime(since))
    tags = registry.select("Sensor").distinct().withColumn("point_id", point_id_from_tag("Sensor"))
    known = points.select(F.col("id").alias("point_id"), F.lit(True).alias("_known")).distinct()
    latest = (measure.groupBy(F.col("pointconfig_id").alias("point_id"))
              .agg(F.max("measure_datetime").alias("last_ts")))
    joined = tags.join(known, "point_id", "left").join(latest, "point_id", "left")
    status = (F.when(F.col("point_id").isNull(), "bad_id")
              .when(F.col("_known").isNull(), "unknown")
              .when(F.col("last_ts").isNull() | (F.col("last_ts") < since_ts), "silent")
              .otherwise("active"))
    return joined.select("Sensor", "point_id", status.alias("status"), "last_ts")


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Points filed under more than one network or more than one subnet."""
    resolved = resolve_point_ids(registry).where(F.col("point_id").isNotNull())
    grouped = resolved.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("type")).alias("types"),
        F.array_sort(F.collect_set("Subnet")).alias("subnets"))
    return grouped.where((F.size("types") > 1) | (F.size("subnets") > 1))


def registry_summary(registry: DataFrame, networks: Sequence[str] = NETWORKS) -> DataFrame:
    """Rows, distinct sensors, resolvable points and subnets of each network (zeros when empty)."""
    spark = registry.sparkSession
    wanted = spark.createDataFrame([(n,) for n in networks], "type string")
    counts = (network_rows(registry, networks).groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Sensor").alias("sensors"),
        F.count_distinct(point_id_from_tag("Sensor")).alias("points"),
        F.count_distinct("Subnet").alias("subnets")))
    return wanted.join(counts, "type", "left").select(
        "type", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                  for c in ("rows", "sensors", "points", "subnets")])
