"""Joins of readings to the asset hierarchy: reading -> point -> equipment.

Dimensions are joined to each other first and the fact table meets the
result once. The joined dimension is broadcast only after its bytes are
checked (:mod:`hydrofeed.operators.sizing`); beyond the limit Spark's sort-merge join is used, with skewed keys split by adaptive
skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.operators.sizing import broadcast_if_small


def point_attributes(points: DataFrame) -> DataFrame:
    return points.select(F.col("id").alias("pointconfig_id"), F.col("name").alias("point_name"),
                         "equipmentinstallation_id")


def equipped_points(points: DataFrame, equipment: DataFrame, checked: bool = True) -> DataFrame:
    """Points whose equipment exists: point id, point and equipment names and ids.

    A point with NULL or unknown equipment is absent. With ``checked`` the
    result is broadcast when it is small enough. Callers that join it
    further with other dimensions pass ``False`` and check there instead.
    """
    eq = equipment.select(F.col("id").alias("equipmentinstallation_id"), F.col("name").alias("equipment_name"))
    joined = point_attributes(points).join(eq, "equipmentinstallation_id", "inner").select(
        "pointconfig_id", "point_name", "equipmentinstallation_id", "equipment_name")
    return broadcast_if_small(joined) if checked else joined


def join_points(measure: DataFrame, points: DataFrame) -> DataFrame:
    """Attach ``point_name`` and ``equipmentinstallation_id``; readings of unknown points drop."""
    return measure.join(broadcast_if_small(point_attributes(points)), "pointconfig_id", "inner").select(
        *measure.columns, "point_name", "equipmentinstallation_id")


def join_equipment(measure: DataFrame, points: DataFrame, equipment: DataFrame) -> DataFrame:
    """Attach point and equipment; readings whose point has no existing equipment drop."""
    return measure.join(equipped_points(points, equipment), "pointconfig_id", "inner").select(
        *measure.columns, "point_name", "equipmentinstallation_id", "equipment_name")
