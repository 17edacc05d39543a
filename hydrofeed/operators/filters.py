"""Row filters on the readings table: time ranges, lookbacks, assets, clamping."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.functions import clamp_negative as clamp_expr
from hydrofeed.functions import ntz_literal

TimeLike = str | _dt.datetime


def as_datetime(value: TimeLike) -> _dt.datetime:
    return value if isinstance(value, _dt.datetime) else _dt.datetime.fromisoformat(str(value))


def filter_time_range(measure: DataFrame, start: TimeLike, end: TimeLike,
                      column: str = "measure_datetime") -> DataFrame:
    """Readings with ``start <= column <= end``, both ends included.

    The predicate is on the raw timestamp, so it reaches the Parquet scan as a
    pushed filter and prunes row groups. Readings that carry the ``day`` they were
    landed under are filtered by it too, so other days' files aren't even listed.
    """
    start, end = as_datetime(start), as_datetime(end)
    if column == "measure_datetime" and "day" in measure.columns:
        measure = measure.where(F.col("day").between(F.lit(start.date()), F.lit(end.date())))
    return measure.where(F.col(column).between(ntz_literal(start), ntz_literal(end)))


def lookback_bounds(as_of: TimeLike, hours: float = 2) -> tuple[_dt.datetime, _dt.datetime]:
    """Range a polling run selects: ``as_of - hours`` cut to whole seconds, up to ``as_of`` unchanged."""
    end = as_datetime(as_of)
    start = (end - _dt.timedelta(hours=hours)).replace(microsecond=0)
    return start, end


def filter_lookback(measure: DataFrame, as_of: TimeLike, hours: float = 2) -> DataFrame:
    """Readings of the last ``hours`` before ``as_of``, as one polling run selects them."""
    start, end = lookback_bounds(as_of, hours)
    return filter_time_range(measure, start, end)


def filter_received_by(measure: DataFrame, as_of: TimeLike) -> DataFrame:
    """Readings that had reached the database by ``as_of``."""
    return measure.where(F.col("received_at") <= ntz_literal(as_datetime(as_of)))


def clamp_negative(measure: DataFrame, column: str = "calculated_measure") -> DataFrame:
    """Negative readings become 0 and still count; NULL stays NULL."""
    return measure.withColumn(column, clamp_expr(column))


def _id_frame(ids: Iterable[int] | DataFrame, spark, name: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias(name))
    return spark.createDataFrame([(int(i),) for i in ids], f"{name} long")


def filter_assets(measure: DataFrame, points: DataFrame | None = None, *,
                  equipment_ids: Iterable[int] | DataFrame | None = None,
                  point_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Readings of chosen equipment, or of chosen points.

    With ``equipment_ids`` a reading is kept when its point is configured on one
    of them. With ``point_ids`` it is kept when its point id is listed, whether
    configured or not. Lists may be Python iterables or one-column DataFrames;
    both become semi-joins, so columns and repeats are unchanged.
    """
    if (equipment_ids is None) == (point_ids is None):
        raise ValueError("give exactly one of equipment_ids or point_ids")
    spark = measure.sparkSession
    if point_ids is not None:
        ids = _id_frame(point_ids, spark, "pointconfig_id").distinct()
        return measure.join(ids, "pointconfig_id", "left_semi")
    if points is None:
        raise ValueError("equipment_ids needs the points table")
    equipment = _id_frame(equipment_ids, spark, "equipmentinstallation_id").distinct()
    chosen = (points.select(F.col("id").alias("pointconfig_id"), "equipmentinstallation_id")
              .join(equipment, "equipmentinstallation_id", "left_semi").select("pointconfig_id"))
    return measure.join(chosen, "pointconfig_id", "left_semi")
