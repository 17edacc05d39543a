"""Approximate health views stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from hydrofeed.jobs import quality
from tests.conftest import data_root
from tests.helpers import duck_connection

FEED_TARGETS = """
WITH targets AS (
    SELECT DISTINCT type, TRY_CAST(replace(Sensor, 'SEN_', '') AS BIGINT) AS point_id
    FROM sensor_registry WHERE type IN ('AGUA', 'ESGOTO')
), equipped AS (
    SELECT p.id FROM pointconfig p JOIN equipmentinstallation e ON e.id = p.equipmentinstallation_id
)
"""
RANGE = "m.measure_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-16 00:00:00'"


def within_rank(values: list[float], q: float, got: float, slack: float) -> bool:
    """Is ``got`` a value whose rank among ``values`` lies within ``slack * n`` of ``q * n``?"""
    values = sorted(values)
    n = len(values)
    below = sum(1 for v in values if v < got)
    at_most = sum(1 for v in values if v <= got)
    return below - slack * n <= q * n <= at_most + slack * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_sensors(spark, scale):
    root = data_root() / scale
    exact = duck_connection(root).execute(FEED_TARGETS + f"""
        SELECT t.type, CAST(m.measure_datetime AS DATE) AS day, count(DISTINCT m.pointconfig_id) AS sensors
        FROM measure_raw m JOIN equipped q ON q.id = m.pointconfig_id JOIN targets t ON t.point_id = m.pointconfig_id
        WHERE {RANGE} GROUP BY 1, 2""").df()
    got = quality.active_sensors_approx(spark, str(root)).toPandas()
    exact["day"] = pd.to_datetime(exact["day"]).dt.strftime("%Y-%m-%d")
    got["day"] = pd.to_datetime(got["day"]).dt.strftime("%Y-%m-%d")
    merged = exact.merge(got, on=["type", "day"], how="outer", suffixes=("_exact", "_approx"), indicator=True)
    assert (merged["_merge"] == "both").all()
    allowed = (merged["sensors_exact"] * 0.05).apply(math.ceil)
    assert ((merged["sensors_exact"] - merged["sensors_approx"]).abs() <= allowed).all()


def test_reading_quantiles(spark):
    root = data_root() / "sf0.01"
    values = duck_connection(root).execute(f"""
        SELECT m.pointconfig_id AS point_id, CAST(m.measure_datetime AS DATE) AS day,
               CASE WHEN m.calculated_measure < 0 THEN 0.0 ELSE m.calculated_measure END AS v
        FROM measure_raw m JOIN pointconfig p ON p.id = m.pointconfig_id
        JOIN equipmentinstallation e ON e.id = p.equipmentinstallation_id
        WHERE {RANGE} AND m.calculated_measure IS NOT NULL""").df()
    values["day"] = pd.to_datetime(values["day"]).dt.strftime("%Y-%m-%d")
    groups = {k: g["v"].tolist() for k, g in values.groupby(["point_id", "day"])}
    got = quality.reading_quantiles_approx(spark, str(root)).toPandas()
    got["day"] = pd.to_datetime(got["day"]).dt.strftime("%Y-%m-%d")
    assert len(got) == len(groups)
    for row in got.itertuples():
        vals = groups[(row.point_id, row.day)]
        assert row.n == len(vals)
        assert within_rank(vals, 0.5, row.median, 0.01) and within_rank(vals, 0.95, row.p95, 0.01)


def test_arrival_delays(spark):
    root = data_root() / "sf0.01"
    delays = duck_connection(root).execute("""
        SELECT pointconfig_id, date_diff('microsecond', measure_datetime, received_at) / 1e6 AS d
        FROM measure_raw""").df()
    groups = {k: g["d"].tolist() for k, g in delays.groupby("pointconfig_id")}
    got = quality.arrival_delay_quantiles_approx(spark, str(root)).toPandas()
    assert len(got) == len(groups)
    for row in got.itertuples():
        vals = groups[row.pointconfig_id]
        assert row.rows == len(vals) and row.max_delay == max(vals)
        assert within_rank(vals, 0.5, row.p50, 0.01) and within_rank(vals, 0.99, row.p99, 0.01)
