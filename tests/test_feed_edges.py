"""Hand-computed answers for the feed: clamp, inclusive bounds, NULLs, orphans, network case."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

from hydrofeed.plans.deliveries import deliver_run, run_notices
from hydrofeed.plans.telemetry import telemetry_feed
from hydrofeed.operators.rollup import merge_stats

T0 = dt.datetime(2024, 1, 1)


def ts(minutes: int, seconds: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def edge_tables(spark):
    # Readings, points, equipment and registry rows are made up for the test.
    measure = spark.createDataFrame([
        (1, ts(0), -4.0, ts(1)), (1, ts(1), None, ts(2)), (1, ts(1, 59), 10.0, ts(3)),
        (1, ts(2), 3.0, ts(3)), (1, ts(6), 7.0, ts(7)), (1, ts(6, 1), 100.0, ts(7)),
        (2, ts(0, 30), None, ts(1)), (3, ts(0, 30), 1.0, ts(1)), (4, ts(0, 30), 1.0, ts(1)),
        (9, ts(0, 30), 1.0, ts(1)),
    ], "pointconfig_id long, measure_datetime timestamp_ntz, calculated_measure double, received_at timestamp_ntz")
    points = spark.createDataFrame([(1, "p1", 10), (2, "p2", 10), (4, "p4", 10), (3, "p3", 99)],
                                   "id long, name string, equipmentinstallation_id long")
    equipment = spark.createDataFrame([(10, "e10")], "id long, name string")
    registry = spark.createDataFrame([
        ("AGUA", "SUB_10", "SEN_1"), ("AGUA", "SUB_10", "SEN_1"), ("AGUA", "SUB_10", "SEN_3"),
        ("AGUA", "SUB_10", "SEN_9"), ("ESGOTO", "SUB_10", "SEN_2"), ("agua", "SUB_10", "SEN_4"),
    ], "type string, Subnet string, Sensor string")
    return measure, points, equipment, registry


def test_edge_feed(spark):
    measure, points, equipment, registry = edge_tables(spark)
    feed = telemetry_feed(measure, points, equipment, registry, ts(0), ts(6))
    rows = sorted(tuple(r) for r in feed.collect())
    assert rows == [
        ("AGUA", "SEN_1", ts(0), 5.0),
        ("AGUA", "SEN_1", ts(2), 3.0),
        ("AGUA", "SEN_1", ts(6), 7.0),
        ("ESGOTO", "SEN_2", ts(0), None),
    ]


def test_sewage_archive_bytes(spark, tmp_path: Path):
    measure, points, equipment, registry = edge_tables(spark)
    feed = telemetry_feed(measure, points, equipment, registry, ts(0), ts(6))
    target = str(tmp_path / "out")
    as_of = dt.datetime(2024, 1, 1, 2, 0)
    manifest = {r.zip_name: r.rows for r in deliver_run(feed, target, as_of, "SRC").collect()}
    assert manifest == {"AGUA-SRC_20240101020000.zip": 3, "ESGOTO-SRC_20240101020000.zip": 1}
    files = sorted(p.name for p in Path(target).iterdir() if not p.name.startswith("_"))
    assert files == ["AGUA-SRC_20240101020000.zip", "ESGOTO-SRC_20240101020000.zip"]
    with zipfile.ZipFile(Path(target) / "ESGOTO-SRC_20240101020000.zip") as zf:
        [info] = zf.infolist()
        assert info.filename == "SRC_20240101020000.csv"
        assert info.compress_type == zipfile.ZIP_DEFLATED
        assert zf.read(info) == b"name;timestamp;Value\r\nSEN_2;2024-01-01 00:00:00;\r\n"
    with zipfile.ZipFile(Path(target) / "AGUA-SRC_20240101020000.zip") as zf:
        text = io.TextIOWrapper(zf.open("SRC_20240101020000.csv"), newline="").read()
    assert text.split("\r\n")[1:4] == ["SEN_1;2024-01-01 00:00:00;5.0", "SEN_1;2024-01-01 00:02:00;3.0",
                                        "SEN_1;2024-01-01 00:06:00;7.0"]


def test_empty_network_still_delivers_the_other(spark, tmp_path: Path):
    measure, points, equipment, registry = edge_tables(spark)
    water_only = registry.where(F.col("type") == "AGUA")
    feed = telemetry_feed(measure, points, equipment, water_only, ts(0), ts(6))
    manifest = deliver_run(feed, str(tmp_path / "out"), ts(120), "SRC")
    notices = run_notices(spark, manifest, ts(120), "SRC").collect()
    assert [r.type for r in notices] == ["ESGOTO"]
    assert [r.zip_name for r in manifest.collect()] == ["AGUA-SRC_20240101020000.zip"]


def test_merge_is_count_weighted(spark):
    partials = spark.createDataFrame([(1, ts(0), 1, 10.0), (1, ts(0), 3, 6.0)],
                                     "p long, bucket timestamp_ntz, n long, total double")
    [row] = merge_stats(partials, ["p", "bucket"]).collect()
    assert row.n == 4 and row.mean == 4.0


def test_tiny_and_huge_readings_keep_their_values(spark):
    measure, points, equipment, registry = edge_tables(spark)
    odd = spark.createDataFrame([(1, ts(2, 10), 4e-7, ts(3)), (1, ts(6, 30), 1e13, ts(7)), (1, ts(6, 40), 3e13, ts(7))], measure.schema)
    only = telemetry_feed(odd, points, equipment, registry, ts(0), ts(6, 59)).where("type = 'AGUA' and name = 'SEN_1'").collect()
    assert {r.timestamp: r.Value for r in only} == {ts(2): 4e-7, ts(6): 2e13}


def test_nan_and_infinite_readings_propagate(spark):
    import math

    measure, points, equipment, registry = edge_tables(spark)
    odd = spark.createDataFrame([(1, ts(2, 10), float("nan"), ts(3)), (1, ts(6, 30), float("inf"), ts(7)),
                                 (1, ts(0, 5), float("-inf"), ts(1))], measure.schema)
    feed = telemetry_feed(measure.unionByName(odd), points, equipment, registry, ts(0), ts(6, 59))
    got = {(r.type, r.name, r.timestamp): r.Value for r in feed.collect()}
    assert got[("AGUA", "SEN_1", ts(0))] == 10.0 / 3  # minus infinity clamps to 0 and still counts
    assert math.isnan(got[("AGUA", "SEN_1", ts(2))])
    assert got[("AGUA", "SEN_1", ts(6))] == float("inf")
