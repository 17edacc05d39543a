"""Jobs over one small set of tables, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hydrofeed.jobs import deliveries, readings, registry
from hydrofeed.sources.tables import EQUIPMENT_SCHEMA, MART_SCHEMA, MEASURE_SCHEMA, POINT_SCHEMA, REGISTRY_SCHEMA

NEW_YEAR, END = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 16)


def at(minute, second=0):
    return dt.datetime(2024, 2, 20, 14, minute, second)


FIRST, SECOND, THIRD = (1, at(0, 10), 2.0, at(1)), (1, at(0, 50), -4.0, at(2)), (1, at(2), 3.0, at(5))
AFTER_END = (1, dt.datetime(2024, 3, 20), 1.0, dt.datetime(2024, 3, 20))
UNLISTED, NO_VALUE, NO_STATION = (2, at(10), 5.0, at(11)), (3, NEW_YEAR, None, NEW_YEAR), (4, at(10), 1.0, at(10))
AT_END, NOT_CONFIGURED = (5, END, 1.0, END), (8, at(10), 7.0, at(10))
TABLES = {
    "measure_raw": (MEASURE_SCHEMA, [FIRST, FIRST, SECOND, THIRD, AFTER_END, UNLISTED, NO_VALUE, NO_STATION, AT_END, NOT_CONFIGURED]),
    "pointconfig": (POINT_SCHEMA, [(1, "b", 10), (2, "a", 10), (3, None, 11), (4, "d", 99), (5, "é", 11), (6, "Z", 11)]),
    "equipmentinstallation": (EQUIPMENT_SCHEMA, [(10, "ten"), (11, None)]),
    "sensor_registry": (REGISTRY_SCHEMA, [
        ("AGUA", "SUB_10", "SEN_1"), ("AGUA", "SUB_10", "SEN_1"), ("ESGOTO", "SUB_11", "SEN_1"), ("ESGOTO", "SUB_11", " SEN_003"),
        ("agua", "SUB_x", "SEN_2"), ("AGUA", "SUB_10", None), ("ESGOTO", None, "SEN_x"), ("AGUA", "SUB_10", "SEN_6"), (" AGUA", "SUB_10", "SEN_77")]),
    "consumption_mart": (MART_SCHEMA, [
        (dt.date(2024, 1, 1), "t1", 1.5, None, 3, "20240101"), (dt.date(2024, 1, 1), "t2", None, 2.0, None, "20240101"),
        (dt.date(2024, 2, 1), "t1", 9.0, 1.0, 3, "20240201")])}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def check(df, columns, expected):
    assert df.columns == columns.split()
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, expected))


READING = "pointconfig_id measure_datetime calculated_measure received_at"


def test_split_by_network(spark, folder):
    check(registry.split_by_network(spark, folder), "type Sensor", [
        ("AGUA", "SEN_1"), ("AGUA", None), ("AGUA", "SEN_6"), ("ESGOTO", "SEN_1"), ("ESGOTO", " SEN_003"), ("ESGOTO", "SEN_x")])


def test_filter_assets(spark, folder):
    check(readings.filter_assets(spark, folder, equipment_ids=[11, 99]), READING, [NO_VALUE, NO_STATION, AT_END])
    check(readings.filter_assets(spark, folder, point_ids=[1, 8]), READING, [FIRST, FIRST, SECOND, THIRD, AFTER_END, NOT_CONFIGURED])
    check(readings.filter_assets(spark, folder), READING, [FIRST, FIRST, SECOND, THIRD, AFTER_END, UNLISTED, NO_VALUE, AT_END])


def test_select_registered(spark, folder):
    of_first = [FIRST, FIRST, SECOND, THIRD, AFTER_END]
    check(readings.select_registered(spark, folder), f"type {READING}", [
        *[("AGUA", *r) for r in of_first], *[("ESGOTO", *r) for r in of_first], ("ESGOTO", *NO_VALUE)])


def test_registry_audit(spark, folder):
    check(registry.registry_audit(spark, folder, since="2024-03-01 00:00:00"), "Sensor point_id status last_ts", [
        ("SEN_1", 1, "active", AFTER_END[1]), (" SEN_003", 3, "silent", NEW_YEAR), ("SEN_2", 2, "silent", at(10)), (None, None, "bad_id", None),
        ("SEN_x", None, "bad_id", None), ("SEN_6", 6, "silent", None), ("SEN_77", 77, "unknown", None)])


def test_coverage_and_its_order(spark, folder):
    a, b = (10, "ten", 2, "a", at(10), at(10)), (10, "ten", 1, "b", at(0, 10), at(2))
    accented, unnamed = (11, None, 5, "é", END, END), (11, None, 3, None, NEW_YEAR, NEW_YEAR)
    columns = "equipment_id equipment_name point_id point_name first_ts last_ts"
    check(readings.point_coverage(spark, folder), columns, [a, b, accented, unnamed])
    check(readings.order_coverage(spark, folder), f"position {columns}", [(1, *a), (2, *b), (3, *accented), (4, *unnamed)])


def test_backfill_manifest_and_empty_deliveries(spark, folder):
    check(deliveries.export_manifest(spark, folder, source="T"), "chunk type csv_name zip_name rows", [
        (0, "ESGOTO", "T_20240101000000.csv", "ESGOTO-T_20240101000000.zip", 1),
        (1, "AGUA", "T_20240131000000.csv", "AGUA-T_20240131000000.zip", 2),
        (1, "ESGOTO", "T_20240131000000.csv", "ESGOTO-T_20240131000000.zip", 2)])
    check(deliveries.empty_deliveries(spark, folder), "chunk type", [(0, "AGUA"), (2, "AGUA"), (2, "ESGOTO")])


def test_publish_exports(spark, folder, tmp_path):
    listing = deliveries.publish_exports(spark, folder, "2024-02-20 14:04:30", "T", "C", "monthly", str(tmp_path / "drop"))
    # The third reading arrived after the run.
    check(listing, "path rows", [("AGUA-T_20240220140430.zip", 1), ("ESGOTO-T_20240220140430.zip", 1), ("monthly/C_2024_01_01.zip", 2)])
