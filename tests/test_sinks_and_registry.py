"""Files round-trip, refreshes replace only their months, re-runs change nothing, registry checks."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hydrofeed.operators.chunks import chunk_plan
from hydrofeed.plans.deliveries import deliver_backfill
from hydrofeed.sinks import archives, delimited, ingest, naming
from hydrofeed.sinks.snapshots import read_snapshots, refresh_snapshot
from hydrofeed.sources import SchemaError, read_registry, registry_fallback

# Rows, registry files and tags below are made up for the test.
FEED = "type string, name string, timestamp timestamp_ntz, Value double"


def test_delimited_dialect(spark, tmp_path: Path):
    rows = [("AGUA", 'SEN_"1";x', dt.datetime(2024, 1, 1, 0, 2), None), ("AGUA", "SEN_1", dt.datetime(2024, 1, 1), 1.5)]
    target = str(tmp_path / "csv")
    delimited.write_delimited(spark.createDataFrame(rows, FEED), target)
    part = tmp_path / "csv" / "type=AGUA" / "delivery.csv"
    assert part.read_bytes() == (b'name;timestamp;Value\r\nSEN_1;2024-01-01 00:00:00;1.5\r\n'
                                 b'"SEN_""1"";x";2024-01-01 00:02:00;\r\n')
    back = sorted(tuple(r) for r in delimited.feed_files(spark, target).collect())
    assert back == sorted((r[0],) + r[1:] for r in rows)


def test_refresh_replaces_only_chosen_months(spark, tmp_path: Path):
    schema = "datetime date, tag string, value double, profit double, connections bigint, ref_date string"
    mart = spark.createDataFrame([(dt.date(2024, 1, 2), "SUB_1", 1.0, 2.0, 3, "20240101"),
                                  (dt.date(2024, 1, 2), "SUB_1", 1.0, 2.0, 3, "20240101"),
                                  (dt.date(2024, 2, 2), "SUB_2", 5.0, 6.0, None, "20240201")], schema)
    target = str(tmp_path / "snap")
    stale = spark.createDataFrame([(dt.date(2023, 1, 1), "OLD", 0.0, 0.0, 0, k) for k in
                                   ("20240101", "20240215", "20240201")], schema)
    stale.write.partitionBy("ref_date").parquet(target)
    for _ in range(2):
        refresh_snapshot(mart, ["20240101", "20240215"], target)
        got = sorted(tuple(r) for r in read_snapshots(spark, target, schema).collect())
        assert got == sorted([tuple(mart.collect()[0]), tuple(mart.collect()[1]),
                              (dt.date(2023, 1, 1), "OLD", 0.0, 0.0, 0, "20240201")])


def test_ingest_rerun_gives_same_table(spark, tmp_path: Path):
    measure = spark.createDataFrame(
        [(1, dt.datetime(2000, 1, 1, 0, 1), None, dt.datetime(2024, 1, 1)),
         (1, dt.datetime(2024, 1, 1, 0, 1), 2.0, dt.datetime(2024, 1, 1, 0, 2)),
         (1, dt.datetime(2024, 1, 1, 0, 1), 2.0, dt.datetime(2024, 1, 1, 0, 2))],
        "pointconfig_id long, measure_datetime timestamp_ntz, calculated_measure double, received_at timestamp_ntz")
    target = str(tmp_path / "landed")
    for _ in range(2):
        ingest.measure_ingest(measure, target, "full")
        got = sorted((r.measure_datetime, r.day) for r in ingest.read_landed(spark, target).collect())
        assert got == [(dt.datetime(2000, 1, 1, 0, 1), dt.date(2000, 1, 1))] + [
            (dt.datetime(2024, 1, 1, 0, 1), dt.date(2024, 1, 1))] * 2
    with pytest.raises(SchemaError, match="calculated_measure"):
        ingest.with_day(measure.withColumn("calculated_measure", F.col("calculated_measure").cast("string")))


def test_backfill_resume_skips_committed(spark, tmp_path: Path):
    plan = chunk_plan("2024-01-01", "2024-03-06")
    rows = [(c, "AGUA", "SEN_1", dt.datetime(2024, 1, 1) + dt.timedelta(days=30 * c), float(c)) for c in range(3)]
    backfill = spark.createDataFrame(rows, "chunk int, " + FEED)
    target = str(tmp_path / "bf")
    first = deliver_backfill(backfill.where("chunk = 0"), plan, target, "SRC").collect()
    committed = tmp_path / "bf" / first[0].zip_name
    before = committed.stat().st_mtime_ns
    resumed = deliver_backfill(backfill, plan, target, "SRC").collect()
    assert sorted(r.zip_name for r in resumed) == ["AGUA-SRC_20240131000000.zip", "AGUA-SRC_20240301000000.zip"]
    assert committed.stat().st_mtime_ns == before
    lines = archives.read_archives(spark, target, naming.TELEMETRY_HEADER).collect()
    assert sorted(r.Value for r in lines) == ["0.0", "1.0", "2.0"]


def test_registry_csv_with_bom_and_reordered_columns(spark, tmp_path: Path):
    path = tmp_path / "registry.csv"
    path.write_bytes("﻿Sensor;type;Subnet\nSEN_7; AGUA;SUB_1\nsen_8;ESGOTO;\n".encode("utf-8"))
    rows = sorted(tuple(r) for r in read_registry(spark, str(path)).collect())
    assert rows == [(" AGUA", "SUB_1", "SEN_7"), ("ESGOTO", None, "sen_8")]
    bad = tmp_path / "bad.csv"
    bad.write_text("type;Subnet;Tag\nAGUA;SUB_1;SEN_7\n")
    with pytest.raises(SchemaError, match="Sensor"):
        read_registry(spark, str(bad))


def test_registry_fallback_never_merges(spark):
    ddl = "type string, Subnet string, Sensor string"
    primary = spark.createDataFrame([("AGUA", "SUB_1", "SEN_1")], ddl)
    fallback = spark.createDataFrame([("ESGOTO", "SUB_2", "SEN_2")], ddl)
    assert registry_fallback(primary, fallback).collect() == primary.collect()
    assert registry_fallback(primary.limit(0), fallback).collect() == fallback.collect()


def test_archive_joined_from_many_fragments(spark, tmp_path: Path):
    import shutil
    import subprocess
    import zipfile

    n = 60_000
    df = spark.range(n).select(
        F.lit("AGUA").alias("type"), F.concat(F.lit("SEN_"), (F.col("id") % 7).cast("string")).alias("name"),
        F.timestamp_add("SECOND", F.col("id"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")).alias("timestamp"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") * 0.25).alias("Value"))
    target = str(tmp_path / "big")
    from hydrofeed.plans.deliveries import deliver_run

    # Keep the sorted partitions apart, as advisory-size partitions are at scale.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        [entry] = deliver_run(df.repartition(8), target, dt.datetime(2024, 1, 2), "SRC").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert entry.rows == n
    path = Path(target) / entry.zip_name
    with zipfile.ZipFile(path) as zf:
        assert zf.testzip() is None
        lines = zf.read("SRC_20240102000000.csv").decode().split("\r\n")
    assert lines[0] == "name;timestamp;Value" and lines[-1] == "" and len(lines) == n + 2
    assert lines[1] == "SEN_0;2024-01-01 00:00:00;" and lines[2] == "SEN_1;2024-01-01 00:00:01;0.25"
    record = (Path(target) / "_committed" / f"{entry.zip_name}.json").read_text()
    assert record.count("],") >= 2
    if shutil.which("unzip"):
        assert subprocess.run(["unzip", "-tq", str(path)], capture_output=True).returncode == 0
    back = archives.read_archives(spark, target, naming.TELEMETRY_HEADER)
    assert back.count() == n
    assert back.where(F.col("Value").isNull()).count() == len(range(0, n, 11))


def test_consumption_requests_delivered(spark, tmp_path: Path):
    import zipfile

    from hydrofeed.plans.deliveries import deliver_requested_periods

    schema = "datetime date, tag string, value double, profit double, connections bigint, ref_date string"
    mart = spark.createDataFrame([(dt.date(2024, 1, 5), "SUB_1", 1.5, None, 10, "20240101"),
                                  (dt.date(2024, 1, 5), "SUB_1", 1.5, None, 10, "20240101"),
                                  (dt.date(2023, 12, 31), "SUB_2", -1.0, 3.0, None, "20240101"),
                                  (dt.date(2024, 2, 1), "SUB_1", 2.0, 4.0, 11, "20240201")], schema)
    requests = spark.createDataFrame([(1, dt.datetime(2024, 2, 10), "01/2024"), (2, dt.datetime(2024, 2, 11), None),
                                      (3, dt.datetime(2024, 2, 12), "31/02/2024"),
                                      (4, dt.datetime(2024, 2, 13), "2024-03-01")],
                                     "request_id long, requested_at timestamp_ntz, period string")
    manifest, missing, rejected = deliver_requested_periods(mart, requests, str(tmp_path / "c"), "SRC")
    assert {(r.zip_name, r.rows) for r in manifest.collect()} == {("SRC_2024_01_01.zip", 3)}
    assert [(r.ref_key, r.requests) for r in missing.collect()] == [("20240301", 1)]
    assert [r.request_id for r in rejected.collect()] == [3]
    with zipfile.ZipFile(tmp_path / "c" / "SRC_2024_01_01.zip") as zf:
        assert zf.namelist() == ["SRC_2024_01_01.csv"]
        text = zf.read("SRC_2024_01_01.csv").decode()
    assert text == ("datetime;tag;value;profit;connections\r\n2023-12-31;SUB_2;-1.0;3.0;\r\n"
                    "2024-01-05;SUB_1;1.5;;10\r\n2024-01-05;SUB_1;1.5;;10\r\n")


def test_scheduled_consumption_replaces_only_its_month(spark, tmp_path: Path):
    from hydrofeed.plans.deliveries import deliver_scheduled_consumption

    schema = "datetime date, tag string, value double, profit double, connections bigint, ref_date string"
    mart = spark.createDataFrame([(dt.date(2024, 1, 5), "SUB_1", 1.5, 2.0, 10, "20240101")], schema)
    target = tmp_path / "c"
    other = target / "SRC_2023_12_01.zip"
    manifest, notice = deliver_scheduled_consumption(mart, "2024-02-10 06:00:00", str(target), "SRC")
    assert [r.zip_name for r in manifest.collect()] == ["SRC_2024_01_01.zip"] and notice.count() == 0
    other.write_bytes(b"an earlier delivery, made up for the test")
    manifest, _ = deliver_scheduled_consumption(mart, "2024-02-28 06:00:00", str(target), "SRC")
    assert [r.rows for r in manifest.collect()] == [1]
    assert other.read_bytes() == b"an earlier delivery, made up for the test"
    _, notice = deliver_scheduled_consumption(mart, "2024-04-01 06:00:00", str(target), "SRC")
    assert [(r.period_date, r.ref_key) for r in notice.collect()] == [(dt.date(2024, 3, 1), "20240301")]


def test_staging_kept_when_publishing_fails(spark):
    from hydrofeed.sinks.storage import filesystem, staging_folder

    with pytest.raises(RuntimeError):
        with staging_folder(spark, "staging-test") as folder:
            raise RuntimeError("publication failed")
    fs, local = filesystem(folder)
    assert fs.get_file_info(local).type.name == "Directory"
    with staging_folder(spark, "staging-test") as done:
        pass
    assert filesystem(done)[0].get_file_info(filesystem(done)[1]).type.name == "NotFound"


def test_empty_feed_writes_nothing_and_reads_back_empty(spark, tmp_path: Path):
    empty = spark.createDataFrame([], FEED)
    target = str(tmp_path / "none")
    assert delimited.write_delimited(empty, target).count() == 0
    assert delimited.feed_files(spark, target).count() == 0
    from hydrofeed.plans.deliveries import deliver_run

    assert deliver_run(empty, str(tmp_path / "zips"), dt.datetime(2024, 1, 1), "SRC").count() == 0
    assert archives.read_archives(spark, str(tmp_path / "zips"), naming.TELEMETRY_HEADER).count() == 0


def test_failed_write_fails_the_run(spark, tmp_path: Path):
    from hydrofeed.plans.deliveries import deliver_run

    rows = spark.createDataFrame([("AGUA", "SEN_1", dt.datetime(2024, 1, 1), 1.0)], FEED)
    blocked = tmp_path / "not-a-folder"
    blocked.write_text("a plain file where the target folder should be")
    with pytest.raises(Exception):
        deliver_run(rows, str(blocked / "target"), dt.datetime(2024, 1, 1), "SRC")


def test_registry_without_type_is_refused(spark, tmp_path: Path):
    bad = tmp_path / "no-type.csv"
    bad.write_text("Subnet;Sensor\nSUB_1;SEN_7\n")
    with pytest.raises(SchemaError, match="type"):
        read_registry(spark, str(bad))


def test_nan_and_infinity_survive_delivery(spark, tmp_path: Path):
    from hydrofeed.functions import NETWORKS
    from hydrofeed.sinks import archives, delimited

    at = dt.datetime(2024, 1, 1)
    values = {"SEN_1": float("nan"), "SEN_2": float("inf"), "SEN_3": None, "SEN_4": 4e-7, "SEN_5": 1e13}
    feed = spark.createDataFrame([(NETWORKS[0], name, at, v) for name, v in values.items()], FEED)
    delimited.write_delimited(feed, str(tmp_path / "text"))
    archives.write_archives(feed, str(tmp_path / "zip"), F.lit("a.zip"), F.lit("a.csv"), columns=("name", "timestamp", "Value"),
                            order=("timestamp", "name"))
    packed = archives.read_archives(spark, str(tmp_path / "zip"), ("name", "timestamp", "Value")).withColumn("Value", F.col("Value").cast("double"))
    for back in (delimited.feed_files(spark, str(tmp_path / "text")), packed):
        assert {r["name"]: repr(r["Value"]) for r in back.collect()} == {k: repr(v) for k, v in values.items()}
