"""The streaming rollup equals the batch rollup, survives a restart, and honours its lateness bound."""

from __future__ import annotations

import datetime as dt
import os
import time
from pathlib import Path

from hydrofeed.operators.joins import join_equipment
from hydrofeed.operators.rollup import bucket_means
from hydrofeed.sources.tables import MEASURE_SCHEMA
from hydrofeed.streaming import rollup

# All readings below are made up for the test.
DDL = "pointconfig_id long, measure_datetime timestamp_ntz, calculated_measure double, received_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 1, 10, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def dims(spark):
    points = spark.createDataFrame([(1, "p1", 10), (2, "p2", 10), (3, "p3", 99)],
                                   "id long, name string, equipmentinstallation_id long")
    return points, spark.createDataFrame([(10, "e10")], "id long, name string")


def release(spark, rows, folder: Path, index: int) -> None:
    part = folder.parent / f"part-{index}"
    spark.createDataFrame(rows, DDL).coalesce(1).write.parquet(str(part))
    [src] = part.glob("*.parquet")
    dst = folder / f"arrival-{index:03d}.parquet"
    os.replace(src, dst)
    stamp = time.time() + index
    os.utime(dst, (stamp, stamp))


def run_stream(spark, folder: Path, log: str, checkpoint: str, lateness: str):
    points, equipment = dims(spark)
    stream = spark.readStream.schema(MEASURE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(folder))
    q = rollup.stream_bucket_avg(stream, points, equipment, log, checkpoint, lateness=lateness, trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None


def final_state(spark, log):
    return sorted(tuple(r) for r in rollup.current_means(spark, log).collect())


def test_stream_equals_batch_across_restart(spark, tmp_path: Path):
    folder = tmp_path / "in"
    folder.mkdir()
    batches = [
        [(1, at(0), 4.0, at(1)), (1, at(1), -2.0, at(2)), (2, at(0.5), None, at(1)), (3, at(0), 9.0, at(1))],
        [(1, at(3), 6.0, at(4)), (1, at(1.5), 8.0, at(60)), (2, at(0.7), 1.0, at(61))],
        [(1, at(3), 6.0, at(62)), (4, at(3), 5.0, at(62))],
    ]
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "ckpt")
    release(spark, batches[0], folder, 0)
    release(spark, batches[1], folder, 1)
    run_stream(spark, folder, log, checkpoint, "2 hours")
    release(spark, batches[2], folder, 2)
    run_stream(spark, folder, log, checkpoint, "2 hours")
    points, equipment = dims(spark)
    everything = spark.createDataFrame([r for b in batches for r in b], DDL)
    batch = bucket_means(join_equipment(everything, points, equipment))
    expected = sorted(tuple(r) for r in batch.collect())
    assert final_state(spark, log) == expected
    # The late reading at 10:01:30 (arrived 11:00) revised the 10:00 bucket of point 1.
    assert (1, at(0), 3, 4.0) in expected


def test_rollup_and_late_report_hold_every_reading_once(spark, tmp_path: Path):
    """A clock a year ahead, a batch without rows and a restart lose nothing that arrived within the bound."""
    folder = tmp_path / "in"
    folder.mkdir()
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "ckpt")
    year = 365 * 24 * 60
    batches = [
        [(1, at(0), 1.0, at(1)), (1, at(year), 9.0, at(2)), (2, at(1), 2.0, at(121))],
        [],
        [(1, at(120), 3.0, at(122)), (1, at(4), 7.0, at(124)), (1, at(4), 7.0, at(124.5))],
        [(1, at(130), 4.0, at(131)), (2, at(12), 5.0, at(132)), (2, at(12), 5.0, at(132.5))],
    ]
    for i, rows in enumerate(batches):
        release(spark, rows, folder, i)
        if i in (1, 3):
            run_stream(spark, folder, log, checkpoint, "2 hours")
    everything = spark.createDataFrame([r for b in batches for r in b], DDL)
    late = sorted(tuple(r) for r in rollup.late_readings(everything, "2 hours").collect())
    assert late == [(1, at(4), 7.0, at(124.5)), (1, at(year), 9.0, at(2)), (2, at(12), 5.0, at(132.5))]
    assert final_state(spark, log) == [
        (1, at(0), 1, 1.0), (1, at(4), 1, 7.0), (1, at(120), 1, 3.0), (1, at(130), 1, 4.0), (2, at(0), 1, 2.0), (2, at(12), 1, 5.0)]


def test_old_batches_read_after_new_ones_still_count(spark, tmp_path: Path):
    folder = tmp_path / "in"
    folder.mkdir()
    for i, rows in enumerate([[(1, at(3000), 1.0, at(3001))], [(1, at(600), 2.0, at(601))], [(1, at(0), 3.0, at(1)), (1, at(3000), 5.0, at(3002))]]):
        release(spark, rows, folder, i)
    run_stream(spark, folder, str(tmp_path / "log"), str(tmp_path / "ckpt"), "2 hours")
    assert final_state(spark, str(tmp_path / "log")) == [(1, at(0), 1, 3.0), (1, at(600), 1, 2.0), (1, at(3000), 2, 3.0)]


def test_files_are_checked_by_name_and_type():
    import pyarrow as pa

    from hydrofeed.streaming.files import footer_fault

    good = {"received_at": pa.timestamp("ms"), "note": pa.string(), "pointconfig_id": pa.int64(), "calculated_measure": pa.float64(), "measure_datetime": pa.timestamp("us")}
    assert footer_fault(pa.schema(good.items()), MEASURE_SCHEMA) is None
    for name, kind in (("received_at", pa.timestamp("us", "UTC")), ("calculated_measure", pa.float32()), ("pointconfig_id", pa.month_day_nano_interval())):
        assert footer_fault(pa.schema((good | {name: kind}).items()), MEASURE_SCHEMA) == name
        assert footer_fault(pa.schema([x for x in good.items() if x[0] != name]), MEASURE_SCHEMA) == name


def test_export_keeps_deliveries_around_an_empty_batch(spark, tmp_path: Path):
    from hydrofeed.streaming import export

    folder = tmp_path / "in"
    folder.mkdir()
    for i, rows in enumerate([[(1, at(0), 4.0, at(30))], [], [(1, at(4), 8.0, at(30))]]):
        release(spark, rows, folder, i)
    points, equipment = dims(spark)
    registry = spark.createDataFrame([("AGUA", "SUB_10", "SEN_1")], "type string, Subnet string, Sensor string")
    target = str(tmp_path / "out")
    stream = spark.readStream.schema(MEASURE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(folder))
    q = export.stream_telemetry_export(stream, points, equipment, lambda: registry, target, str(tmp_path / "ck"),
                                       "SRC", trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None
    got = sorted((r.timestamp, r.Value, r.stamp) for r in export.delivered_feed(spark, target).collect())
    assert got == [(at(0), 4.0, "20240101103000"), (at(4), 8.0, "20240101103001")]


def test_batch_and_stream_land_in_one_table(spark, tmp_path: Path):
    """Loads share days; a repeated load replaces itself only."""
    from hydrofeed.sinks import ingest
    from hydrofeed.streaming import export

    folder, target = tmp_path / "in", str(tmp_path / "landed")
    folder.mkdir()
    full = [(1, at(0), 1.0, at(1)), (1, at(0), 1.0, at(1)), (1, at(1440), 2.0, at(1441))]
    increment, streamed = [(1, at(2), None, at(2000))], [[(2, at(3), 3.0, at(2001))], [(2, at(4), 4.0, at(2002))]]
    for load, rows in (("full", full), ("late", increment), ("full", full)):
        ingest.measure_ingest(spark.createDataFrame(rows, DDL), target, load)
    for i, rows in enumerate(streamed):
        release(spark, rows, folder, i)
        stream = spark.readStream.schema(MEASURE_SCHEMA).parquet(str(folder))
        q = export.stream_measure_ingest(stream, target, str(tmp_path / "ck"), trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
    landed = ingest.read_landed(spark, target)
    got = [tuple(r) for r in landed.collect()]
    expected = [(*r, r[1].date()) for r in full + increment + streamed[0] + streamed[1]]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_export_names_stay_unique_when_arrivals_go_backwards(spark, tmp_path: Path):
    from hydrofeed.plans.telemetry import telemetry_feed
    from hydrofeed.streaming import export

    folder = tmp_path / "in"
    folder.mkdir()
    first = [(1, at(0), 4.0, at(30)), (2, at(0), 2.0, at(30))]
    second = [(1, at(0.5), 8.0, at(10)), (1, at(4), 1.0, at(10))]
    release(spark, first, folder, 0)
    release(spark, second, folder, 1)
    points, equipment = dims(spark)
    registry = spark.createDataFrame([("AGUA", "SUB_10", "SEN_1"), ("ESGOTO", "SUB_10", "SEN_2")],
                                     "type string, Subnet string, Sensor string")
    target = str(tmp_path / "out")
    stream = spark.readStream.schema(MEASURE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(folder))
    q = export.stream_telemetry_export(stream, points, equipment, lambda: registry, target, str(tmp_path / "ck"),
                                       "SRC", lateness="36500 days", trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None
    names = sorted(p.name for p in (tmp_path / "out").glob("*.zip"))
    assert names == ["AGUA-SRC_20240101103000.zip", "AGUA-SRC_20240101103001.zip",
                     "ESGOTO-SRC_20240101103000.zip"]
    everything = spark.createDataFrame(first + second, DDL)
    expected = telemetry_feed(everything, points, equipment, registry, at(-60), at(600))
    got = export.latest_delivered(spark, target)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
