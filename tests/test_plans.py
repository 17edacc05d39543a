"""Plan shape: one pruned, filtered scan of the readings, dimensions broadcast, no Python in the rollup."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from hydrofeed.jobs import replay, telemetry
from hydrofeed.operators.sizing import broadcast_if_small, fits_broadcast
from tests.conftest import data_root


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_sections(text: str, table: str) -> list[str]:
    sections = re.split(r"\n(?=\(\d+\) )", text)
    return [s for s in sections if s.startswith("(") and "Scan parquet" in s.splitlines()[0]
            and f"{table}.parquet" in s]


def test_feed_plan(spark):
    text = plan_text(telemetry.telemetry_feed(spark, str(data_root() / "sf0.01")))
    [scan] = scan_sections(text, "measure_raw")
    assert "GreaterThanOrEqual(measure_datetime" in scan and "LessThanOrEqual(measure_datetime" in scan
    assert "received_at" not in scan.split("ReadSchema:")[1]
    assert "SortMergeJoin" not in text
    assert "BroadcastHashJoin Inner" in text and "LeftSemi" not in text
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas", text)


def test_replay_plan_is_one_pass(spark):
    text = plan_text(replay.replay_runs(spark, str(data_root() / "sf0.01")))
    assert len(scan_sections(text, "measure_raw")) == 1
    assert "Generate" in text and "SortMergeJoin" not in text


def test_broadcast_needs_a_checked_size(spark):
    small = spark.range(10)
    assert "broadcast" in plan_text(spark.range(100).join(broadcast_if_small(small), "id")).lower()
    unchecked = broadcast_if_small(small, limit=5)
    assert unchecked is small
    long_names = spark.range(3).selectExpr("id", "repeat('é', 1000) as name")
    assert fits_broadcast(long_names, 6200) and not fits_broadcast(long_names, 6000) and fits_broadcast(long_names.limit(0), 0)


def test_numbering_across_many_partitions(spark):
    from pyspark.sql import functions as F

    from hydrofeed.operators.ordering import number_rows

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(20_000).select(
            F.when(F.col("id") % 3 == 0, "ESGOTO").otherwise("AGUA").alias("type"),
            ((F.col("id") * 7919) % 20_000).alias("k")).repartition(13)
        numbered = number_rows(df, [F.col("k")], "row_no", within=["type"]).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for _, group in numbered.groupby("type"):
        ordered = group.sort_values("k")
        assert ordered["row_no"].tolist() == list(range(1, len(group) + 1))


def test_measure_scan_splits_a_hot_point(spark):
    from pyspark.sql import functions as F

    from hydrofeed.jobs.readings import measure_scan

    root = data_root() / "sf0.01"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for ranges in (1, 3, 8):
            df = measure_scan(spark, str(root), ranges)
            assert df.count() == spark.read.parquet(str(root / "measure_raw.parquet")).count()
        parts = measure_scan(spark, str(root), 8).groupBy(F.spark_partition_id().alias("p")).agg(
            F.min("pointconfig_id").alias("lo"), F.max("pointconfig_id").alias("hi"),
            F.count(F.lit(1)).alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    total = sum(p.n for p in parts)
    assert max(p.n for p in parts) < total / 3


# Readings below are made up for the test.
READINGS = "pointconfig_id long, measure_datetime timestamp_ntz, calculated_measure double, received_at timestamp_ntz"


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _tables(spark):
    return (spark.createDataFrame([(1, "p", 10)], "id long, name string, equipmentinstallation_id long"),
            spark.createDataFrame([(10, "e")], "id long, name string"),
            spark.createDataFrame([("AGUA", "SUB_10", "SEN_1")], "type string, Subnet string, Sensor string"))


def test_feed_of_landed_readings_lists_only_its_days(spark, tmp_path):
    from hydrofeed.plans.telemetry import scheduled_run
    from hydrofeed.sinks import ingest

    readings = [(1, dt.datetime(2024, 1, day, 12), float(day), dt.datetime(2024, 1, day, 12, 1)) for day in (1, 2, 3)]
    ingest.measure_ingest(spark.createDataFrame(readings, READINGS), str(tmp_path / "landed"), "full")
    run = scheduled_run(ingest.read_landed(spark, str(tmp_path / "landed")), *_tables(spark), "2024-01-02 13:00:00")
    assert "PartitionFilters: [isnotnull(day" in _plan(run)
    assert [tuple(r) for r in run.collect()] == [("AGUA", "SEN_1", dt.datetime(2024, 1, 2, 12), 2.0)]


def test_readings_are_rolled_up_before_any_join(spark):
    from hydrofeed.plans.telemetry import export_targets, feed_rows

    readings = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1.0, dt.datetime(2024, 1, 1))], READINGS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = _plan(feed_rows(readings, export_targets(*_tables(spark)), small=False)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    rollup = next(i for i, line in enumerate(lines) if re.search(r"hashpartitioning\(pointconfig_id#\d+L, _groupingexpression", line))
    source = next(i for i, line in enumerate(lines) if i > rollup and "Scan" in line)
    assert not any("Join" in line for line in lines[rollup:source])


def test_replay_with_a_late_reading_and_one_on_a_tick(spark):
    from hydrofeed.plans.replay import replay_runs

    def at(hour, minute=0):
        return dt.datetime(2024, 1, 1, hour, minute)

    readings = spark.createDataFrame([
        (1, at(10), 2.0, at(10)),  # on a tick: seen by the runs from 10:00 to 12:00, both included
        (1, at(10, 1), 4.0, at(11, 40)),  # late: seen by the run at 12:00 only
        (1, at(7), 8.0, at(7, 1)),  # before the first run's reach
        (1, at(11, 50), 16.0, at(12, 10)),  # after the last run
    ], READINGS)
    got = replay_runs(readings, *_tables(spark), at(9, 30), at(12))
    assert sorted((r.run_ts, r.timestamp, r.Value) for r in got.collect()) == [
        (at(10), at(10), 2.0), (at(10, 30), at(10), 2.0), (at(11), at(10), 2.0), (at(11, 30), at(10), 2.0), (at(12), at(10), 3.0)]
