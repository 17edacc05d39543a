"""Steps that sort, group or copy deal their work to more tasks when there is more of it."""

from __future__ import annotations

import csv
import datetime as dt
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hydrofeed.operators.sizing import partitions_for
from hydrofeed.operators.stuck import stuck_periods
from hydrofeed.plans.replay import replay_runs, resend_revisions
from hydrofeed.sinks.current import merge_current, read_current
from hydrofeed.sinks.fragments import line_of
from hydrofeed.sinks.ingest import measure_ingest, read_landed
from hydrofeed.sinks.storage import dealt_evenly, filesystem, scratch_path, shared_root
from hydrofeed.sources import EQUIPMENT_SCHEMA, MEASURE_SCHEMA, POINT_SCHEMA, REGISTRY_SCHEMA
from hydrofeed.streaming.files import stream_file_ingest
from hydrofeed.streaming.rollup import add_partials, current_means, revised_buckets
from tests.test_plans import plan_text

DAY = dt.datetime(2024, 1, 10)


@pytest.fixture
def readings(spark, monkeypatch):
    """3,000 readings where a task takes 10."""
    monkeypatch.setattr(partitions_for, "__defaults__", (10, None))
    at = [DAY + dt.timedelta(minutes=i % 600) for i in range(3000)]
    return spark.createDataFrame([(i % 5, t, float(i), t) for i, t in enumerate(at)], MEASURE_SCHEMA)


def assets(spark):
    return (spark.createDataFrame([(i, "p", 1) for i in range(5)], POINT_SCHEMA), spark.createDataFrame([(1, "e")], EQUIPMENT_SCHEMA),
            spark.createDataFrame([("AGUA", "S", "SEN_1")], REGISTRY_SCHEMA))


def test_stuck_periods_need_more_tasks_for_more_readings(readings):
    assert ", 300)" in plan_text(stuck_periods(readings))


def test_revisions_use_the_shuffle_of_the_replay(spark, readings):
    text = plan_text(resend_revisions(replay_runs(readings, *assets(spark), DAY, DAY + dt.timedelta(hours=12))))
    assert ", 300)" in text and "SortAggregate" not in text


def test_a_load_is_written_once(spark, readings):
    aside = Path(filesystem(shared_root(spark))[1], "hydrofeed")
    before, target = set(aside.glob("*")), scratch_path(spark, "current")
    merge_current(readings, target)
    merge_current(readings, target)
    assert {p.name for p in set(aside.glob("*")) - before} == {target.rsplit("/", 1)[-1]}
    assert read_current(spark, target).count() == readings.select("pointconfig_id", "measure_datetime").distinct().count()


def test_a_task_lands_few_readings(spark, readings):
    target = scratch_path(spark, "landed")
    measure_ingest(readings, target, "full")
    landed = read_landed(spark, target)
    sizes = landed.groupBy(F.input_file_name()).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] <= 20 and sizes[1] == 3000 and landed.drop("day").exceptAll(readings).isEmpty()


def test_a_task_lands_few_readings_of_large_files(spark, readings):
    arriving, target, report, checkpoint = (scratch_path(spark, n) for n in ("arriving", "landed", "files", "ckpt"))
    readings.coalesce(2).write.parquet(arriving)
    query = stream_file_ingest(spark, arriving, target, report, checkpoint, trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None
    sizes = read_landed(spark, target).groupBy(F.input_file_name()).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] <= 20 and sizes[1] == 3000


def test_partials_of_a_day_are_written_by_several_tasks(spark, readings):
    store = scratch_path(spark, "partials")
    add_partials(readings, 0, *assets(spark)[:2], store)
    assert len(list(Path(filesystem(store)[1]).glob("day=2024-01-10/batch=0/*.parquet"))) > 1


def test_buckets_need_more_tasks_for_more_partials(spark, readings):
    store = scratch_path(spark, "partials")
    add_partials(readings, 0, *assets(spark)[:2], store)
    buckets = current_means(spark, store).count()
    assert f", {-(-buckets // 10)})" in plan_text(current_means(spark, store))


def test_revised_buckets_are_found_without_a_join(spark, readings):
    store = scratch_path(spark, "partials")
    for batch_id, part in enumerate((readings, readings.where("calculated_measure < 100"))):
        add_partials(part, batch_id, *assets(spark)[:2], store)
    revised = revised_buckets(spark, store, 1)
    assert "Join" not in plan_text(revised)
    minute = F.col("bucket") < F.lit(DAY + dt.timedelta(minutes=100)).cast("timestamp_ntz")
    assert revised.count() == current_means(spark, store).where(minute).count() > 0


def test_short_lists_are_dealt_evenly(spark):
    sizes = dealt_evenly(spark, [(i,) for i in range(60)], "n int").groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.max() - sizes.min() <= 1 and dealt_evenly(spark, [], "n int").count() == 0


def test_lines_are_those_of_the_csv_module(spark):
    texts = ["a", "", None, "x;y", 'say "hi"', "two\nlines", "cr\r", " padded ", "NaN"]
    rows = [(t, DAY + dt.timedelta(microseconds=i), i % 2 == 0, i, DAY.date()) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "t string, at timestamp_ntz, b boolean, n long, d date")
    for columns in (df.columns, ["t"]):
        expected = io.StringIO()
        csv.writer(expected, delimiter=";", lineterminator="\r\n").writerows(
            [(v.strftime("%Y-%m-%d %H:%M:%S") if isinstance(v, dt.datetime) else v) for v in r[:len(columns)]] for r in rows)
        assert "".join(r[0] for r in df.select(line_of(df, columns)).collect()) == expected.getvalue()
