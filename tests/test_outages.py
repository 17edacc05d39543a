"""Station alarms against a plain search over invented arrivals."""

from __future__ import annotations

import datetime as dt
import random

from hydrofeed.sources import EQUIPMENT_SCHEMA, MEASURE_SCHEMA, POINT_SCHEMA
from hydrofeed.streaming.outages import arrival_slices, station_alarms, update_alarms

START, HOUR = dt.datetime(2024, 1, 1), dt.timedelta(hours=1)
POINTS = [(1, "a", 10), (2, "b", 10), (3, "c", 11), (4, "d", 12), (5, "no station", None), (6, "lost station", 99), (7, "never sent", 13)]
EQUIPMENT = [(10, "ten"), (11, None), (12, "twelve"), (13, "thirteen")]


def by_hand(rows):
    stations, found = {p: e for p, _, e in POINTS if e in dict(EQUIPMENT)}, set()
    now = max(r[3] for r in rows)
    for station in {stations[r[0]] for r in rows if r[0] in stations}:
        times = sorted({r[3] for r in rows if stations.get(r[0]) == station})
        pairs = [*zip(times, times[1:]), (times[-1], None)]
        found |= {(station, dict(EQUIPMENT)[station], a, a + HOUR, b) for a, b in pairs if (b or now) - a > HOUR}
    return found


def test_alarms_after_every_batch(spark, tmp_path):
    r, at, rows = random.Random(3), START, []
    for _ in range(160):
        at += r.choice([dt.timedelta(), dt.timedelta(minutes=7), dt.timedelta(minutes=30), HOUR])
        rows.append((r.choice([1, 1, 1, 2, 3, 5, 6] + [4] * (len(rows) < 50)), START, r.choice([None, 1.0]), at))
    points, equipment = spark.createDataFrame(POINTS, POINT_SCHEMA), spark.createDataFrame(EQUIPMENT, EQUIPMENT_SCHEMA)
    store, cuts, lasting = str(tmp_path), [0, 40, 41, 90, 90, 160], 0
    for i, (first, end) in enumerate(zip(cuts, cuts[1:])):
        batch = spark.createDataFrame(rows[first:end], MEASURE_SCHEMA)
        update_alarms(batch, i, points, equipment, store)
        if i in (1, 4):  # as after a failure
            update_alarms(batch, i, points, equipment, store)
        found = [tuple(a) for a in station_alarms(spark, store).collect()]
        assert set(found) == by_hand(rows[:end]) and len(found) == len(set(found))
        lasting += sum(a[-1] is None for a in found)
    assert len(found) > 10 and lasting > 3
    log = spark.read.parquet(f"{store}/alarms").where("back_at is null")
    assert log.count() == log.select("equipment_id", "last_seen").distinct().count()


def test_arrivals_of_an_hour_are_two_times(spark):
    points, equipment = spark.createDataFrame(POINTS, POINT_SCHEMA), spark.createDataFrame(EQUIPMENT, EQUIPMENT_SCHEMA)
    batch = spark.createDataFrame([(1 + i % 2, START, 1.0, START + dt.timedelta(seconds=i)) for i in range(3000)], MEASURE_SCHEMA)
    found = arrival_slices(batch, points, equipment, 3_600_000_000).select("equipment_id", "first", "last").collect()
    assert [tuple(r) for r in found] == [(10, START, START + dt.timedelta(seconds=2999))]
