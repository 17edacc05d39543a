"""Reports against plain Python answers over small invented tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from hydrofeed.plans import anomalies, history, replay, subnets
from hydrofeed.sources import EQUIPMENT_SCHEMA, MART_SCHEMA, MEASURE_SCHEMA, POINT_SCHEMA, REGISTRY_SCHEMA
from hydrofeed.sources.tables import VERSION_SCHEMA

DAY = dt.datetime(2024, 1, 10)
MINUTE, HOUR = dt.timedelta(minutes=1), dt.timedelta(hours=1)
POINTS = [(1, "a", 10), (2, "b", 10), (3, None, 11), (4, "no station", None), (5, "lost station", 99)]
EQUIPMENT = [(10, "x"), (11, "y")]
REGISTRY = [("AGUA", "SUB_10", "SEN_1"), ("AGUA", "SUB_10", "SEN_1"), ("ESGOTO", "SUB_11", "SEN_001"), ("AGUA", None, " 2 "), ("ESGOTO", "SUB_11", "SEN_3"),
            ("agua", "SUB_10", "SEN_2"), ("AGUA", "SUB_11", "SEN_4"), ("AGUA", "SUB_11", "SEN_5"), ("AGUA", "SUB_12", "SEN_x"), ("AGUA", "SUB_12", None), (None, None, "SEN_77")]
TARGETS = {("AGUA", 1), ("ESGOTO", 1), ("AGUA", 2), ("ESGOTO", 3)}


@pytest.fixture(scope="module")
def assets(spark):
    return [spark.createDataFrame(r, s) for r, s in ((POINTS, POINT_SCHEMA), (EQUIPMENT, EQUIPMENT_SCHEMA), (REGISTRY, REGISTRY_SCHEMA))]


def readings(count: int, span_hours: int, seed: int):
    r, rows = random.Random(seed), []
    for _ in range(count):
        at = DAY + r.randrange(span_hours * 30) * 2 * MINUTE + r.choice([dt.timedelta(), MINUTE, dt.timedelta(milliseconds=7)])
        delay = r.choice([dt.timedelta(seconds=5), MINUTE, 50 * MINUTE, 2 * HOUR, 5 * HOUR, -3 * HOUR])
        rows.append((r.randint(1, 5), at, r.choice([None, -3.0, 0.0, 1.5, 8.0, math.inf, math.nan, r.random()]), at + delay))
    return rows + rows[:9]


def mean(values):
    known = [max(v, 0.0) if v == v else v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def same(a, b):
    if a is None or b is None:
        return a is b
    return a == b or (math.isnan(a) and math.isnan(b)) or math.isfinite(a - b) and abs(a - b) <= 1e-9 * max(abs(a), abs(b))


def bucket(at):
    return at - (at - DAY) % (2 * MINUTE)


def text(value):
    return "null" if value is None else f"{value:.9g}"


def by_bucket(rows):
    found = {}
    for point, at, value, received in rows:
        found.setdefault((point, bucket(at)), []).append((at, value, received))
    return found


def test_corrections_match_replaying_every_run(spark, assets):
    rows, start, end = readings(400, 6, 1), DAY + HOUR, DAY + 5 * HOUR
    expected = set()
    for (point, at), group in by_bucket(rows).items():
        sent, said = False, None
        for k in range(-20, 40):  # every polling run around the bucket, in order
            run = DAY + 30 * k * MINUTE
            seen = [v for t, v, received in group if received <= run and run - 2 * HOUR <= t <= run]
            if seen:
                sent, said = True, mean(seen)
        right = mean([v for _, v, _ in group])
        if start <= at < end and not (sent and same(right, said)):
            expected |= {(net, f"SEN_{p}", at, text(right), sent, text(said)) for net, p in TARGETS if p == point}
    found = replay.feed_corrections(spark.createDataFrame(rows, MEASURE_SCHEMA), *assets, start, end).collect()
    assert {(*r[:3], text(r.Value), r.sent, text(r.sent_value)) for r in found} == expected and len(found) == len(expected) > 20


def test_revisions_tell_nan_and_infinity_from_numbers(spark):
    sent = {"to nan": (3.0, math.nan), "always inf": (math.inf, math.inf), "to inf": (1.0, math.inf), "nan": (math.nan, math.nan),
            "close": (1.0, 1.0 + 1e-12), "null": (None, 1.0), "nulls": (None, None), "moved": (1.0, 1.1)}
    rows = [(DAY + i * HOUR, "AGUA", name, DAY, v) for name, values in sent.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "run_ts timestamp_ntz, type string, name string, timestamp timestamp_ntz, Value double")
    assert {r.name for r in replay.resend_revisions(df).collect()} == {"to nan", "to inf", "null", "moved"}


# Five invented versions, two of them on one day and one replaced before any polling run used it.
PUBLISHED = [DAY - 99 * HOUR, DAY + HOUR, DAY + 2 * HOUR + MINUTE, DAY + 2 * HOUR + 2 * MINUTE, DAY + 30 * HOUR]
LISTS = [{("AGUA", 1), ("AGUA", 2)}, {("AGUA", 2), ("ESGOTO", 3)}, {("AGUA", 1), ("ESGOTO", 3), ("AGUA", 2)}, {("AGUA", 2)}, {("AGUA", 1), ("AGUA", 2), ("ESGOTO", 3), ("AGUA", 4)}]


def versions(spark):
    rows = [(at, net, "SUB", f"SEN_{p:03d}") for at, pairs in zip(PUBLISHED, LISTS, strict=True) for net, p in pairs]
    return spark.createDataFrame([*rows, rows[0], (PUBLISHED[0], "agua", "SUB", "SEN_9"), (PUBLISHED[1], "AGUA", None, "SEN_?")], VERSION_SCHEMA)


def test_registry_changes_count_readings_while_in_force(spark):
    rows = readings(300, 40, 2) + [(1, PUBLISHED[1], 1.0, DAY), (3, PUBLISHED[4] + 999 * HOUR, None, DAY), (1, PUBLISHED[0] - HOUR, 1.0, DAY)]
    expected = set()
    for i in range(1, 5):
        for net, point in LISTS[i] ^ LISTS[i - 1]:
            times = [t for p, t, _, _ in rows if p == point and PUBLISHED[i] <= t and (i == 4 or t < PUBLISHED[i + 1])]
            expected.add((PUBLISHED[i], net, point, "added" if (net, point) in LISTS[i] else "removed", len(times), max(times, default=None)))
    found = history.registry_changes(versions(spark), spark.createDataFrame(rows, MEASURE_SCHEMA)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_gap_backfill_finds_what_no_run_covered(spark, assets):
    rows, start, end = readings(600, 40, 3), DAY + HOUR, DAY + 36 * HOUR
    expected = set()
    for (point, at), group in by_bucket(rows).items():
        covering = [run for k in range(-4, 90) if (run := DAY + 30 * k * MINUTE) - 2 * HOUR <= at and at + 2 * MINUTE <= run]
        used = [LISTS[max(i for i, p in enumerate(PUBLISHED) if p <= run)] for run in covering]
        for net, p in LISTS[-1]:
            if p == point and p < 4 and start <= at < end and not any((net, p) in listed for listed in used):
                expected.add((net, f"SEN_{p}", at, text(mean([v for _, v, _ in group]))))
    found = history.gap_backfill(versions(spark), spark.createDataFrame(rows, MEASURE_SCHEMA), *assets[:2], start, end).collect()
    assert {(*r[:3], text(r.Value)) for r in found} == expected and len(found) == len(expected) > 20


def test_hour_anomalies_match_plain_statistics(spark, assets):
    r, rows = random.Random(4), []
    for week in range(12):
        for hour in range(3):
            for point in (1, 2, 3, 4):
                if r.random() < 0.8:
                    level = {2: 5.0}.get(point, r.gauss(20, 1)) + (30 if r.random() < 0.15 else 0)
                    at = DAY + dt.timedelta(weeks=week) + hour * HOUR
                    rows += [(point, at, level - 1, at), (point, at + 59 * MINUTE, level + 1, at), (point, at + MINUTE, None, at)]
    levels = {}
    for point, at, value, _ in rows:
        if value is not None:
            levels.setdefault((point, at - (at - DAY) % HOUR), []).append(value)
    levels = {key: statistics.fmean(v) for key, v in levels.items()}
    start, end, expected = DAY + dt.timedelta(weeks=5), DAY + dt.timedelta(weeks=11, hours=2), set()
    for (point, at), level in levels.items():
        past = [levels[point, at - dt.timedelta(weeks=w)] for w in range(1, 9) if (point, at - dt.timedelta(weeks=w)) in levels]
        if start <= at < end and len(past) >= 4 and abs(level - statistics.fmean(past)) > max(3 * statistics.stdev(past), 1e-9 * statistics.fmean(past)):
            expected |= {(net, f"SEN_{p}", at, *map(text, (level, statistics.fmean(past), statistics.stdev(past))), len(past)) for net, p in TARGETS if p == point}
    found = anomalies.hour_anomalies(spark.createDataFrame(rows, MEASURE_SCHEMA), *assets, start, end, k=3).collect()
    assert {(*r[:3], *map(text, r[3:6]), r.weeks) for r in found} == expected and len(expected) > 3


def test_coverage_by_subnet(spark, assets):
    rows = [(1, DAY, None, DAY), (1, DAY + HOUR, 2.0, DAY), (2, DAY - HOUR, 1.0, DAY), (4, DAY, 1.0, DAY), (5, DAY, 1.0, DAY), (77, DAY, 1.0, DAY)]
    found = subnets.coverage_by_subnet(spark.createDataFrame(rows, MEASURE_SCHEMA), *assets, DAY, DAY + HOUR).collect()
    assert {r.Subnet: tuple(r)[1:] for r in found} == {
        "SUB_10": (2, 1, [2], 0, DAY, DAY + HOUR), "SUB_11": (4, 1, [3, 4, 5], 0, DAY, DAY + HOUR), "SUB_12": (0, 0, [], 2, None, None), None: (2, 0, [2, 77], 0, None, None)}


def test_consumption_beside_reporting_sensors(spark, assets):
    day, other = DAY.date(), DAY.date() + dt.timedelta(days=1)
    mart = [(day, "SUB_10", 5.0, 1.0, 1, "20240101"), (day, "SUB_10", 7.0, 1.0, 1, "20240201"), (day, "SUB_10", 7.0, 1.0, 1, "20240201"), (day, "SUB_10", 2.0, 1.0, 1, "20240201"),
            (other, "sub_10", None, 1.0, 1, "20240101"), (other + dt.timedelta(days=1), "SUB_10", 1.0, 1.0, 1, "20240101")]
    rows = [(1, DAY, None, DAY), (3, DAY + 23 * HOUR, 1.0, DAY), (1, DAY + 25 * HOUR, 1.0, DAY), (2, DAY, 1.0, DAY), (4, DAY, 1.0, DAY), (1, DAY + 48 * HOUR, 1.0, DAY)]
    found = subnets.consumption_coverage(spark.createDataFrame(mart, MART_SCHEMA), spark.createDataFrame(rows, MEASURE_SCHEMA), *assets, day, other).collect()
    assert {tuple(r) for r in found} == {("SUB_10", day, "20240201", 9.0, 1), ("SUB_11", day, None, None, 2), ("SUB_10", other, None, None, 1),
                                         ("SUB_11", other, None, None, 1), ("sub_10", other, "20240101", None, 0)} and len(found) == 5
