"""Stuck sensors, medians, loss trend and restored archives against plain Python over small invented tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
import unicodedata
import zipfile

from hydrofeed.operators.medians import exact_medians
from hydrofeed.operators.stuck import stuck_periods
from hydrofeed.plans.restore import restore_sent
from hydrofeed.plans.subnets import loss_trend
from hydrofeed.sources import EQUIPMENT_SCHEMA, MART_SCHEMA, MEASURE_SCHEMA, POINT_SCHEMA, REGISTRY_SCHEMA

DAY, HOUR = dt.datetime(2024, 1, 10), dt.timedelta(hours=1)


def stuck_by_hand(rows, threshold, fewest):
    instants = {}
    for point, at, value, _ in rows:
        if value is not None:
            instants.setdefault(point, {}).setdefault(at, set()).add("nan" if math.isnan(value) else max(value, 0.0) + 0.0)
    found = set()
    for point, times in instants.items():
        series = []
        for at in [*sorted(times), None]:
            value = times[at] if at else set()
            if series and value != times[series[0]]:
                if len(series) >= fewest and series[-1] - series[0] >= threshold:
                    found.add((point, series[0], series[-1], str(*times[series[0]]), len(series)))
                series = []
            if len(value) == 1:
                series.append(at)
    return found


def test_stuck_periods_match_a_plain_search(spark):
    r, rows = random.Random(1), []
    for point in range(6):
        value = 1.0
        for step in range(300):
            if r.random() < (0.02, 0.1, 0.5)[point % 3]:
                value = r.choice([0.0, -0.0, -2.0, 1.0, 5.5, math.nan, math.inf])
            at = DAY + step * r.choice([20, 20, 21]) * dt.timedelta(minutes=1)
            rows += [(point, at, value, at)] * r.choice([1, 1, 2])
            if r.random() < 0.03:
                rows.append((point, at, r.choice([None, 7.0]), at))
    rows += [(9, DAY + i * 24 * HOUR, 3.0, DAY) for i in range(20)] + [(8, DAY, 1.0, DAY), (None, DAY, 1.0, DAY)]
    expected = stuck_by_hand(rows, HOUR, 3)
    found = stuck_periods(spark.createDataFrame(r.sample(rows, len(rows)), MEASURE_SCHEMA), "1 hour", 3).collect()
    assert {(*row[:3], str(row.value), row.instants) for row in found} == expected and len(found) == len(expected) > 20
    assert (9, DAY, DAY + 19 * 24 * HOUR, "3.0", 20) in expected
    assert stuck_periods(spark.createDataFrame([], MEASURE_SCHEMA)).collect() == []


def test_medians_match_sorting(spark):
    r = random.Random(2)
    groups = {i: [r.choice([0.0, 1.0, r.random(), r.random() * 1e6, 1e-300, r.gauss(20, 1e-9)]) for _ in range(r.choice([1, 2, 3, 50, 501]))] for i in range(40)}
    groups |= {None: [4.0, 8.0], 50: [1.0, math.inf, math.inf], 51: [2.0, 3.0, math.nan]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values] + [(1, None), (60, None)], "k int, v double")
    found = {row.k: row["median"] for row in exact_medians(df, ["k"], "v").collect()}
    assert found == {k: statistics.median(v) for k, v in groups.items()}


def test_loss_trend(spark):
    points = [(1, unicodedata.normalize("NFD", "VAZÃO de saída"), 10), (2, "A vazao", 10), (3, "Nível", 10), (4, "Vazão", 99), (5, "vazão", 10), (6, None, 10)]
    registry = [("AGUA", " sub_1", "SEN_1"), ("AGUA", "SUB_1 ", "SEN_01"), ("AGUA", "SUB_1", "SEN_2"), ("AGUA", "SUB_2", "SEN_2"), ("AGUA", None, "SEN_2"),
                ("AGUA", "SUB_1", "SEN_3"), ("AGUA", "SUB_1", "SEN_4"), ("ESGOTO", "SUB_1", "SEN_5"), ("AGUA", "SUB_1", "SEN_6")]
    months = [dt.datetime(2023, 11, 1), dt.datetime(2023, 12, 1), dt.datetime(2024, 2, 1)]
    measure = [(p, m + i * HOUR, v, m) for p in range(1, 7) for m, scale in zip(months, (1, 3, 1), strict=True) for i, v in enumerate([p * scale * 1.0, -5.0, p * scale * 9.0, None, p * scale * 3.0])]
    mart = [(m.date() + dt.timedelta(days=d), tag, v, 1.0, 1, ref) for m in months for d, tag, v, ref in
            [(0, "SUB_1", 99.0, "20240101"), (0, "sub_1 ", 4.0, "20240201"), (0, "SUB_1", 4.0, "20240201"), (0, "SUB_1", 2.0, "20240201"), (1, "SUB_1", 2.0, "20240101"), (2, "SUB_1", None, "20240101"), (0, "SUB_2", 0.0, "20240101"), (0, "SUB_3", 1.0, "20240101")]]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((measure, MEASURE_SCHEMA), (points, POINT_SCHEMA), ([(10, "x")], EQUIPMENT_SCHEMA), (registry, REGISTRY_SCHEMA), (mart, MART_SCHEMA))]
    # The middle of p, 0, 9p and 3p is 2p; SUB_1 uses (6 + 2) / 2 a day.
    expected = {("SUB_1", months[0].date(), 2, 6.0, 4.0, 1.5, None), ("SUB_1", months[1].date(), 2, 18.0, 4.0, 4.5, 2.0), ("SUB_1", months[2].date(), 2, 6.0, 4.0, 1.5, None)}
    expected |= {("SUB_2", m.date(), 1, f, 0.0, None, None) for m, f in zip(months, (4.0, 12.0, 4.0), strict=True)}
    found = loss_trend(*tables, "vazão").collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_restored_archives(spark, tmp_path):
    def send(name, lines):
        with zipfile.ZipFile(tmp_path / name, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr(name.replace(".zip", ".csv"), "\n".join(["name;timestamp;Value", *lines, ""]))

    at = "2024-01-10 00:00:00"
    send("AGUA-A-B_20240110003000.zip", [f"SEN_1;{at};1.5", f"SEN_2;{at};2.5", f"SEN_3;{at};7"])
    send("AGUA-A-B_20240110010000.zip", [f"SEN_1;{at};", f"SEN_2;{at};NaN"])
    send("ESGOTO-A-B_20240110010000.zip", [f"SEN_1;{at};4.0"])
    send("AGUA-A-B_20240110013000.zip", [])
    # Damaged on purpose: one cut off, one with a changed byte, one without a byte.
    for name in ("AGUA-A-B_20240110060000.zip", "AGUA-A-B_20240110063000.zip", "AGUA-A-B_20240110070000.zip"):
        send(name, [f"SEN_{i};{at};9.0" for i in range(500)])
    cut, changed, empty = (tmp_path / f"AGUA-A-B_202401100{t}000.zip" for t in ("60", "63", "70"))
    cut.write_bytes(cut.read_bytes()[:cut.stat().st_size // 2])
    whole = bytearray(changed.read_bytes())
    whole[len(whole) // 2] ^= 255
    changed.write_bytes(whole)
    empty.write_bytes(b"")
    held, damaged = restore_sent(spark, str(tmp_path))
    assert {row.archive for row in damaged.collect()} == {cut.name, changed.name, empty.name}
    assert {(row.type, row.name, str(row.Value), row.sent_at, row.archives) for row in held.collect()} == {
        ("AGUA", "SEN_1", "None", DAY + HOUR, 2), ("AGUA", "SEN_2", "nan", DAY + HOUR, 2), ("AGUA", "SEN_3", "7.0", DAY + HOUR / 2, 1), ("ESGOTO", "SEN_1", "4.0", DAY + HOUR, 1)}
