"""Properties of the rollup and the registry rule, on generated inputs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hydrofeed.operators.chunks import assign_chunks, chunk_plan
from hydrofeed.operators.rollup import bucket_means, bucket_stats, merge_stats
from hydrofeed.plans.telemetry import telemetry_feed
from tests.helpers import assert_same_rows, spark_rows

# Readings are generated, so every value here is made up for the test.
DDL = "pointconfig_id long, measure_datetime timestamp_ntz, calculated_measure double, received_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)
reading = st.tuples(st.integers(1, 3), st.integers(0, 20_000),
                    st.one_of(st.none(), st.integers(-5_000, 50_000).map(lambda v: v / 1000)), st.integers(0, 3))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    data = [(p, T0 + dt.timedelta(seconds=s), v, T0 + dt.timedelta(days=d, seconds=s)) for p, s, v, d in rows]
    return spark.createDataFrame(data, DDL)


def direct_means(rows):
    groups = defaultdict(list)
    for p, s, v, _ in rows:
        bucket = T0 + dt.timedelta(seconds=s - s % 120)
        groups[(p, bucket)].append(v)
    out = {}
    for key, values in groups.items():
        kept = [max(Decimal(str(v)), Decimal(0)) for v in values if v is not None]
        out[key] = (len(kept), float(sum(kept)) / len(kept) if kept else None)
    return out


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=60))
def test_merged_partials_equal_direct_mean(spark, rows):
    df = frame(spark, rows).withColumn("arrival", F.to_date("received_at"))
    merged = merge_stats(bucket_stats(df, keys=("pointconfig_id", "arrival")), ["pointconfig_id", "bucket"])
    got = {(r.pointconfig_id, r.bucket): (r.n, r.mean) for r in merged.collect()}
    once = {(r.pointconfig_id, r.bucket): (r.n, r.mean) for r in bucket_means(frame(spark, rows)).collect()}
    expected = direct_means(rows)
    for found in (got, once):  # sums of doubles differ from exact ones in the last digits
        assert found.keys() == expected.keys()
        assert all(found[k] == (n, mean if mean is None else pytest.approx(mean, rel=1e-9)) for k, (n, mean) in expected.items())


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=40), st.integers(1, 3))
def test_repeating_registry_rows_changes_nothing(spark, rows, copies):
    measure = frame(spark, rows)
    points = spark.createDataFrame([(1, "a", 10), (2, "b", 10), (3, "c", 10)],
                                   "id long, name string, equipmentinstallation_id long")
    equipment = spark.createDataFrame([(10, "e")], "id long, name string")
    base = [("AGUA", "SUB_10", "SEN_1"), ("ESGOTO", "SUB_10", "SEN_001"), ("AGUA", "SUB_10", " SEN_3 ")]
    ddl = "type string, Subnet string, Sensor string"
    once = telemetry_feed(measure, points, equipment, spark.createDataFrame(base, ddl), T0, T0 + dt.timedelta(days=1))
    many = telemetry_feed(measure, points, equipment, spark.createDataFrame(base * copies, ddl), T0,
                          T0 + dt.timedelta(days=1))
    assert_same_rows(spark_rows(many), spark_rows(once))


@SETTINGS
@given(st.lists(st.integers(0, 90 * 86_400), min_size=1, max_size=60), st.integers(1, 90))
def test_gapless_chunks_cover_every_reading_once(spark, offsets, span_days):
    end = T0 + dt.timedelta(days=span_days, hours=5)
    rows = [(1, s, 1.0, 0) for s in offsets]
    chunked = assign_chunks(frame(spark, rows), T0, end).collect()
    plan = chunk_plan(T0, end)
    inside = [T0 + dt.timedelta(seconds=s) for s in offsets if T0 + dt.timedelta(seconds=s) <= end]
    assert len(chunked) == len(inside)
    for r in chunked:
        c = plan[r.chunk]
        assert c.start <= r.measure_datetime and (r.measure_datetime < c.end or (c.end_included and
                                                                                  r.measure_datetime == c.end))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 3 * 86_400)), min_size=1, max_size=80),
       st.sampled_from(["1 minute", "7 minutes", "1 hour", "90 minutes"]))
def test_silence_gaps_equal_brute_force(spark, times, threshold):
    from hydrofeed.functions import width_micros
    from hydrofeed.operators.quality import silence_gaps

    rows = [(p, s, None, 0) for p, s in times]
    got = sorted((r.pointconfig_id, r.gap_start, r.gap_end) for r in silence_gaps(frame(spark, rows), threshold).collect())
    limit = width_micros(threshold) / 1e6
    expected = []
    for point in {p for p, _ in times}:
        distinct = sorted({s for p, s in times if p == point})
        expected += [(point, T0 + dt.timedelta(seconds=a), T0 + dt.timedelta(seconds=b))
                     for a, b in zip(distinct, distinct[1:]) if b - a > limit]
    assert got == sorted(expected)


def expected_period(text):
    """The period rules, written plainly: four formats, no surrounding spaces, real dates only."""
    import re

    forms = [(r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3)),
             (r"(\d{4})-(\d{1,2})-(\d{1,2}) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", (1, 2, 3)),
             (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 2, 1)),
             (r"(\d{1,2})/(\d{4})", (2, 1, None))]
    for pattern, (y, m, d) in forms:
        match = re.fullmatch(pattern, text)
        if match:
            try:
                return dt.date(int(match.group(y)), int(match.group(m)), int(match.group(d)) if d else 1)
            except ValueError:
                return None
    return None


# Period strings are generated, so they are made up for the test.
number = st.integers(0, 40).map(str) | st.integers(0, 9).map(lambda v: f"0{v}")
year = st.integers(1000, 2999).map(str)
period_text = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", year, number, number),
    st.builds(lambda y, m, d, h: f"{y}-{m}-{d} {h:02d}:30:00", year, number, number, st.integers(0, 25)),
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", number, number, year),
    st.builds(lambda m, y: f"{m}/{y}", number, year),
    st.builds(lambda m, y, pad: f"{pad}{m}/{y}{pad}", number, year, st.sampled_from([" ", "  "])),
    st.text(alphabet="0123456789/- :x", max_size=12),
)


@SETTINGS
@given(st.lists(period_text, min_size=1, max_size=40))
def test_periods_follow_the_rules(spark, texts):
    from hydrofeed.functions import parse_period

    df = spark.createDataFrame([(t,) for t in texts], "p string").select("p", parse_period("p").alias("d"))
    assert {r.p: r.d for r in df.collect()} == {t: expected_period(t) for t in texts}
