"""Column expressions and parameter arithmetic against hand-made examples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hydrofeed.functions import parse_period, period_missing, point_id_from_tag, previous_month, time_bucket
from hydrofeed.operators.chunks import chunk_plan
from hydrofeed.operators.filters import lookback_bounds


# Period strings, tags and instants below are made up for the test.


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_periods(spark):
    cases = {
        "2024-03-01": dt.date(2024, 3, 1), "2024-03-01 10:00:00": dt.date(2024, 3, 1),
        "03/2024": dt.date(2024, 3, 1), "3/2024": dt.date(2024, 3, 1), "5/3/2024": dt.date(2024, 3, 5),
        "2024-1-5": dt.date(2024, 1, 5), "31/02/2024": None, " 03/2024 ": None, "junk": None,
        "2024-13-01": None, "2024-02-30 10:00:00": None, "2024-01-01 24:00:00": None, "": None,
    }
    df = one_column(spark, list(cases), "p string").select("p", parse_period("p").alias("d"))
    assert {r.p: r.d for r in df.collect()} == cases


def test_missing_period_and_previous_month(spark):
    df = spark.createDataFrame([(None, dt.datetime(2024, 1, 15)), ("", dt.datetime(2024, 3, 31))],
                               "p string, at timestamp_ntz")
    rows = df.select(period_missing("p").alias("m"), previous_month("at").alias("d")).collect()
    assert [(r.m, r.d) for r in rows] == [(True, dt.date(2023, 12, 1)), (True, dt.date(2024, 2, 1))]


def test_point_ids(spark):
    cases = {"SEN_007": 7, "7": 7, " SEN_7 ": 7, "SEN_SEN_9": 9, "sen_7": None, "SEN_x12": None,
             "SEN_7 remark": None, "99999999999999999999": None}
    df = one_column(spark, list(cases) + [None], "s string").select("s", point_id_from_tag("s").alias("i"))
    got = {r.s: r.i for r in df.collect()}
    assert got.pop(None) is None
    assert got == cases


def test_buckets_any_width(spark):
    df = one_column(spark, [dt.datetime(2024, 1, 10, 10, 5), dt.datetime(1999, 12, 31, 23, 59, 59)],
                    "ts timestamp_ntz")
    for width, expected in [("2 minutes", [dt.datetime(2024, 1, 10, 10, 4), dt.datetime(1999, 12, 31, 23, 58)]),
                            ("7 minutes", [dt.datetime(2024, 1, 10, 9, 59), dt.datetime(1999, 12, 31, 23, 56)]),
                            ("7 days", [dt.datetime(2024, 1, 8), dt.datetime(1999, 12, 27)])]:
        got = [r.b for r in df.select(time_bucket("ts", width).alias("b")).collect()]
        assert got == expected, width


def test_chunk_plans():
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 6)
    legacy = chunk_plan(start, end, gapless=False)
    assert [(c.start.date(), c.end.date()) for c in legacy] == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 30)), (dt.date(2024, 1, 31), dt.date(2024, 2, 29)),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 30))]
    gapless = chunk_plan(start, end)
    assert [(c.start, c.end, c.end_included) for c in gapless] == [
        (start, dt.datetime(2024, 1, 31), False), (dt.datetime(2024, 1, 31), dt.datetime(2024, 3, 1), False),
        (dt.datetime(2024, 3, 1), end, True)]
    assert len(chunk_plan(start, start + dt.timedelta(days=30, hours=23))) == 1


def test_lookback_cuts_start_to_seconds():
    start, end = lookback_bounds("2024-02-20 14:37:12.345678", 2)
    assert start == dt.datetime(2024, 2, 20, 12, 37, 12)
    assert end == dt.datetime(2024, 2, 20, 14, 37, 12, 345678)


def test_clamp_keeps_null_and_zero_sign(spark):
    from hydrofeed.functions import clamp_negative

    df = one_column(spark, [-4.0, None, -0.0, 0.0, 2.5], "v double")
    got = [r.c for r in df.select(clamp_negative("v").alias("c")).collect()]
    assert got[0] == 0.0 and got[1] is None and str(got[2]) == "-0.0" and got[3:] == [0.0, 2.5]
    # greatest() would turn the NULL reading into 0, which is why the clamp is a CASE.
    assert df.select(F.greatest("v", F.lit(0.0))).collect()[1][0] == 0.0
