"""Continuous deliveries against polling runs, compared with a plain search over invented rows."""

from __future__ import annotations

import datetime as dt
import random

from hydrofeed.plans.replay import deliveries_against_runs

START, HALF_HOUR, LOOKBACK = dt.datetime(2024, 1, 1), dt.timedelta(minutes=30), dt.timedelta(hours=2)
RUNS = [START + HALF_HOUR * k for k in range(9)]
ROW = "type string, name string, timestamp timestamp_ntz, Value double"


def by_hand(delivered, replayed):
    found = set()
    for run in RUNS:
        for network in ("AGUA", "ESGOTO"):
            held = {r[2:4]: r[4] for r in sorted(delivered, key=lambda r: r[0])
                    if r[0] <= run and r[1] == network and run - LOOKBACK <= r[3] <= run}
            due = {r[2:4]: r[4] for r in replayed if r[:2] == (run, network)}
            equal = sum(k in held and repr(held[k]) == repr(v) for k, v in due.items())
            missing = len(due.keys() - held.keys())
            found.add((run, network, len(due), equal, len(due) - equal - missing, missing, len(held.keys() - due.keys())))
    return found


def test_every_run_is_compared_with_what_was_held_then(spark):
    r = random.Random(5)
    values, buckets = [None, 1.0, 2.0, float("nan"), float("inf")], [START + dt.timedelta(minutes=10 * k) for k in range(-15, 26)]
    delivered = [(run, "AGUA", name, b, r.choice(values)) for run in RUNS for name in ("SEN_1", "SEN_2") for b in buckets if r.random() < 0.3]
    replayed = [(run, "AGUA", name, b, r.choice(values)) for run in RUNS[:-1] for name in ("SEN_1", "SEN_2") for b in buckets
                if run - LOOKBACK <= b <= run and r.random() < 0.7]
    result = deliveries_against_runs(
        spark.createDataFrame(delivered, f"delivered_at timestamp_ntz, {ROW}"), spark.createDataFrame(replayed, f"run_ts timestamp_ntz, {ROW}"),
        RUNS[0], RUNS[-1])
    rows = [tuple(x) for x in result.collect()]
    assert set(rows) == by_hand(delivered, replayed) and len(rows) == 18
    assert all(sum(x[i] for x in rows) > 5 for i in range(2, 7))


def test_nothing_delivered_and_nothing_due(spark):
    result = deliveries_against_runs(spark.createDataFrame([], f"delivered_at timestamp_ntz, {ROW}"),
                                     spark.createDataFrame([], f"run_ts timestamp_ntz, {ROW}"), RUNS[0], RUNS[1])
    assert {tuple(x) for x in result.collect()} == {(run, n, 0, 0, 0, 0, 0) for run in RUNS[:2] for n in ("AGUA", "ESGOTO")}
