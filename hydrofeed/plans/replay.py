"""Replays of the polling schedule: what every 30-minute run sent, computed in one job.

A run at ``T`` sees readings received by ``T`` with times in ``[T - 2h, T]``.
Read the other way round, a reading is sent by the runs at the polling
instants between ``max(received_at, measure_datetime)`` and
``measure_datetime + 2h``: at most five. Readings are first summed per point,
bucket, first and last run; only these sums are expanded to their runs (a bounded
explode, no join against a run table) and summed again per run. All steps, the comparison of
a bucket's runs included, use the same partitioning by sensor name and bucket, so the readings are
shuffled once, into as many tasks as keep each one small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.functions import (NETWORKS, add_micros, clamp_negative, grid_floor, mean_of, ntz_literal, sensor_label, time_bucket,
                                 values_differ, width_micros)
from hydrofeed.operators.filters import TimeLike, as_datetime, filter_received_by, filter_time_range
from hydrofeed.operators.quality import first_run_after
from hydrofeed.operators.sizing import partitions_for
from hydrofeed.plans.telemetry import export_targets, label_buckets, targets_fit


def replay_runs(measure: DataFrame, points: DataFrame, equipment: DataFrame, registry: DataFrame,
                from_ts: TimeLike, to_ts: TimeLike, every="30 minutes", lookback="2 hours",
                width="2 minutes") -> DataFrame:
    """``run_ts, type, name, timestamp, Value`` for every run with ``from_ts <= run_ts <= to_ts``."""
    start, end, reach, step = as_datetime(from_ts), as_datetime(to_ts), width_micros(lookback), width_micros(every)
    seen = filter_received_by(filter_time_range(measure, start - dt.timedelta(microseconds=reach), end), end)
    sensor = ("pointconfig_id", "name")
    dealt = (seen.select("pointconfig_id", sensor_label("pointconfig_id").alias("name"), time_bucket("measure_datetime", width).alias("timestamp"),
                         "measure_datetime", "received_at", clamp_negative("calculated_measure").alias("value"))
             .repartition(partitions_for(seen), "name", "timestamp"))
    visible_from = F.greatest("received_at", "measure_datetime", ntz_literal(start))
    visible_to = F.least(add_micros(F.col("measure_datetime"), reach), ntz_literal(end))
    sums = (dealt.groupBy(*sensor, "timestamp", first_run_after(visible_from, every).alias("first_run"),
                          grid_floor(visible_to, every).alias("last_run"))
            .agg(F.count("value").alias("n"), F.sum("value").alias("total")))
    later = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_run"), F.col("last_run")) / step)
    # A reading that came too late for its last run has no run at all.
    runs = sums.withColumn("k", F.explode(F.when(later >= 0, F.sequence(F.lit(0).cast("long"), later))))
    stats = (runs.withColumn("run_ts", add_micros(F.col("first_run"), F.col("k") * step))
             .groupBy(*sensor, "timestamp", "run_ts").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    return label_buckets(stats, export_targets(points, equipment, registry), ("run_ts",), targets_fit(registry))


def resend_revisions(replayed: DataFrame) -> DataFrame:
    """Buckets sent by several runs whose values were not all the same.

    :func:`hydrofeed.functions.values_differ` says when two values differ. Means are never negative, so
    comparing the smallest and largest value covers every pair.
    """
    v = F.col("Value")
    grouped = replayed.groupBy("type", "name", "timestamp").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(v.isNull()).alias("_nulls"),
        F.min(v).alias("_lo"), F.max(v).alias("_hi"),
        F.min("run_ts").alias("first_run_ts"), F.max("run_ts").alias("last_run_ts"),
        F.min_by("Value", "run_ts").alias("first_value"), F.max_by("Value", "run_ts").alias("last_value"))
    mixed_null = (F.col("_nulls") > 0) & (F.col("_nulls") < F.col("runs"))
    changed = grouped.where((F.col("runs") >= 2) & (mixed_null | values_differ(F.col("_lo"), F.col("_hi"))))
    return changed.select("type", "name", "timestamp", "runs", "first_run_ts", "last_run_ts", "first_value", "last_value")


def deliveries_against_runs(delivered: DataFrame, replayed: DataFrame, from_ts: TimeLike, to_ts: TimeLike,
                            every="30 minutes", lookback="2 hours") -> DataFrame:
    """How far continuous deliveries agree with the polling runs from ``from_ts`` to ``to_ts``, run by run.

    ``delivered`` has ``delivered_at, type, name, timestamp, Value`` for every row ever delivered; ``replayed`` is what
    :func:`replay_runs` gives for the same period. At a run, the receiver holds the value delivered last by then.
    Returns ``run_ts, type, sent, equal, different, missing, extra`` for every run and network, zeros included: rows
    of the run, those held with the same value, with another, or not at all, and buckets of the run's lookback that
    are held although the run lacks them.

    A delivery concerns only the few runs whose lookback holds its bucket. It is dealt to these, so that both sides
    meet by equal keys in one shuffle, without a range join or a window over a sensor.
    """
    start, end, step = ntz_literal(as_datetime(from_ts)), ntz_literal(as_datetime(to_ts)), width_micros(every)

    def runs_between(first, last):
        count = F.floor(F.timestamp_diff("MICROSECOND", first, last) / step)
        return F.explode(F.when(count >= 0, F.transform(F.sequence(F.lit(0).cast("long"), count), lambda k: add_micros(first, k * step))))

    keys = ("run_ts", "type", "name", "timestamp")
    first_seen = first_run_after(F.greatest("delivered_at", "timestamp", start), every)
    last_seen = F.least(add_micros(F.col("timestamp"), width_micros(lookback)), end)
    held = delivered.withColumn("run_ts", runs_between(first_seen, last_seen)).select(
        *keys, F.struct("delivered_at", "Value").alias("held"), F.lit(None).cast("struct<Value: double>").alias("due"))
    due = replayed.select(*keys, F.lit(None).cast(held.schema["held"].dataType).alias("held"), F.struct("Value").alias("due"))
    pairs = held.unionByName(due).groupBy(*keys).agg(F.max("held").alias("held"), F.max("due").alias("due"))
    is_held, is_due, differs = F.col("held").isNotNull(), F.col("due").isNotNull(), values_differ(F.col("held.Value"), F.col("due.Value"))
    counts = pairs.groupBy("run_ts", "type").agg(
        F.count_if(is_due).alias("sent"), F.count_if(is_due & is_held & ~differs).alias("equal"),
        F.count_if(is_due & is_held & differs).alias("different"), F.count_if(is_due & ~is_held).alias("missing"),
        F.count_if(is_held & ~is_due).alias("extra"))
    runs = replayed.sparkSession.range(1).select(runs_between(first_run_after(start, every), end).alias("run_ts"))
    networks = F.explode(F.array(*[F.lit(n) for n in NETWORKS])).alias("type")
    return runs.select("run_ts", networks).join(counts, ["run_ts", "type"], "left").fillna(0)


def feed_corrections(measure: DataFrame, points: DataFrame, equipment: DataFrame, registry: DataFrame,
                     start: TimeLike, end: TimeLike, every="30 minutes", lookback="2 hours",
                     width="2 minutes") -> DataFrame:
    """Buckets with ``start <= timestamp < end`` that the receiver never got or holds with a wrong value.

    Returns ``type, name, timestamp, Value, sent, sent_value``: the mean over all readings, whether any polling
    run sent the bucket, and what the last one said. The readings of a bucket all lie between the same two
    polling instants, so the last run whose lookback holds them is known from the bucket's own start. What
    that run sent is the mean of the readings received by then, and no run needs to be replayed: one pass sums
    both values of every bucket.
    """
    step = width_micros(every)
    if step % width_micros(width) or width_micros(lookback) % step:
        raise ValueError("the polling interval must be a multiple of the bucket width and divide the lookback")
    first, last = as_datetime(start), as_datetime(end)
    in_range = measure.where((F.col("measure_datetime") >= ntz_literal(first))
                             & (F.col("measure_datetime") < ntz_literal(last + dt.timedelta(microseconds=width_micros(width)))))
    value = clamp_negative("calculated_measure")
    last_run = add_micros(grid_floor("measure_datetime", every), width_micros(lookback))
    known = F.coalesce(F.col("received_at") <= last_run, F.lit(False))
    sums = in_range.groupBy("pointconfig_id", time_bucket("measure_datetime", width).alias("timestamp")).agg(
        F.count(value).alias("n"), F.sum(value).alias("total"), F.bool_or(known).alias("sent"),
        F.count(F.when(known, value)).alias("sent_n"), F.sum(F.when(known, value)).alias("sent_total"))
    right, sent_value = mean_of(F.col("total"), F.col("n")), mean_of(F.col("sent_total"), F.col("sent_n"))
    wrong = sums.where((F.col("timestamp") >= ntz_literal(first)) & (F.col("timestamp") < ntz_literal(last))
                       & (~F.col("sent") | values_differ(right, sent_value)))
    targets = export_targets(points, equipment, registry)
    rows = wrong.join(F.broadcast(targets) if targets_fit(registry) else targets, "pointconfig_id")
    return rows.select("type", sensor_label("pointconfig_id").alias("name"), "timestamp", right.alias("Value"), "sent",
                       sent_value.alias("sent_value"))
