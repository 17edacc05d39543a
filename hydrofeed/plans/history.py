"""The registry through time: what each published version changed, and what the export missed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrofeed.functions import NETWORKS, add_micros, grid_floor, mean_of, ntz_literal, point_id_from_tag, sensor_label, width_micros
from hydrofeed.operators.filters import TimeLike, as_datetime
from hydrofeed.operators.joins import equipped_points
from hydrofeed.operators.quality import first_run_after
from hydrofeed.operators.registry import network_rows
from hydrofeed.operators.rollup import bucket_stats
from hydrofeed.operators.sizing import fits_broadcast


def version_list(versions: DataFrame) -> DataFrame:
    """``published_at, until, version`` of every published list, numbered from 1; the last one has no end.

    There is one row for each time the list was published, so sorting them all takes a single small task.
    """
    order = Window.orderBy("published_at")
    return versions.select("published_at").distinct().select(
        "published_at", F.lead("published_at").over(order).alias("until"), F.row_number().over(order).alias("version"))


def listed_points(versions: DataFrame) -> DataFrame:
    """Distinct ``published_at, type, point_id``: what each version exports."""
    return (network_rows(versions, NETWORKS).select("published_at", "type", point_id_from_tag("Sensor").alias("point_id"))
            .where("point_id is not null").distinct())


def with_version(readings: DataFrame, numbers: DataFrame) -> DataFrame:
    """``readings`` with the number of the ``version`` in force at their own time; none before the first one.

    Readings meet a calendar by equality of days instead of the versions by range: a day says how many
    versions came before it, and when others followed on it. The day after the last publication
    stands for all later ones.
    """
    last = numbers.agg(F.max("published_at").alias("at")).first()["at"]
    later = F.lit((last or dt.datetime(1970, 1, 1)).date() + dt.timedelta(days=1))
    published = numbers.groupBy(F.to_date("published_at").alias("day")).agg(F.collect_list("published_at").alias("instants"))
    span = published.agg(F.min("day").alias("first")).select(F.explode(F.sequence("first", later)).alias("day"))
    instants = F.coalesce("instants", F.array().cast("array<timestamp_ntz>"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    calendar = span.join(published, "day", "left").select("day", instants.alias("instants")).select(
        F.col("day").alias("calendar_day"), "instants", F.coalesce(F.sum(F.size("instants")).over(earlier), F.lit(0)).alias("before"))
    timed = readings.where("measure_datetime is not null").join(
        F.broadcast(calendar), F.least(F.to_date("measure_datetime"), later) == F.col("calendar_day"))
    version = F.col("before") + F.size(F.filter("instants", lambda at: at <= F.col("measure_datetime")))
    return timed.select(*readings.columns, version.alias("version")).where("version > 0")


def registry_changes(versions: DataFrame, measure: DataFrame) -> DataFrame:
    """For every version but the first, the sensors that entered or left a network's export.

    Returns ``published_at, type, point_id, change, readings, last_ts``; the last two are how many readings the point
    had while the version was in force, and the latest. A pair counts +1 in its own version and -1 in
    the next one, so what two successive versions share cancels out in one aggregation.
    """
    numbers = version_list(versions)
    listed = listed_points(versions).join(F.broadcast(numbers), "published_at")
    signs = listed.select("type", "point_id", F.explode(F.array(
        F.struct("version", F.lit(1).alias("sign")), F.struct((F.col("version") + 1).alias("version"), F.lit(-1).alias("sign")))).alias("s"))
    changed = signs.groupBy("type", "point_id", F.col("s.version").alias("version")).agg(F.sum("s.sign").alias("sign")).where("sign != 0 and version > 1")
    changed = changed.join(F.broadcast(numbers.select("published_at", "version")), "version")
    seen = (with_version(measure.select("pointconfig_id", "measure_datetime"), numbers).groupBy(F.col("pointconfig_id").alias("point_id"), "version")
            .agg(F.count("*").alias("readings"), F.max("measure_datetime").alias("last_ts")))
    return changed.join(seen, ["point_id", "version"], "left").select(
        "published_at", "type", "point_id", F.when(F.col("sign") > 0, "added").otherwise("removed").alias("change"),
        F.coalesce("readings", F.lit(0)).alias("readings"), "last_ts")


def gap_backfill(versions: DataFrame, measure: DataFrame, points: DataFrame, equipment: DataFrame, start: TimeLike, end: TimeLike,
                 every="30 minutes", lookback="2 hours", width="2 minutes") -> DataFrame:
    """Feed rows of the newest version's sensors that no polling run sent, as none of its versions listed them.

    A run uses the version in force at its instant and covers the buckets that lie wholly in its lookback. Each
    sensor carries the runs that had it listed as a few intervals, and a bucket is missed if none of the
    runs covering it lies in one of them. Buckets have ``start <= timestamp < end``.
    """
    first, last, wide = as_datetime(start), as_datetime(end), width_micros(width)
    numbers = version_list(versions)
    # Runs from first_run to before next_run used the version; one replaced before any run never counted.
    used = numbers.select("published_at", "until", first_run_after(F.col("published_at"), every).alias("first_run"),
                          F.when(F.col("until").isNotNull(), first_run_after(F.col("until"), every)).alias("next_run"))
    used = used.withColumn("runs", F.when(~F.coalesce(F.col("first_run") == F.col("next_run"), F.lit(False)), F.struct("first_run", "next_run")))
    listed = listed_points(versions).join(F.broadcast(used), "published_at").groupBy("type", F.col("point_id").alias("pointconfig_id")).agg(
        F.collect_list("runs").alias("runs"), F.bool_or(F.col("until").isNull()).alias("newest"))
    equipped = equipped_points(points, equipment, checked=False).select("pointconfig_id")
    targets = listed.where("newest").drop("newest").join(equipped, "pointconfig_id")
    readings = measure.where((F.col("measure_datetime") >= ntz_literal(first)) & (F.col("measure_datetime") < ntz_literal(last + dt.timedelta(microseconds=wide))))
    stats = bucket_stats(readings, width, bucket="timestamp").where((F.col("timestamp") >= ntz_literal(first)) & (F.col("timestamp") < ntz_literal(last)))
    small = fits_broadcast(versions)
    rows = stats.join(F.broadcast(targets) if small else targets, "pointconfig_id")
    earliest = first_run_after(add_micros(F.col("timestamp"), wide), every)
    latest = grid_floor(add_micros(F.col("timestamp"), width_micros(lookback)), every)
    sent = F.exists("runs", lambda r: (r["first_run"] <= latest) & (r["next_run"].isNull() | (r["next_run"] > earliest)))
    return rows.where(~sent).select("type", sensor_label("pointconfig_id").alias("name"), "timestamp", mean_of(F.col("total"), F.col("n")).alias("Value"))
