"""The telemetry feed and the flows built on it.

Feed rule, shared by every flow here:

* a registry row counts when ``type`` is exactly ``AGUA`` or ``ESGOTO`` and its
  tag, with every ``SEN_`` removed, reads as an integer point id;
* a reading counts when its point is configured on existing equipment and is
  registered, and its time is in range;
* readings are clamped at 0 and averaged per point and fixed-width bucket,
  NULLs ignored (an all-NULL bucket gives NULL);
* the output is ``type, name, timestamp, Value`` with ``name = SEN_<id>``.

Plan shape: readings are rolled up first, by a two-phase hash aggregation on
``(point, bucket[, chunk])``, so a point with many readings is combined inside each
task. The three dimensions are joined to each other, and the buckets meet them once,
which also fans them out to the networks a point is registered in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.functions import NETWORKS, mean_of, sensor_label
from hydrofeed.operators.chunks import assign_chunks
from hydrofeed.operators.filters import (TimeLike, filter_received_by, filter_time_range,
                                         lookback_bounds)
from hydrofeed.operators.joins import equipped_points
from hydrofeed.operators.registry import registered_points
from hydrofeed.operators.rollup import bucket_stats
from hydrofeed.operators.sizing import fits_broadcast

FEED_COLUMNS = ("type", "name", "timestamp", "Value")


def export_targets(points: DataFrame, equipment: DataFrame, registry: DataFrame,
                   networks: Sequence[str] = NETWORKS) -> DataFrame:
    """``(type, pointconfig_id)`` of every registered point configured on existing equipment.

    There are at most as many targets as registry rows (point and equipment
    ids are unique), so :func:`targets_fit` checks the registry's size.
    """
    targets = registered_points(registry, networks).select("type", F.col("point_id").alias("pointconfig_id"))
    equipped = equipped_points(points, equipment, checked=False).select("pointconfig_id")
    return targets.join(equipped, "pointconfig_id", "inner")


def targets_fit(registry: DataFrame) -> bool:
    """Whether the export targets built from ``registry`` may be broadcast.

    The size of the registry (one scan of a small table) bounds the targets
    without running the joins that build them.
    """
    return fits_broadcast(registry)


def feed_rows(readings: DataFrame, targets: DataFrame, width="2 minutes",
              extra_keys: Sequence[str] = (), small: bool | None = None) -> DataFrame:
    """Roll filtered readings up into feed rows for the given export targets.

    ``extra_keys`` (for example ``chunk`` or ``run_ts``) are carried through the
    aggregation, so several deliveries come out of one pass. The targets are
    broadcast when a size check says they are ``small``; the check runs here
    unless the caller already made it.
    """
    stats = bucket_stats(readings, width, keys=("pointconfig_id", *extra_keys), bucket="timestamp")
    return label_buckets(stats, targets, extra_keys, small)


def label_buckets(stats: DataFrame, targets: DataFrame, extra_keys: Sequence[str] = (),
                  small: bool | None = None) -> DataFrame:
    """Feed rows from the ``n`` and ``total`` of each point and ``timestamp``; a ``name`` that they have is kept."""
    if small is None:
        small = fits_broadcast(targets)
    rows = stats.join(F.broadcast(targets) if small else targets, "pointconfig_id", "inner")
    name = F.col("name") if "name" in stats.columns else sensor_label("pointconfig_id").alias("name")
    return rows.select(*extra_keys, "type", name, "timestamp",
                       mean_of(F.col("total"), F.col("n")).alias("Value"))


def telemetry_feed(measure: DataFrame, points: DataFrame, equipment: DataFrame, registry: DataFrame,
                   start: TimeLike, end: TimeLike, width="2 minutes",
                   networks: Sequence[str] = NETWORKS) -> DataFrame:
    """Both networks' feed over ``[start, end]``: ``type, name, timestamp, Value``."""
    readings = filter_time_range(measure, start, end)
    targets = export_targets(points, equipment, registry, networks)
    return feed_rows(readings, targets, width, small=targets_fit(registry))


def telemetry_feed_network(measure: DataFrame, points: DataFrame, equipment: DataFrame,
                           registry: DataFrame, network: str, start: TimeLike, end: TimeLike,
                           width="2 minutes") -> DataFrame:
    """One network's delivery: ``name, timestamp, Value``."""
    feed = telemetry_feed(measure, points, equipment, registry, start, end, width, networks=(network,))
    return feed.select("name", "timestamp", "Value")


def scheduled_run(measure: DataFrame, points: DataFrame, equipment: DataFrame, registry: DataFrame,
                  as_of: TimeLike, hours: float = 2, width="2 minutes") -> DataFrame:
    """What one polling run at ``as_of`` sends: the last ``hours`` over readings received by then."""
    start, end = lookback_bounds(as_of, hours)
    visible = filter_received_by(measure, as_of)
    return telemetry_feed(visible, points, equipment, registry, start, end, width)


def telemetry_backfill(measure: DataFrame, points: DataFrame, equipment: DataFrame,
                       registry: DataFrame, start: TimeLike, end: TimeLike, days: int = 30,
                       width="2 minutes", gapless: bool = True) -> DataFrame:
    """The feed over a long range, computed separately inside each chunk, in one pass.

    ``chunk`` is a grouping key, so a bucket cut by a chunk boundary gives one
    row per chunk from that chunk's readings.
    """
    chunked = assign_chunks(measure, start, end, days, gapless)
    targets = export_targets(points, equipment, registry)
    return feed_rows(chunked, targets, width, extra_keys=("chunk",), small=targets_fit(registry))
