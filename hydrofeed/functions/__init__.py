"""Column expressions: bucketing, clamping, tag parsing, period parsing."""

from hydrofeed.functions.columns import (
    BUCKET_ORIGIN,
    bucket_offset,
    NETWORKS,
    SENSOR_PREFIX,
    VALUE_TOLERANCE,
    add_micros,
    clamp_negative,
    grid_floor,
    mean_of,
    micros_since,
    ntz_literal,
    parse_period,
    period_missing,
    point_id_from_tag,
    previous_month,
    seconds_between,
    sensor_label,
    snapshot_key,
    time_bucket,
    values_differ,
    width_micros,
)

__all__ = [
    "BUCKET_ORIGIN", "bucket_offset", "NETWORKS", "SENSOR_PREFIX", "VALUE_TOLERANCE", "add_micros", "clamp_negative",
    "mean_of", "grid_floor", "micros_since", "ntz_literal",
    "parse_period", "period_missing", "point_id_from_tag", "previous_month",
    "seconds_between", "sensor_label", "snapshot_key", "time_bucket", "values_differ",
    "width_micros",
]
