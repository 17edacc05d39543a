-- Readings stamped later than they arrived.
SELECT *, date_diff('microsecond', received_at, measure_datetime) / 1e6 AS ahead_seconds
FROM measure_raw WHERE measure_datetime > received_at
