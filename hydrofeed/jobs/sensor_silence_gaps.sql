-- Silences over one hour between consecutive distinct reading times of a point.
WITH times AS (
    SELECT DISTINCT pointconfig_id, measure_datetime FROM measure_raw
    WHERE measure_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-16 00:00:00'
), pairs AS (
    SELECT pointconfig_id, lag(measure_datetime) OVER (PARTITION BY pointconfig_id ORDER BY measure_datetime) AS gap_start,
           measure_datetime AS gap_end
    FROM times
)
SELECT pointconfig_id, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND date_diff('microsecond', gap_start, gap_end) > 3600000000
