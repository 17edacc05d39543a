-- Readings that arrived after every 30-minute run whose two-hour window held them.
WITH seen AS (
    SELECT *, greatest(received_at, measure_datetime) AS seen_from FROM measure_raw
), first_run AS (
    SELECT *, CASE WHEN time_bucket(INTERVAL '30 minutes', seen_from, TIMESTAMP '2000-01-03 00:00:00') = seen_from
                   THEN seen_from
                   ELSE time_bucket(INTERVAL '30 minutes', seen_from, TIMESTAMP '2000-01-03 00:00:00') + INTERVAL 30 MINUTE
              END AS run_ts
    FROM seen
)
SELECT pointconfig_id, measure_datetime, calculated_measure, received_at
FROM first_run WHERE run_ts > measure_datetime + INTERVAL 2 HOUR
